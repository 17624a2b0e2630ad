"""Identify languages word by word and label the spans of mixed-language texts.

Words are runs of letters.  The script of a word (by Unicode range) leaves only the
languages written in it; each of these scores the word by its character trigrams.  The
labels of a text are the sequence of languages with the best total score, where each
change of language costs ``SWITCH`` (Viterbi).  A text's language is the one with most
letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices

CELLS = 1 << 16  # trigrams share this many counters
SWITCH = 20.0  # log-probability that a change of language must gain
EXCLUDED = -1e4  # score of a word in a language that does not use its script

#: First code point of each range and its script; letters outside the named scripts are "other".
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the number of its script and 1 if it is a letter, else 0."""
    kind = np.zeros(0x110000, np.uint8)
    for (first, name), (end, _) in zip(SCRIPTS, [*SCRIPTS[1:], (0x110000, "")], strict=True):
        kind[first:end] = SCRIPT_NAMES.index(name) + 1
    kind[[i for i in range(0x110000) if not chr(i).isalpha()]] = 0
    return kind


@dataclass
class Letters:
    """Words of consecutive texts: where they begin, their script, letters, and the trigram of each character."""

    begins: np.ndarray
    scripts: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    cells: np.ndarray


def letters(texts: list[str]) -> Letters:
    """Find words; characters that are no letter count as a space, of which one belongs to the word before it."""
    lowered = [t.lower() + " " for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    kind = _letters()[points]
    inside = kind > 0
    points = np.where(inside, points, np.uint32(32)).astype(np.uint64)
    before = np.concatenate([[32, 32], points[:-1]]).astype(np.uint64)[1:]
    earlier = np.concatenate([[32, 32], points[:-2]]).astype(np.uint64)[:len(points)]
    mixed = (points * np.uint64(0x9E3779B97F4A7C15) ^ before * np.uint64(0xC2B2AE3D27D4EB4F)) + earlier * np.uint64(0x165667B19E3779F9)
    cells = ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)).astype(np.int64)
    after = np.concatenate([[False], inside[:-1]])
    cells[~inside & ~after] = CELLS  # between words
    begins = np.flatnonzero(inside & ~after)
    ends = np.flatnonzero(~inside & after)
    starts = np.cumsum([0, *map(len, lowered)])
    return Letters(begins, kind[begins].astype(np.int64) - 1, ends - begins, np.searchsorted(begins, starts), cells)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    scores: np.ndarray  # log-probability of each trigram counter and language; the last row is zero
    written: np.ndarray  # for each script, whether each language uses it


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count trigrams and scripts over every row whose text and language are not null.

    What reaches the driver has ``CELLS`` rows for each language at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in (p for b in batches for p in slices(b, "text", 1 << 20)):
            langs = np.array(part.column("lang").to_pylist(), object)
            texts = np.array(part.column("text").to_pylist(), object)
            for lang in set(langs):
                found = letters(texts[langs == lang].tolist())
                cells = np.concatenate([found.cells[found.cells < CELLS], CELLS + np.repeat(found.scripts, found.sizes)])
                totals[lang] = totals.get(lang, 0) + np.bincount(cells, minlength=CELLS + len(SCRIPT_NAMES))
        for lang, total in totals.items():
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cells), pa.string()), pa.array(cells), pa.array(total[cells])],
                                             names=["lang", "cell", "n"])

    rows = (docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
            .mapInArrow(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(rows["lang"].to_pylist(), object)
    languages = tuple(sorted(set(names)))
    counts = np.zeros((CELLS + len(SCRIPT_NAMES), len(languages)))
    counts[rows["cell"].to_numpy(), np.searchsorted(np.array(languages, object), names) if len(names) else []] = rows["n"].to_numpy()
    trigrams, scripts = counts[:CELLS] + 0.5, counts[CELLS:]
    scores = np.vstack([np.log(trigrams / trigrams.sum(0)), np.zeros((1, len(languages)))]).astype(np.float32)
    return LanguageModel(languages, scores, scripts > 0.01 * scripts.sum(0))


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The column for each row that maximises the total score less ``switch`` for every change."""
    main = int(scores.sum(0).argmax())
    gained = np.cumsum(scores - scores[:, [main]], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gained[:-1]]), axis=0), 0)
    # A path with n changes has at most n + 1 stretches of other columns: at half a change each, they never pay.
    if (gained - lowest).max() <= switch / 2:
        return np.full(len(scores), main)
    total, came = np.zeros(scores.shape[1]), np.empty(scores.shape, np.int32)
    stay = np.arange(scores.shape[1])
    for i, row in enumerate(scores):
        top = int(total.argmax())
        came[i] = np.where(total >= total[top] - switch, stay, top)
        total = np.maximum(total, total[top] - switch) + row
    path = np.empty(len(scores), np.int64)
    at = int(total.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came[i, at]
    return path


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``lang`` with the most letters, ``score`` (its share of the letters) and
    ``spans``: the language of words ``begin`` to ``end`` (exclusive).

    Texts that are null or have no letter are ``und`` with a score of 0 and no spans.  Of languages with
    equally many letters the first by name wins.  Words in a script that no language uses go to the
    languages by their trigrams alone.
    """
    span = pa.list_(pa.struct([("lang", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = np.where(model.written.any(1, keepdims=True), model.written, True)
        at_most = max(1 << 14, (4 << 20) // max(1, len(model.languages)))
        for part in (p for b in batches for p in slices(b, "text", at_most)):
            found = letters([t or "" for t in part.column("text").to_pylist()])
            words = np.add.reduceat(model.scores[found.cells], found.begins, axis=0) if len(found.begins) else np.empty((0, len(model.languages)))
            words = words + np.where(written[found.scripts], 0, EXCLUDED)
            langs, shares, spans = [], [], []
            for a, b in zip(found.first[:-1], found.first[1:], strict=True):
                if a == b or not model.languages:
                    langs.append("und")
                    shares.append(0.0)
                    spans.append([])
                    continue
                path = best_path(words[a:b])
                size = np.bincount(path, found.sizes[a:b], len(model.languages))
                langs.append(model.languages[int(size.argmax())])
                shares.append(float(size.max() / size.sum()))
                cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), int(b - a)]
                spans.append([{"lang": model.languages[path[x]], "begin": x, "end": y} for x, y in zip(cuts, cuts[1:], strict=False)])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, span)],
                                             names=["id", "lang", "score", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, lang string, score double, spans array<struct<lang: string, begin: int, end: int>>").withColumnRenamed("id", id_col)
