"""Remove passages that an earlier document already holds, word window by word window.

Every window of ``size`` consecutive words has a Rabin-Karp hash.  A window is
repeated if the same words also start in a document with a smaller id; the words
it covers go.  Overlapping repeated windows merge into maximal intervals.

A window that occurs in two documents brings its smallest half-window hash (its
anchor) to both.  So anchors, about one for thirteen windows, are counted first,
and only windows whose anchor occurs in several documents are counted themselves.
Counts combine before the shuffle, so a passage held by a third of all documents
is one row for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import Words, slices, sliding_min, text_buffer, windows, within, words


def _window_hashes(batch: pa.RecordBatch, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, and of every window that lies in one text: first word, hash and anchor."""
    found = words(*text_buffer(batch.column("text")))
    half = max(1, size // 2)
    starts = np.flatnonzero(within(found, size))
    anchors = sliding_min(windows(found.hashes, half), size - half + 1)
    return found, starts, windows(found.hashes, size)[starts], anchors[starts]


def _anchors(size: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            found, starts, _, anchors = _window_hashes(part, size)
            owners = found.owners()[starts]
            new = np.ones(len(starts), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[new].view(np.int64)), part.column("id").take(pa.array(owners[new]))], schema=schema)
    return run


def _shared_windows(size: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            found, starts, hashes, anchors = _window_hashes(part, size)
            texts = np.searchsorted(starts, found.first)
            lists = part.column("anchors")
            keep = np.zeros(len(starts), bool)
            for i in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)).tolist():
                shared = lists[i].values.to_numpy(zero_copy_only=False).view(np.uint64)
                keep[texts[i]:texts[i + 1]] = np.isin(anchors[texts[i]:texts[i + 1]], shared)
            owners = found.owners()[starts[keep]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[keep].view(np.int64)), part.column("id").take(pa.array(owners)),
                 pa.array((starts[keep] - found.first[owners]).astype(np.int32))], schema=schema)
    return run


def intervals(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Merge windows that begin at ``starts`` into maximal (begin, end) word intervals."""
    starts = np.unique(starts)
    starts = starts[starts < n_words]
    if not len(starts):
        return np.empty((0, 2), np.int64)
    gap = np.flatnonzero(np.diff(starts) > size)
    begins = starts[np.concatenate([[0], gap + 1])]
    ends = np.minimum(starts[np.concatenate([gap, [len(starts) - 1]])] + size, n_words)
    return np.stack([begins, ends], 1).astype(np.int64)


def _without(data: np.ndarray, text: int, found: Words, offsets: np.ndarray, cut: np.ndarray) -> bytes:
    """A text without the words of the intervals and the space after each of them."""
    first, last = found.first[text], found.first[text + 1]
    kept, at = [], offsets[text]
    for begin, end in cut:
        kept.append(data[at:found.starts[first + begin]].tobytes())
        at = found.starts[first + end] if first + end < last else offsets[text + 1]
    return b"".join([*kept, data[at:offsets[text + 1]].tobytes()])


def _cut_texts(size: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            data, offsets = text_buffer(part.column("text"))
            found = words(data, offsets)
            counts = np.diff(found.first)
            texts, spans, removed = [], [], []
            for i, starts in enumerate(part.column("starts")):
                if starts.is_valid:
                    cut = intervals(starts.values.to_numpy(zero_copy_only=False), size, int(counts[i]))
                    spans.append([{"begin": int(a), "end": int(b)} for a, b in cut])
                    removed.append(int((cut[:, 1] - cut[:, 0]).sum()))
                    texts.append(_without(data, i, found, offsets, cut).decode())
                else:
                    spans.append([])
                    removed.append(0)
                    texts.append(part.column("text")[i].as_py())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(texts, pa.string()), pa.array(counts.astype(np.int64)),
                 pa.array(removed, pa.int64()), pa.array(spans, schema.field("spans").type)], schema=schema)
    return run


def remove_repeated_text(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``text`` without repeated passages, ``n_words`` of the
    input, ``n_removed`` words, and the removed ``spans`` as word positions (end exclusive).

    Words keep their bytes and the space after them.  A null text stays null and has no words;
    texts with fewer than ``size`` words stay as they are.  Rows with a null id lose nothing.
    Rows that share an id count as one document: they don't remove each other's words.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    arrow = texts.select("id").limit(0).toArrow().schema.field("id").type

    anchors = texts.mapInArrow(
        _anchors(size, pa.schema([("anchor", pa.int64()), ("id", arrow)])), f"anchor bigint, id {kind}")
    shared = (anchors.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most"))
              .where("least < most").select("anchor"))
    # No document has more anchors than windows, so these lists are no longer than the texts.
    listed = anchors.join(shared, "anchor").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    # A left join like the last one: both read the same shuffled texts.
    found = texts.join(listed, "id", "left").mapInArrow(
        _shared_windows(size, pa.schema([("window", pa.int64()), ("id", arrow), ("start", pa.int32())])),
        f"window bigint, id {kind}, start int")
    earliest = found.groupBy("window").agg(F.min("id").alias("earliest"), F.max("id").alias("latest")).where("earliest < latest")
    starts = (found.join(earliest, "window").where("earliest < id")
              .groupBy("id").agg(F.collect_list("start").alias("starts")))

    span = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    schema = pa.schema([("id", arrow), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("spans", span)])
    return (texts.join(starts, "id", "left")
            .mapInArrow(_cut_texts(size, schema),
                        f"id {kind}, text string, n_words bigint, n_removed bigint, spans array<struct<begin: bigint, end: bigint>>")
            .withColumnRenamed("id", id_col))
