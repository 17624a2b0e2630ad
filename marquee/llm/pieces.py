"""Encode text with a BPE piece model, and decode it, by a table over the text's prefixes.

The encoding of a text ends in a token that follows from the text alone, and what
stands before it is the encoding of the shorter prefix.  So one token for each
prefix holds the encodings of all of them.  An automaton finds the pieces that end at
each place; the right one is the piece that the last token of the prefix before it
does not merge with.  The ids are read off backwards.

Texts are cut where no piece of the model can reach across, and each worker
remembers the parts that come again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices, text_buffer

BLANK = "▁"  # stands for a space in pieces
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
KNOWN_PARTS = 100_000  # parts that a worker remembers, besides as many that it forgets next
KNOWN_LENGTH = 32  # longer parts are not remembered; in texts without spaces a part is a whole line


class PieceModel(dict):
    """Maps parts of text to their ids, packed as 32-bit integers; made from the bytes of a model file."""

    def __init__(self, model: bytes):
        super().__init__()
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [library.id_to_piece(i).replace(BLANK, " ") for i in range(library.get_piece_size())]
        self.bytes, self.ids, self.scores, texts = {}, {}, {}, []
        for i, name in enumerate(names):
            if library.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
                texts.append(bytes([int(name[3:5], 16)]))
            elif library.is_control(i) or library.is_unknown(i):
                texts.append(b"")
            else:
                self.ids[name], self.scores[name] = i, library.get_score(i)
                texts.append(name.encode())
        self.texts = pa.array(texts, pa.large_binary())
        self.older: dict[str, bytes] = {}  # parts that are forgotten next unless they come again
        self.library = library
        self.length = [len(name) for name in names]
        self.name = names
        self.automaton = ahocorasick.Automaton()
        self.lefts: dict[int, dict[int, bool]] = {i: {} for i in self.ids.values()}
        self.pairs = 0
        for name, i in self.ids.items():
            self.automaton.add_word(name, (i, len(name), self.lefts[i]))
        self.automaton.make_automaton()
        if any(" " in name.lstrip(" ") for name in self.ids):
            raise ValueError("a piece goes on after a space; texts cannot be cut at spaces")
        letter = re.compile(f"[{LETTERS}]")
        inner = {b for name in self.ids for a, b in zip(name, name[1:], strict=False) if letter.match(a) and not letter.match(b)}
        marks = "".join(re.escape(c) for c in ",.;:!?\"'()#*$%&<>|" if c not in inner)
        self.parts = re.compile(f"\n| *[{LETTERS}]+(?=[ \n{marks}]|$)| *[^ \n]+| +").findall
        if any("\n" in name for name in self.ids):
            raise ValueError("a piece holds a line feed; texts cannot be cut there")

    def split(self, text: str) -> list[str]:
        """Parts of a text that are encoded on their own."""
        return self.parts(" " + text.replace(BLANK, " ")) if text else []

    def _merged(self, text: str) -> list[str]:
        """Join the adjacent pair with the best score, leftmost first, until none is a piece."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
        while scores and (best := max(scores)) > -np.inf:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], -np.inf)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], -np.inf)
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two pieces next to each other stay as they are; ``left`` may be -1 for none."""
        both = [self.name[left], self.name[right]] if left >= 0 else [self.name[right]]
        whole = "".join(both)
        # If the two make a piece, they would merge.
        found = (left < 0 or whole not in self.ids) and self._merged(whole) == both
        if self.pairs >= 3 * KNOWN_PARTS:
            for lefts in self.lefts.values():
                lefts.clear()
            self.pairs = 0
        self.lefts[right][left] = found
        self.pairs += 1
        return found

    def __missing__(self, part: str) -> bytes:
        found = self.older.get(part) or self._ids(part)
        if len(part) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PARTS:
                self.older = dict(self)
                self.clear()
            self[part] = found
        return found

    def _ids(self, part: str) -> bytes:
        last = [-1] * (len(part) + 1)
        for end, (i, length, lefts) in self.automaton.iter(part):
            end += 1
            if last[end] < 0:
                left = last[end - length]
                apart = lefts.get(left)
                if apart or apart is None and self._stay_apart(left, i):
                    last[end] = i
        ids, at = [], len(part)
        while at:
            if last[at] >= 0:
                ids.append(last[at])
                at -= self.length[last[at]]
            else:  # a character without a piece
                at -= 1
                ids += [self.bytes[b] for b in reversed(part[at].encode())]
        ids.reverse()
        return array("i", ids).tobytes()

    def packed(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def encode(self, text: str) -> list[int]:
        return array("i", self.packed(text)).tolist()

    def decode(self, ids: list[int] | pa.Array) -> str:
        data, _ = text_buffer(self.texts.take(pa.array(ids, pa.int32())))
        return data.tobytes().removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The model of this process; workers keep it from task to task."""
    return PieceModel(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and ``ids`` (array<int>) of the whole text; null counts as empty and has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = piece_model(model).packed
        for part in (p for b in batches for p in slices(b, "text", 1 << 20)):
            ids = [packed(t.as_py() or "") for t in part.column("text")]
            offsets = (np.cumsum([0, *map(len, ids)]) // 4).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(offsets), values)], names=["id", "ids"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids added; null ids give an empty text."""
    @F.arrow_udf("string")
    def decoded(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = piece_model(model).decode

        def texts(part: pa.Array) -> pa.Array:
            # A few hundred at a time: as Python strings texts take up to four times their bytes.
            some = (part.slice(at, 256) for at in range(0, len(part), 256))
            return pa.chunked_array([pa.array([decode(i.values) if i.is_valid else "" for i in ids], pa.string()) for ids in some], pa.string()).combine_chunks()

        return map(texts, parts)  # unlike a loop, this keeps no batch while the next one is read

    return encoded.withColumn(text_col, decoded(ids_col))
