"""Words and word windows of many texts at once, as 64-bit polynomial (Rabin-Karp) hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Everything works on the UTF-8 bytes of an Arrow text
column with numpy, in pieces of bounded size, so a very long text needs no more
working memory per byte than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Upper-case ASCII letters map to lower case, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 20  # bytes hashed at a time
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``size``."""
    global _powers, _inverses
    if len(_powers) < size:
        def table(base: int) -> np.ndarray:
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)

        _powers, _inverses = table(BASE), table(pow(BASE, -1, 1 << 64))
    return _powers, _inverses


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over the whole 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``first[i]:first[i+1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string column and each text's offsets; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: str, at_most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold ``at_most`` bytes, or are a single text."""
    _, offsets = text_buffer(batch.column(text))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + at_most, "right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def _cut(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The first place from ``at`` on that lies between words: a space or the start of a text."""
    if at >= len(data):
        return len(data)
    limit = int(offsets[np.searchsorted(offsets, at)])
    while at < limit:
        spaces = np.flatnonzero(SPACE[data[at:min(at + 65536, limit)]])
        if len(spaces):
            return at + int(spaces[0])
        at += 65536
    return limit


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of texts laid end to end."""
    starts, ends, hashes, at = [], [], [], 0
    while at < len(data):
        to = _cut(data, offsets, at + _PIECE)
        piece = LOWER[data[at:to]] if lower else data[at:to]
        inside = ~SPACE[piece]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        borders = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, to)] - at
        opens[borders] = inside[borders]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        before = borders[borders > 0] - 1
        closes[before] = inside[before]
        s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        powers, inverses = _power_tables(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * powers[:len(piece)], out=total[1:])
        hashes.append(mixed((total[e] - total[s]) * inverses[s]))
        starts.append(s + at)
        ends.append(e + at)
        at = to
    if not starts:
        none = np.empty(0, np.int64)
        return Words(none, none, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    s = np.concatenate(starts)
    return Words(s, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(s, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words, by joining windows of doubling width."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    total, length, part, width, left = None, 0, hashes, 1, size
    while True:
        if left & 1:
            if total is None:
                total, length = part, width
            else:
                n = len(hashes) - length - width + 1
                total = total[:n] * np.uint64(pow(BASE, width, 1 << 64)) + part[length:length + n]
                length += width
        left >>= 1
        if not left:
            return mixed(total)
        n = len(hashes) - 2 * width + 1
        part = part[:n] * np.uint64(pow(BASE, width, 1 << 64)) + part[width:width + n]
        width *= 2


def within(found: Words, size: int) -> np.ndarray:
    """Which windows of ``size`` words lie inside one text."""
    owners = found.owners()
    n = max(0, len(owners) - size + 1)
    return owners[:n] == owners[size - 1:size - 1 + n]


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    width, n = 1, len(values)
    if n < size:
        return values[:0]
    while 2 * width <= size:
        values = np.minimum(values[:len(values) - width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:n - size + 1], values[rest:rest + n - size + 1])
