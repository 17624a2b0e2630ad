"""Pack documents into sequences of a fixed number of tokens.

Every document becomes its token ids and an end token.  Longer documents than a
sequence are cut; all else stays whole.  Best-fit decreasing packs the pieces of one
part of the corpus at a time.  Dual-feasible functions bound from below how many
sequences a part needs.  Parts that meet their bound are done; the others give the
documents of their unfilled sequences to one another and are packed anew.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import slices
from marquee.session import checkpoint

#: How byte-level BPE splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def byte_encoding(ranks: bytes) -> tiktoken.Encoding:
    """Encoding of a rank file's contents; the end-of-text string gets the id after the last rank."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


@lru_cache(maxsize=2)
def library_tokenizer(library: bytes) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_buffer(library)


def token_ids(text: str, ranks: bytes, library: bytes) -> np.ndarray:
    """Ids of a text.  The fast encoder gives up on about a million white-space characters in a row; the other takes any text."""
    try:
        return byte_encoding(ranks).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(library_tokenizer(library).encode(text, add_special_tokens=False).ids, np.uint32)


def tokenised_pieces(docs: DataFrame, ranks: bytes, library: bytes, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Pieces (id, piece, start, length, ids_crc32) of at most ``capacity`` tokens; only a first piece is shorter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            owners, numbers, starts, lengths, sums = [], [], [], [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                ids = np.append(token_ids(text or "", ranks, library), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for number, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    owners.append(i)
                    numbers.append(number)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(owners, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], names=["id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    A dual-feasible function maps lengths so that what fits into a sequence still does; the mapped
    total over the capacity is then a bound.  The functions used round long pieces up to a whole
    sequence and short ones down to nothing, or round to multiples of a fraction.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1, dtype=np.int64)
    bound = -(-int((count * sizes).sum()) // capacity)
    n_from, total_to = np.cumsum(count[::-1])[::-1], np.concatenate([[0], np.cumsum(count * sizes)])
    for small in range(1, capacity // 2 + 1):
        whole = int(n_from[capacity - small + 1])
        bound = max(bound, whole - (-int(total_to[capacity - small + 1] - total_to[small]) // capacity))
    for k in range(1, 21):
        scaled = sizes * (k + 1)
        mapped = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)  # in k-ths of a token
        bound = max(bound, -(-int((count * mapped).sum()) // (k * capacity)))
    return bound


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each piece, and each bin's free space: longest first, into the fullest bin that takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit r is set if a bin has r tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = chosen, capacity - space
        free[chosen] = left = space - length
        if left:
            by_space[left].append(chosen)
            spaces |= 1 << left
    return bins, offsets, np.array(free, np.int64)


def _packed_part(capacity: int, turn: int, last: bool):
    """Pack one part; unless it meets its bound, only full sequences are settled."""
    def run(part: pa.Table) -> pa.Table:
        lengths = part.column("length").to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        certified = last or len(free) <= fewest_bins(lengths, capacity)
        settled = np.full(len(lengths), True) if certified else free[bins] == 0
        sequences = (turn << 56) + (part.column("part").to_numpy().astype(np.int64) << 24) + bins
        return (part.drop_columns(["part"]).append_column("sequence_id", pa.array(sequences))
                .append_column("offset", pa.array(offsets)).append_column("settled", pa.array(settled)))
    return run


def pack(docs: DataFrame, ranks: bytes, library: bytes, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
         part_pieces: int = 20_000, rounds: int = 4) -> DataFrame:
    """One row per piece: id, ``piece`` and ``start`` in its document, ``length``, ``ids_crc32``, and its
    place: ``sequence_id`` and ``offset``.

    ``ranks`` and ``library`` are the contents of a tokenizer's rank file and of its file for the tokenizers library.
    Null and empty texts are one end token.  Each input row is a document, also if rows repeat an id.
    ``part_pieces`` bounds what a task packs at once.  Parts exchange documents at most ``rounds`` - 1 times.
    """
    waiting = checkpoint(tokenised_pieces(docs, ranks, library, capacity, end_id, id_col, text_col))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in waiting.schema)
    done = []
    for turn in range(rounds):
        count = waiting.count()
        parts = max(1, -(-count // part_pieces))
        last = turn == rounds - 1 or parts == 1

        placed = checkpoint(
            waiting.withColumn("part", F.pmod(F.xxhash64("id", "piece", F.lit(turn)), F.lit(parts)).cast("int"))
            .groupBy("part").applyInArrow(_packed_part(capacity, turn, last), f"{columns}, sequence_id bigint, offset bigint, settled boolean"))
        done.append(placed.where("settled").drop("settled"))
        waiting = placed.where("not settled").select(*waiting.columns)
        if last or waiting.isEmpty():
            break
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result.withColumnRenamed("id", id_col)
