"""Group documents whose sets of word shingles are nearly equal.

Every document gets a signature of 64 minhash values of 16 bits.  Two sets of
similarity J differ in about (1 - J) of the places; ``allowed_distance`` is the
number of places that pairs at the threshold exceed once in 100,000 times.  A
multi-index finds every pair within that distance: signatures are cut into
chunks, each chunk allows one error, and by the pigeonhole principle two
signatures within the distance agree on at least one chunk up to its error.
Errors are enumerated by leaving out one place of the chunk at a time.

Signatures that share a key are compared with each other, once for each distinct group
of documents, and those within the distance form a neighbourhood.  Inside it, full shingle
sets are compared.  Both comparisons work on blocks of bounded size, and of the links only a
spanning forest leaves a task, so a group of thousands of near copies never becomes a list
of all its pairs.  Equal sets are one node from the start.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.words import mixed, slices, text_buffer, windows, within, words
from marquee.session import checkpoint, shuffles_released

PLACES = 64
_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 32, PLACES, dtype=np.uint32) | np.uint32(1)
_ADDENDS = _random.integers(0, 1 << 32, PLACES, dtype=np.uint32)


def allowed_distance(percent: int, places: int = PLACES, miss: float = 1e-5) -> int:
    """Least distance that a pair at the threshold exceeds with a probability of at most ``miss``."""
    differ, tail, distance = 1 - percent / 100, 1.0, -1
    while tail > miss and distance < places - 1:
        distance += 1
        tail -= math.comb(places, distance) * differ**distance * (1 - differ) ** (places - distance)
    return distance


def chunks(distance: int, places: int = PLACES) -> list[tuple[range, bool]]:
    """Chunks of a signature and whether each allows an error.

    The errors allowed, plus one for each chunk, add up to ``distance + 1``; so ``distance``
    errors cannot break every chunk.
    """
    loose, exact = divmod(distance + 1, 2)
    weights = np.array([1.25] * loose + [0.75] * exact)
    bounds = np.round(np.concatenate([[0], np.cumsum(weights)]) / weights.sum() * places).astype(int)
    return [(range(bounds[i], bounds[i + 1]), i < loose) for i in range(len(weights))]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a shorter text is one shingle of all its words."""
    found = words(*text_buffer(column), lower=True)
    inside = within(found, size)
    hashes = windows(found.hashes, size)
    for first, last in zip(found.first[:-1], found.first[1:], strict=True):
        n = last - first
        if n >= size:
            yield np.unique(hashes[first:last - size + 1][inside[first:last - size + 1]])
        elif n:
            yield windows(found.hashes[first:last], int(n)) ^ np.uint64(n)
        else:
            yield np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Low 16 bits of the least value of each permutation."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(PLACES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 4096):
        values = short[None, at:at + 4096] * _FACTORS[:, None] + _ADDENDS[:, None]
        np.minimum(least, values.min(1), out=least)
    return least.astype(np.uint16)


def _sketch(size: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            counts, digests, signatures = [], [], []
            for s in shingle_sets(part.column("text"), size):
                counts.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                schema=schema)
    return run


def _keys(distance: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, 8192) for b in batches for at in range(0, b.num_rows, 8192)):
            places = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint16)
            places = places.reshape(-1, PLACES).astype(np.uint64)
            for number, (chunk, loose) in enumerate(chunks(distance)):
                for left_out in chunk if loose else [-1]:
                    key = np.full(len(places), number * PLACES + left_out + 1, np.uint64)
                    for place in chunk:
                        if place != left_out:
                            key = mixed(key ^ places[:, place])
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), part.column("id")], schema=schema)
    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from products of the incidence matrix's shared columns."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owners, column = owners[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    total = np.zeros((len(sets), len(sets)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [at, at + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owners[a:b], column[a:b] - at] = 1
        total += part @ part.T
    return total


def _forest(linked: np.ndarray, own: np.ndarray) -> list[tuple[int, int]]:
    """Edges that keep what ``linked`` connects connected, given each row's own block.

    Two different blocks have linked their own rows already: only edges that join such parts are needed.
    """
    inside = own[:, None] == own[None, :]
    one_block = bool(inside.all())
    new, edges = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        waiting, seen = [root] if new[root] else [], []
        new[root] = False
        while waiting or seen:
            if waiting:
                at = waiting.pop()
                seen.append(at)
                reached = np.flatnonzero(linked[at] & inside[at] & new)
                new[reached] = False
                waiting += reached.tolist()
                if one_block:
                    edges += [(at, int(x)) for x in reached]
            else:
                reached = np.flatnonzero(linked[seen[-1]] & new)
                if len(reached):
                    edges.append((seen[-1], int(reached[0])))
                    new[reached[0]] = False
                    waiting.append(int(reached[0]))
                else:
                    seen.pop()
    return edges


def _near_signatures(distance: int, schema: pa.Schema):
    """Link the signatures of a block that differ in at most ``distance`` places."""
    def run(block: pa.Table) -> pa.Table:
        ids = block.column("id").combine_chunks()
        places = np.frombuffer(b"".join(block.column("signature").to_pylist()), np.uint16).reshape(-1, PLACES)
        differ = np.zeros((len(places), len(places)), np.uint8)
        for place in places.T:
            differ += place[:, None] != place[None, :]
        edges = np.array(_forest(differ <= distance, block.column("own").to_numpy()), np.int64).reshape(-1, 2)
        return pa.Table.from_arrays([ids.take(pa.array(edges[:, 0])), ids.take(pa.array(edges[:, 1]))], schema=schema)
    return run


def _in_blocks(rows: DataFrame, node: str) -> DataFrame:
    """Deal each group's rows to ``blocks`` blocks, and each row to all pairs of blocks (low, high) that its ``own`` is in."""
    return (rows.withColumn("own", F.pmod(F.xxhash64(node), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other", "blocks"))


def near_signatures(sets: DataFrame, percent: int, schema: pa.Schema, block_docs: int = 2000) -> DataFrame:
    """Links (a, b) that connect all ``sets`` (id, signature) whose signatures are within the distance for ``percent``."""
    kind, distance = sets.schema["id"].dataType.simpleString(), allowed_distance(percent)
    keys = sets.select("id", "signature").mapInArrow(_keys(distance, pa.schema([("key", pa.int64()), ("id", schema.field("a").type)])), f"key bigint, id {kind}")
    # Near copies agree on many keys: of those with the same documents, one is enough.
    held = [F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")]
    groups = keys.groupBy("key").agg(*held).where("least < most").groupBy("least", "most", "n", "x", "y").agg(F.min("key").alias("key"))
    groups = checkpoint(groups.select("key", F.ceil(F.col("n") / block_docs).cast("int").alias("blocks")))
    return (_in_blocks(keys.join(groups, "key"), "id").join(sets.select("id", "signature"), "id")
            .groupBy("key", "low", "high").applyInArrow(_near_signatures(distance, schema), f"a {kind}, b {kind}"))


def _links(size: int, percent: int, schema: pa.Schema):
    def run(block: pa.Table) -> pa.Table:
        ids = block.column("id").combine_chunks()
        sets = [s for chunk in block.column("text").chunks for s in shingle_sets(chunk, size)]
        n, both = np.array([len(s) for s in sets]), _overlaps(sets)
        edges = np.array(_forest(100 * both >= percent * (n[:, None] + n[None, :] - both), block.column("own").to_numpy()), np.int64).reshape(-1, 2)
        return pa.Table.from_arrays([ids.take(pa.array(edges[:, 0])), ids.take(pa.array(edges[:, 1]))], schema=schema)
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                    block_docs: int = 500, block_shingles: int = 250_000) -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts compare by their words with A-Z in lower case.  Documents are linked if their sets of
    ``size``-word shingles overlap in at least ``percent`` of their union, and a component is what
    links connect, named by its least id, whose row alone is ``kept``.  Texts that are null or have
    no word are linked with nothing.  Rows that repeat an id share its component.  Rows with a null
    id are kept, outside any component (null).  ``block_docs`` and ``block_shingles`` bound what a task
    compares at once; larger neighbourhoods are compared block against block.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    arrow = texts.select("id").limit(0).toArrow().schema.field("id").type
    with shuffles_released(docs.sparkSession):
        sketches = checkpoint(texts.mapInArrow(
            _sketch(size, pa.schema([("id", arrow), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())])),
            f"id {kind}, n_shingles bigint, digest binary, signature binary"))

        sets = (sketches.where("digest is not null and id is not null").groupBy("digest")
                .agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")))
        sets = checkpoint(sets)
        pair = pa.schema([("a", arrow), ("b", arrow)])
        near = connected_components(near_signatures(sets, percent, pair))

        near = checkpoint(near.join(sets.select(F.col("id").alias("node"), "n_shingles"), "node"))
        blocks = near.groupBy("component").agg(
            F.greatest(F.ceil(F.count("*") / block_docs), F.ceil(F.sum("n_shingles") / block_shingles)).cast("int").alias("blocks"))
        placed = _in_blocks(near.join(blocks, "component"), "node").select(F.col("node").alias("id"), "component", "own", "low", "high")
        links = (texts.join(placed, "id").groupBy("component", "low", "high")
                 .applyInArrow(_links(size, percent, pair), f"a {kind}, b {kind}"))
        named = connected_components(links)

    groups = (sets.select("digest", F.col("id").alias("node")).join(named, "node", "left")
              .select("digest", F.coalesce("component", "node").alias("component")))
    return (sketches.join(groups, "digest", "left")
            .select("id", "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
            .withColumnRenamed("id", id_col))
