"""Rank documents for each query text by the terms they share, like BM25 but in whole numbers.

A document is a vector with one impact for each term, a query one with a count for each
term; the score is their product.  Document vectors are ordered by their length and cut into
buckets.  By the Cauchy-Schwarz inequality no document of a bucket scores more than its longest
vector times the query's, so most queries skip buckets of short vectors.  In the others, the
largest impact that each term has in the bucket bounds what the terms not yet looked at can
add; documents that cannot reach a query's k-th best score are left out.  The rest are scored
in 64-bit integers.

Queries are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import slices
from marquee.operators.ordering import running_sum
from marquee.session import checkpoint, new_run_dir

#: ASCII letters (in lower case), digits and all bytes of other characters make terms; the rest parts them.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

#: Vectors that are searched together.
BUCKET = 4096


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, with A-Z in lower case."""
    return (text or "").encode().translate(TERM_BYTES).split()


def impacts(times: np.ndarray, n_terms: np.ndarray, n_docs: int, total: int) -> np.ndarray:
    """What a term that occurs ``times`` in a document of ``n_terms`` terms adds for each unit of its weight."""
    length = 75 + (25 * n_terms * n_docs) // total
    return (1_000_000_000 * times) // (1000 * times + 12 * length)


def weight(n_docs: int, held_by: int) -> int:
    """Weight of a term that ``held_by`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by + 1)))


def _term_counts(names: dict[bytes, int]):
    """For each text its number of terms, and which of ``names`` it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            totals, offsets, found, times = [], [0], [], []
            for text in part.column("text").to_pylist():
                counts = Counter(terms(text))
                totals.append(counts.total())
                known = sorted((names[t], counts[t]) for t in counts.keys() & names.keys())
                found += [t for t, _ in known]
                times += [n for _, n in known]
                offsets.append(len(found))
            at = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(totals, pa.int64()), pa.ListArray.from_arrays(at, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(at, pa.array(times, pa.int32()))], names=["id", "n_terms", "terms", "times"])
    return run


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column one after the other, and where each list begins."""
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]).astype(np.int64)


@dataclass(frozen=True)
class Corpus:
    """Figures of all documents that scores depend on; ``weights`` has one for each term of the queries."""

    n_docs: int
    total: int
    weights: np.ndarray

    def impacts(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Terms and weighted impacts of a batch's documents, and where each document begins."""
        found, begins = _flat(batch.column("terms"))
        n_terms = np.repeat(batch.column("n_terms").to_numpy(), np.diff(begins))
        return found, self.weights[found] * impacts(_flat(batch.column("times"))[0].astype(np.int64), n_terms, self.n_docs, self.total), begins

    def lengths(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the length of each document's vector."""
        for batch in batches:
            _, values, begins = self.impacts(batch)
            squares = np.concatenate([[0.0], np.cumsum(values.astype(float) ** 2)])
            # Not below the true length, whatever was rounded.
            length = np.sqrt(np.maximum(squares[begins[1:]] - squares[begins[:-1]], 0) + 1e-12 * squares[-1])
            yield batch.append_column("length", pa.array(length))


class _Best:
    """The ``k`` best documents that a task has seen for one query; of equal scores those with the least ids."""

    def __init__(self, k: int, least: int, kind: pa.DataType):
        self.k, self.least = k, least
        self.found = pa.table({"id": pa.array([], kind), "score": pa.array([], pa.int64())})

    def add(self, ids: pa.Array, scores: np.ndarray) -> None:
        found = pa.concat_tables([self.found, pa.table({"id": ids, "score": scores})])
        order = pc.sort_indices(found, sort_keys=[("score", "descending"), ("id", "ascending")], null_placement="at_end")
        self.found = found.take(order[:self.k])
        if len(self.found) == self.k:
            self.least = max(self.least, self.found["score"][-1].as_py())


def search_bucket(values: np.ndarray, owners: np.ndarray, firsts: np.ndarray, longest: float, n_docs: int,
                  query: dict[int, int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a bucket that score at least ``least`` (and above 0), and their scores.

    ``values`` and ``owners`` hold the impacts and documents of term ``t`` at ``firsts[t]:firsts[t + 1]``.
    ``longest`` is the length of the bucket's longest vector, ``query`` has the count of each term.
    """
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    least = max(least, 1)
    if longest * math.sqrt(sum(n * n for n in query.values())) < least:
        return none
    held = [(int(values[firsts[t]:firsts[t + 1]].max()) * n, t, n) for t, n in query.items() if firsts[t] < firsts[t + 1]]
    held.sort(reverse=True)
    left = sum(bound for bound, _, _ in held)
    scores, alive = np.zeros(n_docs, np.int64), None
    for bound, t, n in held:
        if alive is None and left < least:
            # A document without any of the terms so far cannot get there any more.
            alive = scores + left >= least
            if not alive.any():
                return none
        at = slice(firsts[t], firsts[t + 1])
        if alive is None:
            scores[owners[at]] += n * values[at]
        else:
            near = alive[owners[at]]
            scores[owners[at][near]] += n * values[at][near]
        left -= bound
    kept = np.flatnonzero(scores >= least)
    return kept, scores[kept]


def _search(corpus: Corpus, queries: list[dict[int, int]], least: list[int], k: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k, n, schema.field("id").type) for n in least]
        for bucket in (b.slice(at, BUCKET) for b in batches for at in range(0, b.num_rows, BUCKET)):
            found, values, begins = corpus.impacts(bucket)
            order = np.argsort(found, kind="stable")
            owners = np.repeat(np.arange(bucket.num_rows), np.diff(begins))[order]
            values, firsts = values[order], np.searchsorted(found[order], np.arange(len(corpus.weights) + 1))
            longest = pc.max(bucket.column("length")).as_py()
            for query, top in zip(queries, best, strict=True):
                kept, scores = search_bucket(values, owners, firsts, longest, bucket.num_rows, query, top.least)
                if len(kept):
                    top.add(bucket.column("id").take(pa.array(kept)), scores)
        for number, top in enumerate(best):
            if len(top.found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(top.found), number, np.int32)), *[c.combine_chunks() for c in top.found.columns]], schema=schema)
    return run


def _search_block(docs: DataFrame, items: list, k: int) -> DataFrame:
    """The best documents for one block of queries: (item, id, score), at most ``k`` of each task for each item."""
    names: dict[bytes, int] = {}
    queries = [{names.setdefault(t, len(names)): n for t, n in Counter(terms(text)).items()} for text in items]
    spark, kind = docs.sparkSession, docs.schema["id"].dataType.simpleString()
    path = new_run_dir(spark, "term_counts")
    docs.mapInArrow(_term_counts(names), f"id {kind}, n_terms bigint, terms array<int>, times array<int>").write.parquet(path)
    vectors = spark.read.parquet(path)

    n_docs, total = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = dict(vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect())  # a row for each term of the block
    corpus = Corpus(n_docs, total, np.array([weight(n_docs, held_by.get(t, 0)) for t in range(len(names))], np.int64))

    lengths = vectors.where("size(terms) > 0").mapInArrow(
        corpus.lengths, f"id {kind}, n_terms bigint, terms array<int>, times array<int>, length double")
    # Equal vectors may span several ranges.
    ordered = checkpoint(lengths.repartitionByRange(F.desc("length"), F.xxhash64("id")).sortWithinPartitions(F.desc("length")))

    arrow = docs.select("id").limit(0).toArrow().schema.field("id").type
    schema = pa.schema([("item", pa.int32()), ("id", arrow), ("score", pa.int64())])
    shape = f"item int, id {kind}, score bigint"
    # The longest vectors give each query a score that its best documents reach.
    cut = ordered.approxQuantile("length", [max(0.0, 1 - BUCKET / max(n_docs, 1))], 0.001) or [0.0]
    first = ordered.where(F.col("length") >= cut[0]).mapInArrow(_search(corpus, queries, [0] * len(items), k, schema), shape)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
    # A row for each query of the block.
    least = dict(first.withColumn("rank", place).where(F.col("rank") == k).select("item", "score").collect())
    return ordered.mapInArrow(_search(corpus, queries, [least.get(i, 0) for i in range(len(items))], k, schema), shape)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = 4 << 20) -> DataFrame:
    """One row for each item and each of its ``k`` best documents: item id, ``rank`` from 1, document id, ``score``.

    A document's score sums weight times impact of the item's terms, repeated ones as often as the item has
    them.  Documents with a score of 0 are left out, so an item without terms has no rows.  Equal scores are
    ranked by the document's id, a null id last.  Every row of ``docs`` is a document and every row of
    ``items`` an item, also if ids repeat or are null.  ``block_bytes`` is how much text of items is searched
    for at once; a longer text is a block of its own.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = checkpoint(items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item_text"))
                       .withColumn("row", F.monotonically_increasing_id())
                       .withColumn("bytes", F.coalesce(F.octet_length("item_text"), F.lit(0)) + 64))
    blocks = checkpoint(running_sum(items, ["row"], "bytes", "upto", inclusive=False)
                        .select("row", "item_id", "item_text", F.expr(f"upto div {block_bytes}").alias("block")))
    found = None
    for (block,) in blocks.select("block").distinct().orderBy("block").collect():  # a number for each block_bytes of text
        rows = blocks.where(F.col("block") == block).orderBy("row").collect()
        named = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = _search_block(docs, [r.item_text for r in rows], k)
        place: Column = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        best = (best.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(named), "item")
                .select(F.col("item_id").alias(item_id_col), "rank", F.col("id").alias("found_id"), "score"))
        found = best if found is None else found.union(best)
    if found is None:
        found = items.select(F.col("item_id").alias(item_id_col), F.lit(0).alias("rank"), F.lit(None).cast(docs.schema["id"].dataType).alias("found_id"),
                             F.lit(0).cast("bigint").alias("score")).limit(0)
    return found.withColumnRenamed("found_id", id_col)
