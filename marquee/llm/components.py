"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b), one row (node, component) per node; a component is named by its least node.

    Alternates large-star and small-star steps: every node's neighbours are linked to the least
    of them, until nothing changes.  Each step is two aggregates and joins, so a node with very
    many neighbours is split like any skewed join key; the number of steps grows with the
    logarithm of the longest path.  Self-loops give a component of one node; nulls are ignored.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    alone = edges.where("a = b").select(F.col("a").alias("node"))
    edges = checkpoint(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = checkpoint(
            small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    named = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    heads = edges.select(F.col("b").alias("node")).union(alone).distinct().join(named, "node", "left_anti")
    return named.union(heads.select("node", F.col("node").alias("component")))
