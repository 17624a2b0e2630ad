"""Global orderings computed in parallel: numbering, running sums, next values
and exact order statistics.

A window with an ORDER BY but no PARTITION BY runs in a single task, which
does not survive large inputs.  These operators instead range-partition the
rows on the sort key (sampling splits even a heavily repeated key when the
key is a total order), sort each range, and tag each row with its range
(``_seg``) and position inside it (``_pos``).  The tagged rows are checkpointed,
so the tags stay fixed if a task is re-run.  A small per-range summary, at most
one row per range and group, then carries counts across range boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import checkpoint

_POS_BITS = 33  # monotonically_increasing_id: partition index above bit 33


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def segment(df: DataFrame, order: Sequence[str | Column], num_segments: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order``, sort each range, tag ``_seg``/``_pos``.

    The result is checkpointed to the cluster's checkpoint folder, so the
    tags are a fixed property of the returned DataFrame.
    """
    order_cols = _as_cols(order)
    # Without a fixed count the range shuffle uses the session's partition
    # count and adaptive execution may merge neighbouring ranges of a small
    # input; a merged partition still holds contiguous ranges, so (partition,
    # position) stays the global order.
    ranged = (df.repartitionByRange(num_segments, *order_cols) if num_segments
              else df.repartitionByRange(*order_cols))
    mid = F.monotonically_increasing_id()
    tagged = (
        ranged
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", mid)
        .withColumn("_seg", F.shiftright(F.col("_mid"), _POS_BITS).cast("int"))
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1))
        .drop("_mid")
    )
    return checkpoint(tagged)


def row_numbers(
    df: DataFrame,
    order: Sequence[str | Column],
    out: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... in ``order`` within each ``partition_by`` group.

    Equivalent to ``row_number() OVER (PARTITION BY ... ORDER BY ...)`` when the
    order is total, but no group or global order is ever sorted in one task.
    """
    pb = list(partition_by)
    seg = segment(df, _as_cols(pb) + _as_cols(order))
    summary = seg.groupBy("_seg", *pb).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*pb).orderBy("_seg") if pb else Window.orderBy("_seg")
    summary = summary.withColumn(
        "_off", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    s = summary.select(*[F.col(c).alias(f"_s_{c}") for c in ["_seg", *pb, "_first", "_off"]])
    cond = seg["_seg"] == s["_s__seg"]
    for c in pb:
        cond = cond & seg[c].eqNullSafe(s[f"_s_{c}"])
    # Without groups the summary has one row per range.
    joined = seg.join(s if pb else F.broadcast(s), cond, "inner")
    result = joined.withColumn(
        out, (F.col("_s__off") + F.col("_pos") - F.col("_s__first") + 1).cast("long"))
    return result.drop(*[c for c in joined.columns if c.startswith("_s_")], "_seg", "_pos")


def running_sum(
    df: DataFrame,
    order: Sequence[str | Column],
    weight: str,
    out: str,
    partition_by: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the running total of ``weight`` in ``order`` within each group.

    ``inclusive=False`` gives the total of the strictly earlier rows.
    """
    pb = list(partition_by)
    seg = segment(df, _as_cols(pb) + _as_cols(order))
    in_seg = Window.partitionBy("_seg", *pb).orderBy("_pos")
    local = seg.withColumn(
        "_local", F.sum(weight).over(in_seg.rowsBetween(Window.unboundedPreceding, 0)))
    summary = seg.groupBy("_seg", *pb).agg(F.sum(weight).alias("_n"))
    w = Window.partitionBy(*pb).orderBy("_seg") if pb else Window.orderBy("_seg")
    summary = summary.withColumn(
        "_off", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    s = summary.select(*[F.col(c).alias(f"_s_{c}") for c in ["_seg", *pb, "_off"]])
    cond = local["_seg"] == s["_s__seg"]
    for c in pb:
        cond = cond & local[c].eqNullSafe(s[f"_s_{c}"])
    # Without groups the summary has one row per range.
    joined = local.join(s if pb else F.broadcast(s), cond, "inner")
    total = F.col("_s__off") + F.col("_local")
    if not inclusive:
        total = total - F.col(weight)
    result = joined.withColumn(out, total)
    return result.drop(*[c for c in joined.columns if c.startswith("_s_")], "_seg", "_pos", "_local")


def next_value(df: DataFrame, order: Sequence[str | Column], value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row in the global ``order`` (null for the last).

    Equivalent to ``lead(value) OVER (ORDER BY ...)`` for a total order.
    """
    seg = segment(df, order)
    in_seg = Window.partitionBy("_seg").orderBy("_pos")
    local = (seg.withColumn("_lead", F.lead(value).over(in_seg))
             .withColumn("_is_last", F.lead(F.lit(True)).over(in_seg).isNull()))
    firsts = seg.groupBy("_seg").agg(F.min_by(value, "_pos").alias("_first_value"))
    # One row per non-empty range, so this window sees at most #ranges rows.
    nexts = firsts.select(
        F.col("_seg").alias("_n_seg"),
        F.lead("_first_value").over(Window.orderBy("_seg")).alias("_next_first"))
    joined = local.join(F.broadcast(nexts), local["_seg"] == nexts["_n_seg"], "left")
    result = joined.withColumn(
        out, F.when(F.col("_is_last"), F.col("_next_first")).otherwise(F.col("_lead")))
    return result.drop("_seg", "_pos", "_lead", "_is_last", "_n_seg", "_next_first")


def values_at_ranks(
    df: DataFrame, group: str, value: str, ranks: DataFrame, rank_col: str, out: str
) -> DataFrame:
    """For each (group, k) row of ``ranks``, the k-th smallest non-null ``value`` of the group.

    Values are first counted per (group, value), then a distributed running
    count locates each requested rank, so exact order statistics never gather
    a group's values in one task.  ``ranks`` is small (a few ranks per group).
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("_cnt")))
    cum = running_sum(counts, [value], "_cnt", "_upto", partition_by=[group])
    r = ranks.select(F.col(group).alias("_r_group"), F.col(rank_col).alias("_r_k"), *[
        c for c in ranks.columns if c not in (group, rank_col)])
    cond = ((cum[group] == r["_r_group"]) & (cum["_upto"] - cum["_cnt"] < r["_r_k"])
            & (cum["_upto"] >= r["_r_k"]))
    hit = cum.join(F.broadcast(r), cond, "inner")
    return hit.select(F.col("_r_group").alias(group), F.col("_r_k").alias(rank_col),
                      *[c for c in ranks.columns if c not in (group, rank_col)],
                      F.col(value).alias(out))
