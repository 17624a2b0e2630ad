"""Data-quality profiles, summary statistics and key checks.

Profiles are single aggregates over the feed (one pass, map-side partial
aggregation).  Exact quantiles use a parallel running count over the
distinct values (:func:`marquee.operators.ordering.values_at_ranks`) rather
than an aggregate that gathers a column's values into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import ascii_digit_id, is_ascii_digits, percent
from marquee.operators.clean import MIN_AMOUNT
from marquee.operators.ordering import values_at_ranks
from marquee.schemas import STAR_SPECS, TableSpec


def null_profile(parsed: DataFrame, cols: Sequence[str] = ("id", "title", "release_date")) -> DataFrame:
    """Per column: null and non-null line counts and the null share in percent (2 places)."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
    one = parsed.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count")) for c in cols]))
    rows = one.select("_total", stack.alias("_r")).select("_total", "_r.*")
    return rows.select(
        "column_name", F.col("null_count").cast("long"),
        (F.col("_total") - F.col("null_count")).cast("long").alias("non_null_count"),
        percent(F.col("null_count"), F.col("_total")).alias("null_pct"))


def zero_profile(parsed: DataFrame, budget: str = "budget", revenue: str = "revenue") -> DataFrame:
    """Lines with budget or revenue 0 against lines with both known."""
    zero = (F.col(budget) == 0) | (F.col(revenue) == 0)
    return parsed.agg(F.count_if(zero).cast("long").alias("rows_with_zero"),
                      F.count_if(~zero).cast("long").alias("rows_both_nonzero"))


def duplicate_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Total lines and lines repeating an earlier identical line (first copies not counted)."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("long").alias("total_rows"),
                      F.sum(F.col("_n") - 1).cast("long").alias("duplicate_rows")).na.fill(0)


def retention_profile(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after cleaning, rows removed and the share kept (2 places)."""
    tagged = (before.select(F.lit(1).alias("_b"), F.lit(0).alias("_a"))
              .unionByName(after.select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))))
    counts = tagged.agg(F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("rows_before"),
                        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("rows_after"))
    return counts.select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
        percent(F.col("rows_after"), F.col("rows_before")).alias("pct_kept"))


def rejected_rows(parsed: DataFrame, minimum: float = MIN_AMOUNT) -> DataFrame:
    """Lines with a non-numeric id, or budget or revenue under ``minimum``, with the first reason."""
    reason = (F.when(~is_ascii_digits("id"), "bad_id")
              .when(F.col("budget") < minimum, "low_budget")
              .when(F.col("revenue") < minimum, "low_revenue"))
    return (parsed.select("source_file", "line_no", "id", "title", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def measures_long(star: dict[str, DataFrame]) -> DataFrame:
    """(measure, value) for the rating measures of dim_ratings and the money of fact_movies."""
    r = star["dim_ratings"]
    f = star["fact_movies"]
    parts = [r.select(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
             for m in ("avg_rating", "total_ratings", "std_dev")]
    parts += [f.select(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
              for m in ("budget", "revenue")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MEASURES = ("avg_rating", "total_ratings", "std_dev", "budget", "revenue")


def _measure_frame(long: DataFrame, measures: Sequence[str]) -> DataFrame:
    spark = long.sparkSession
    return spark.createDataFrame([(m, i) for i, m in enumerate(measures)], "measure string, _ord int")


def describe_measures(long: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per measure (nulls ignored)."""
    stats = long.groupBy("measure").agg(
        F.count("value").cast("long").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"))
    out = _measure_frame(long, measures).join(stats, "measure", "left")
    return (out.select("measure", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                       "mean", "stddev", "min", "max").orderBy("measure"))


def _exact_quantiles(long: DataFrame, probs: dict[str, float]) -> DataFrame:
    """(measure, p25, p50, p75 ...) with the value at position ceil(p * n), from 1."""
    counts = long.where(F.col("value").isNotNull()).groupBy("measure").agg(F.count(F.lit(1)).alias("_n"))
    ranks = counts.select("measure", F.explode(F.array(*[
        F.struct(F.lit(name).alias("_q"), F.ceil(F.col("_n") * p).cast("long").alias("_k"))
        for name, p in probs.items()])).alias("_r")).select("measure", "_r._q", "_r._k")
    hits = values_at_ranks(long, "measure", "value", ranks, "_k", "_v")
    return hits.groupBy("measure").pivot("_q", list(probs)).agg(F.first("_v"))


def summary_measures(long: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """describe_measures plus exact quartiles (observed values, position ceil(p * n))."""
    base = describe_measures(long, measures)
    q = _exact_quantiles(long, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return (base.join(q, "measure", "left")
            .select("measure", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")
            .orderBy("measure"))


def approx_summary_measures(long: DataFrame, measures: Sequence[str] = MEASURES,
                            accuracy: int = 10000) -> DataFrame:
    """describe_measures plus approximate quartiles (rank error about 1/accuracy)."""
    base = describe_measures(long, measures)
    q = long.groupBy("measure").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    q = q.select("measure", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                 F.col("_q")[2].alias("p75"))
    return (base.join(q, "measure", "left")
            .select("measure", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max")
            .orderBy("measure"))


def boxplot_stats(df: DataFrame, cols: Sequence[str] = ("budget", "revenue")) -> DataFrame:
    """Quartiles (linear interpolation at p * (n - 1)), whiskers and outlier counts."""
    long = None
    for c in cols:
        part = df.select(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
        long = part if long is None else long.unionByName(part)
    long = long.where(F.col("value").isNotNull())
    counts = long.groupBy("measure").agg(F.count(F.lit(1)).alias("_n"))
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    pos = {name: (F.col("_n") - 1) * p for name, p in probs.items()}
    ranks = counts.select("measure", F.explode(F.array(*[
        F.struct(F.lit(name).alias("_q"), (F.floor(pos[name]) + 1 + side).cast("long").alias("_k"),
                 F.lit(side).alias("_side"), (pos[name] - F.floor(pos[name])).alias("_frac"))
        for name in probs for side in (0, 1)])).alias("_r")).select("measure", "_r.*")
    # Clamp the upper neighbour to n for p = 1 edge cases.
    ranks = ranks.join(counts, "measure").withColumn("_k", F.least("_k", "_n")).drop("_n")
    hits = values_at_ranks(long, "measure", "value", ranks, "_k", "_v")
    interp = (hits.groupBy("measure", "_q")
              .agg(F.first("_frac").alias("_frac"),
                   F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo"),
                   F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi"))
              .select("measure", "_q", (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("_val")))
    quart = interp.groupBy("measure").pivot("_q", list(probs)).agg(F.first("_val"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = quart.select("measure", (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo_f"),
                          (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi_f"))
    # One row per measure: a broadcast of a table bounded by len(cols).
    flagged = long.join(F.broadcast(fences), "measure")
    whiskers = flagged.groupBy("measure").agg(
        F.min(F.when(F.col("value") >= F.col("_lo_f"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_hi_f"), F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < F.col("_lo_f")) | (F.col("value") > F.col("_hi_f")))
        .cast("long").alias("outliers"))
    return (quart.join(whiskers, "measure")
            .select("measure", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")
            .orderBy("measure"))


# --- key checks -------------------------------------------------------------

def _pk_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    nulls = df.where(null_key).agg(F.count(F.lit(1)).alias("_v"))
    dup = (df.where(~null_key).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).agg(F.sum("_n").alias("_v")))
    return nulls.unionByName(dup).agg(F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias("violations"))


def _fk_violations(child: DataFrame, cols: Sequence[str], parent: DataFrame,
                   parent_cols: Sequence[str]) -> DataFrame:
    p = parent.select(*[F.col(pc).alias(c) for c, pc in zip(cols, parent_cols)]).distinct()
    orphans = child.select(*cols).join(p, list(cols), "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("violations"))


def check_constraints(star: dict[str, DataFrame],
                      specs: dict[str, TableSpec] | None = None) -> DataFrame:
    """One row per primary and foreign key with its number of violating rows.

    Primary keys count rows with a null key or a key held by several rows;
    foreign keys count child rows (null keys included) with no parent row.
    """
    specs = specs or STAR_SPECS
    parts = []
    for name, spec in specs.items():
        parts.append(_pk_violations(star[name], spec.key)
                     .select(F.lit(f"pk_{name}").alias("constraint_name"), "violations"))
    for name, spec in specs.items():
        for fk in spec.foreign_keys:
            parts.append(_fk_violations(star[name], fk.columns, star[fk.parent], fk.parent_columns)
                         .select(F.lit(f"fk_{name}_{fk.parent}").alias("constraint_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- cleaning diagnostics ---------------------------------------------------

def title_dedup_losses(first_per_id: DataFrame, first_per_title: DataFrame) -> DataFrame:
    """Valid lines dropped because an earlier line had the same exact title."""
    key = ["source_file", "line_no"]
    lost = (first_per_id.join(first_per_title.select(*key), key, "left_anti")
            .where(is_ascii_digits("id") & F.col("title").isNotNull())
            .withColumn("lost_id", ascii_digit_id("id")).where(F.col("lost_id").isNotNull()))
    kept = first_per_title.where(F.col("title").isNotNull()).select("title", F.col("id").alias("kept_id_text"))
    return lost.join(kept, "title", "inner").select("lost_id", "title", "kept_id_text")


def incomplete_movies(valid: DataFrame) -> DataFrame:
    """Deduplicated valid movies needing a date, a budget or a revenue."""
    flagged = valid.select("id", "title", F.col("release_date").isNull().alias("needs_date"),
                           (F.col("budget") == 0).alias("needs_budget"),
                           (F.col("revenue") == 0).alias("needs_revenue"))
    return flagged.where(F.col("needs_date") | F.col("needs_budget") | F.col("needs_revenue"))


def list_name_conflicts(country_items: DataFrame, language_items: DataFrame) -> DataFrame:
    """Codes delivered with at least two distinct non-null names, per list kind."""
    items = (country_items.select(F.lit("country").alias("kind"), F.col("iso_3166_1").alias("code"), "name")
             .unionByName(language_items.select(F.lit("language").alias("kind"),
                                                F.col("iso_639_1").alias("code"), "name")))
    distinct = items.where(F.col("code").isNotNull() & F.col("name").isNotNull()).distinct()
    per_code = distinct.groupBy("kind", "code").agg(
        F.count(F.lit(1)).cast("long").alias("name_count"), F.sort_array(F.collect_list("name")).alias("names"))
    return per_code.where(F.col("name_count") >= 2)
