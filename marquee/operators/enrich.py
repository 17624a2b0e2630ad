"""Enrichment: backfill release dates and money from saved lookup answers,
resolve titles through a caller-supplied resolver, and repair language names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import parse_iso_date

#: Lookup statuses that count as an answer; ``error`` requests are retried.
ANSWERED = ("ok", "empty")

#: Fixed names for codes the language code table lacks or names poorly.
LANGUAGE_OVERRIDES = {"sh": "Serbo-Croatian", "kn": "Kannada"}

#: Names that mean "no name": empty text and the placeholder '?????'.
PLACEHOLDER_NAMES = ("", "?????")


def resolve_release_dates(hits: DataFrame, titles: DataFrame) -> DataFrame:
    """Release date per title from the saved date lookup log.

    For each title of ``titles`` (one ``title`` column), the latest answered
    request (``ok`` or ``empty``) decides: its rank-1 hit date read as
    ``yyyy-MM-dd``, or null for an empty answer, blank or bad date text, or
    a title with no answered request.  One row per distinct title.
    """
    wanted = titles.select("title").distinct()
    answered = (hits.where(F.col("status").isin(*ANSWERED))
                .join(wanted, "title", "left_semi"))
    latest = answered.groupBy("title").agg(F.max("requested_at").alias("requested_at"))
    first_hits = (answered.where((F.col("status") == "ok") & (F.col("hit_rank") == 1))
                  .select("title", "requested_at",
                          parse_iso_date("hit_release_date").alias("hit_date")))
    chosen = (latest.join(first_hits, ["title", "requested_at"], "left")
              .groupBy("title").agg(F.min("hit_date").alias("release_date")))
    return wanted.join(chosen, "title", "left").select("title", "release_date")


def pending_lookups(hits: DataFrame, titles: DataFrame) -> DataFrame:
    """Titles still lacking an answered request, with their count of failed ones."""
    wanted = titles.select("title").distinct()
    log = hits.join(wanted, "title", "left_semi")
    per_title = log.groupBy("title").agg(
        F.count_if(F.col("status").isin(*ANSWERED)).alias("_answered"),
        F.count_if(F.col("status") == "error").alias("failed_attempts"))
    return (wanted.join(per_title, "title", "left")
            .where(F.coalesce(F.col("_answered"), F.lit(0)) == 0)
            .select("title", F.coalesce("failed_attempts", F.lit(0)).cast("long").alias("failed_attempts")))


def backfill_nulls(df: DataFrame, lookup: DataFrame, key: str, col: str) -> DataFrame:
    """Fill null ``col`` from a one-row-per-``key`` lookup; known values stay."""
    lk = lookup.select(F.col(key).alias("_lk_key"), F.col(col).alias("_lk_val"))
    joined = df.join(lk, df[key] == lk["_lk_key"], "left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_lk_val"))).drop("_lk_key", "_lk_val")


def money_patch(money: DataFrame) -> DataFrame:
    """One cached answer per id: its first line by (batch_no, line_no)."""
    first = F.min(F.struct("batch_no", "line_no", "title", "release_date", "budget", "revenue"))
    return (money.groupBy("id").agg(first.alias("_a"))
            .select("id", "_a.title", "_a.release_date", "_a.budget", "_a.revenue",
                    "_a.batch_no", "_a.line_no"))


def audit_dates(looked_up: DataFrame, money: DataFrame) -> DataFrame:
    """Check the release dates of ``looked_up`` movies, found by title, against the dates saved for their ids.

    A title can name several films, so its date may be another film's.  The saved date is that of
    the id's first cached money answer.  ``verdict`` is ``confirmed`` if the dates are equal,
    ``contradicted`` if they differ and ``unconfirmed`` if no date is saved.
    """
    saved = money_patch(money).select("id", F.col("release_date").alias("saved_date"))
    verdict = (F.when(F.col("saved_date").isNull(), "unconfirmed")
               .when(F.col("saved_date") == F.col("release_date"), "confirmed").otherwise("contradicted"))
    return looked_up.join(saved, "id", "left").select("id", "title", "release_date", "saved_date", verdict.alias("verdict"))


def backfill_zeros(df: DataFrame, patch: DataFrame, key: str = "id",
                   cols: Sequence[str] = ("budget", "revenue")) -> DataFrame:
    """Replace a 0 in each of ``cols`` with the patch's value for the key, when not null.

    Each column is patched on its own; non-zero values stay.  ``patch`` must
    hold at most one row per key (see :func:`money_patch`).
    """
    p = patch.select(F.col(key).alias("_p_key"), *[F.col(c).alias(f"_p_{c}") for c in cols])
    joined = df.join(p, df[key] == p["_p_key"], "left")
    for c in cols:
        joined = joined.withColumn(
            c, F.when((F.col(c) == 0) & F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}")).otherwise(F.col(c)))
    return joined.drop("_p_key", *[f"_p_{c}" for c in cols])


def repair_names(items: DataFrame, codes: DataFrame, code: str = "iso_639_1",
                 name: str = "name", out: str = "name") -> DataFrame:
    """Repair missing names of coded items.

    A null, empty or placeholder name takes the fixed override for its code,
    else the code table's name, else null.  The code table is a small fixed
    list (ISO 639-1); the join is planned by Spark from its measured size.
    """
    table = codes.select(F.col("iso_639_1").alias("_code"), F.col("name").alias("_table_name"))
    overrides = F.create_map(*[F.lit(x) for kv in LANGUAGE_OVERRIDES.items() for x in kv])
    joined = items.join(table, items[code] == table["_code"], "left")
    missing = F.col(name).isNull() | F.col(name).isin(*PLACEHOLDER_NAMES)
    repaired = F.when(missing, F.coalesce(F.try_element_at(overrides, F.col(code)), F.col("_table_name"))
                      ).otherwise(F.col(name))
    return joined.withColumn(out, repaired).drop("_code", "_table_name")


# --- remote lookups ---------------------------------------------------------

#: A resolver answers a batch of keys: it gets a pandas Series of keys and
#: returns a DataFrame with the key column, the answer columns and ``status``.
Resolver = Callable[[pd.Series], pd.DataFrame]


def resolve_keys(df: DataFrame, key: str, resolver: Resolver, answer_schema: T.StructType,
                 slices: int | None = None) -> DataFrame:
    """Look up each distinct ``key`` once through ``resolver``, in parallel.

    The distinct keys are spread over ``slices`` tasks, by default one for each task
    slot, and each task hands Arrow batches of keys to the
    resolver.  ``answer_schema`` lists the key column, the answer columns and
    ``status``.  Tasks may be re-run, so resolvers must be idempotent; save
    the answers (see :func:`marquee.plans.lookups.checkpointed_money_lookup`) before
    relying on them.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    # Adaptive execution merges small partitions into one task, but not those of a repartition of their
    # own; by the key itself it would fall together with that of distinct.
    keys = keys.repartition(slices or df.sparkSession.sparkContext.defaultParallelism, F.xxhash64(key))
    names = [f.name for f in answer_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = resolver(batch[key])
            yield answers[names]

    return keys.mapInPandas(run, schema=answer_schema)
