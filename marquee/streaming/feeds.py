"""Streaming ingestion of the movie feed and the cached money answers.

Sources are landing folders that new files arrive in; each job reads them
with a fixed schema, checkpoints its progress, and is run with an
``availableNow`` trigger (process what has landed, then stop), so it can be
scheduled and restarted at will.

Exactly-once effects come from two places: the Parquet file sink's commit
log for append-only outputs, and order-independent, idempotent merges for
keyed tables (the newest version per movie, the earliest answer per id; see
:mod:`marquee.sources.keyed`), so a micro-batch re-run after a failure
leaves the table as it was, and a micro-batch costs work proportional to the
batch.  No line is dropped for lateness: the keyed tables keep their state in
the table itself, not in a watermarked state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import ascii_digit_id, is_ascii_digits, parse_amount, parse_release_date
from marquee.schemas import MONEY_BATCHES, MOVIES_RAW
from marquee.sources.keyed import KeyedTable

#: Files taken per micro-batch; bounds the work of one batch.
FILES_PER_BATCH = 64

LATEST_VERSIONS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()), T.StructField("budget", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()), T.StructField("extracted_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
])


def _stream(spark: SparkSession, landing: str, schema: T.StructType) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(landing))


def line_verdict() -> F.Column:
    """First rule a feed line breaks on its own: bad id, then missing title."""
    return (F.when(~is_ascii_digits("id"), "bad_id")
            .when(F.col("title").isNull(), "missing_title"))


def run_quarantine_stream(spark: SparkSession, landing: str, clean_out: str, quarantine_out: str,
                          checkpoint: str) -> None:
    """Check each arriving feed line: passing lines go to ``clean_out``, failing
    lines (with their reason) to ``quarantine_out``.  Both are Parquet file sinks,
    whose commit logs make a restart neither lose nor repeat a line."""
    checked = _stream(spark, landing, MOVIES_RAW).withColumn("reason", line_verdict())
    passing = checked.where(F.col("reason").isNull()).drop("reason")
    failing = checked.where(F.col("reason").isNotNull()).select("source_file", "line_no", "id", "title", "reason")
    queries = [
        passing.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/clean")
        .trigger(availableNow=True).start(clean_out),
        failing.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True).start(quarantine_out),
    ]
    for q in queries:
        q.awaitTermination()


def latest_versions_table(root: str) -> KeyedTable:
    """Newest extracted version per movie id; ties go to the greater file, then line."""
    return KeyedTable(root, LATEST_VERSIONS, "id", ["extracted_at", "source_file", "line_no"], F.max)


def run_latest_versions_stream(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Keep, per usable movie id, the newest extracted version of the feed in ``table``.

    Late lines never replace newer versions and repeated lines change nothing,
    because each micro-batch is merged by taking the greatest version per id.
    """
    lines = _stream(spark, landing, MOVIES_RAW)
    usable = (lines.withColumn("id", ascii_digit_id("id"))
              .where(F.col("id").isNotNull() & F.col("title").isNotNull())
              .select("id", "title", parse_release_date("release_date").alias("release_date"),
                      parse_amount("budget").alias("budget"), parse_amount("revenue").alias("revenue"),
                      "extracted_at", "source_file", "line_no"))
    keyed = latest_versions_table(table)
    q = (usable.writeStream.foreachBatch(keyed.apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    keyed.compact(spark)


def latest_versions(spark: SparkSession, table: str) -> DataFrame:
    return latest_versions_table(table).read(spark).select(
        "id", "title", "release_date", "budget", "revenue", "extracted_at")


def money_patch_keyed(root: str) -> KeyedTable:
    """Earliest answer per id by (batch_no, line_no)."""
    return KeyedTable(root, MONEY_BATCHES, "id", ["batch_no", "line_no"], F.min)


def run_money_patch_stream(spark: SparkSession, landing: str, table: str, checkpoint: str) -> None:
    """Fold arriving money answers into ``table``: one answer per id, its earliest
    (batch_no, line_no); later answers for the id are ignored."""
    keyed = money_patch_keyed(table)
    q = (_stream(spark, landing, MONEY_BATCHES).writeStream.foreachBatch(keyed.apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    keyed.compact(spark)


def money_patch_table(spark: SparkSession, table: str) -> DataFrame:
    return money_patch_keyed(table).read(spark)
