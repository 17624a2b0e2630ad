"""Land daily movie CSV files in a raw table that is split by delivery date.

Each run reads only files that have not landed yet, writes their lines to a folder of its own
and then adds a row for each file to the manifest.  Lines belong to the raw table once the
manifest names their run, so a run that stops half-way leaves nothing behind that is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.incremental import delivery_date
from marquee.schemas import MOVIE_TEXT_COLUMNS
from marquee.session import checkpoint
from marquee.sources.files import MISSING_MARKS, marks_to_null, read_movie_csv
from marquee.sources.versioned import read_appended, write_version

#: Columns in which missing-value marks become null: 'NA' may be a title.
MARKED = [c for c in MOVIE_TEXT_COLUMNS if c != "title"]

_COUNTS = {f"null_{c}s": c for c in MOVIE_TEXT_COLUMNS}
MANIFEST = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("delivery_date", T.DateType()), T.StructField("num_lines", T.LongType()),
    *[T.StructField(name, T.LongType()) for name in _COUNTS], T.StructField("run", T.StringType()),
])
_LINES = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in MOVIE_TEXT_COLUMNS],
    T.StructField("run", T.StringType()), T.StructField("delivery_date", T.DateType()),
])


def _files(spark: SparkSession, folder: str, pattern: str) -> dict[str, str]:
    """Path of each file in ``folder`` by its name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return {s.getPath().getName(): s.getPath().toString() for s in found or []}


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row for each landed file: its date, lines and missing values."""
    return read_appended(spark, f"{root}/manifest", MANIFEST).drop("run")


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw table: every landed line with its file, line number and ``delivery_date``."""
    runs = [r.run for r in read_appended(spark, f"{root}/manifest", MANIFEST).select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], _LINES).drop("run")
    return spark.read.schema(_LINES).parquet(f"{root}/lines").where(F.col("run").isin(runs)).drop("run")


def land_movie_files(spark: SparkSession, folder: str, root: str, marks: Sequence[str] = MISSING_MARKS, pattern: str = "*.csv") -> DataFrame:
    """Land the files of ``folder`` that are not in the manifest yet; returns the whole manifest.

    A file counts as landed by its name.  Its delivery date is the ``yyyyMMdd`` in the name.
    """
    landed = {r.source_file for r in manifest(spark, root).select("source_file").collect()}  # a row for each daily file
    new = {name: path for name, path in _files(spark, folder, pattern).items() if name not in landed}
    if new:
        run = uuid.uuid4().hex
        lines = marks_to_null(read_movie_csv(spark, sorted(new.values())), MARKED, marks).withColumns({"run": F.lit(run), "delivery_date": delivery_date()})
        # Each date's lines come together, a few files for each, however many tasks read them.
        lines.repartition("delivery_date", F.col("line_no") % 4).write.mode("append").partitionBy("run", "delivery_date").parquet(f"{root}/lines")
        written = spark.read.schema(_LINES).parquet(f"{root}/lines").where(F.col("run") == run)
        counts = written.groupBy("source_file").agg(F.count("*").alias("num_lines"), *[F.count_if(F.col(c).isNull()).alias(n) for n, c in _COUNTS.items()])
        files = spark.createDataFrame([(name,) for name in sorted(new)], "source_file string").withColumn("delivery_date", delivery_date())
        rows = files.join(counts, "source_file", "left").na.fill(0).withColumn("run", F.lit(run))
        write_version(checkpoint(rows.select(*MANIFEST.fieldNames())).coalesce(1), f"{root}/manifest")
    return manifest(spark, root)
