"""Versioned Parquet tables: every write is a new version folder, and readers
always see the newest complete one.

A table lives in a folder holding ``v000001``, ``v000002``, ... Each version is
written whole by one Spark job; Spark's commit protocol writes ``_SUCCESS`` last,
so a version without it is incomplete and invisible.  Writing a new version
never touches the one being read, so a merge can read the current version
and write the next in the same job, and a failed write leaves the table as it
was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Version numbers in order; with ``complete=False`` also those of writes that failed."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    versions = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if not complete or fs.exists(status.getPath().suffix("/_SUCCESS")):
                versions.append(int(name[1:]))
    return sorted(versions)


def current_version(spark: SparkSession, root: str) -> int:
    """Number of the newest complete version, 0 if the table has none."""
    versions = _versions(spark, root)
    return versions[-1] if versions else 0


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:06d}"


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest complete version, or an empty table with ``schema``."""
    v = current_version(spark, root)
    if v == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, v))


def write_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version and return its number.

    The new version becomes current only once it is complete.  A folder left by a
    failed write keeps its number, and the next write takes the one after it.
    """
    v = max(_versions(df.sparkSession, root, complete=False), default=0) + 1
    df.write.mode("errorifexists").parquet(version_path(root, v))
    return v


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All complete versions together: a log to which :func:`write_version` adds rows."""
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[version_path(root, v) for v in versions])
