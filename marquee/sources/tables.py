"""Read the raw input tables from a folder of Parquet tables.

Every table is read with its fixed schema from :mod:`marquee.schemas`, so a
changed or drifting file fails loudly instead of silently changing types, and
the scan reads only the columns a plan needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table by name, read with its explicit schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of the movie warehouse, as lazily-read DataFrames."""

    movies_raw: DataFrame
    movie_attributes: DataFrame
    rating_docs: DataFrame
    money_batches: DataFrame
    date_hits: DataFrame
    language_codes: DataFrame


def read_raw(spark: SparkSession, data_dir: str) -> RawTables:
    """All six raw tables from ``data_dir`` (``<name>.parquet`` each)."""
    return RawTables(**{name: read_table(spark, data_dir, name) for name in RAW_SCHEMAS})


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose tables (for example the star) to ad-hoc SQL under their own names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
