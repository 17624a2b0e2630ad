"""Batch jobs: clean the raw feeds, build the star, and keep both as written tables.

``clean_all`` writes the cleaned layer; ``build_star`` reads it back and
writes the eleven star tables.  :func:`warehouse` runs both once per input
folder and session and hands later reports the written tables, so reports
scan compact Parquet instead of re-running the cleaning.
"""

from __future__ import annotations

import logging
import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.cleaning import clean_attributes, clean_movies, clean_ratings
from marquee.operators.model import build_star_tables
from marquee.schemas import LOAD_LEVELS, LOAD_ORDER
from marquee.session import apply_recommended_conf, new_run_dir, run_together
from marquee.sources.tables import RawTables, read_raw, table_path

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass(frozen=True)
class CleanedLayer:
    movies: DataFrame
    attributes: DataFrame
    ratings: DataFrame


def clean_all(raw: RawTables, out_dir: str) -> CleanedLayer:
    """Run the whole cleaning job and write ``movies``, ``attributes`` and ``ratings``
    below ``out_dir`` (each replaced).  Returns the written tables."""
    movies = write_table(clean_movies(raw.movies_raw, raw.date_hits, raw.money_batches),
                         f"{out_dir}/movies")
    ids = movies.select("id")
    attributes, ratings = run_together([
        lambda: write_table(clean_attributes(raw.movie_attributes, ids), f"{out_dir}/attributes"),
        lambda: write_table(clean_ratings(raw.rating_docs, ids), f"{out_dir}/ratings"),
    ])
    for name, df in (("movies", movies), ("attributes", attributes), ("ratings", ratings)):
        # Counting a written Parquet table reads only its footers.
        log.info("cleaned %s: %d rows written to %s/%s", name, df.count(), out_dir, name)
    return CleanedLayer(movies, attributes, ratings)


def layer_counts(layer: CleanedLayer) -> DataFrame:
    """(table_name, row_count) for the three cleaned tables."""
    parts = [layer.movies.select(F.lit("movies").alias("table_name"), F.lit(1).alias("_one")),
             layer.attributes.select(F.lit("attributes").alias("table_name"), F.lit(1).alias("_one")),
             layer.ratings.select(F.lit("ratings").alias("table_name"), F.lit(1).alias("_one"))]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("table_name").agg(F.count("_one").cast("long").alias("row_count"))


def read_cleaned(spark: SparkSession, out_dir: str) -> CleanedLayer:
    """The cleaned layer written by :func:`clean_all`."""
    return CleanedLayer(*[spark.read.parquet(f"{out_dir}/{n}") for n in ("movies", "attributes", "ratings")])


def build_star(cleaned: CleanedLayer, language_codes: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Build the eleven star tables from the cleaned layer and write each below
    ``out_dir``, parents first.  Returns the written tables."""
    spark = cleaned.movies.sparkSession
    lazy = build_star_tables(cleaned.movies, cleaned.attributes, cleaned.ratings, language_codes)
    for level in LOAD_LEVELS:
        run_together([lambda n=name: write_table(lazy[n], f"{out_dir}/{n}") for name in level])
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in LOAD_ORDER}


def star_counts(star: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each star table."""
    parts = [df.select(F.lit(name).alias("table_name")) for name, df in star.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("table_name").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


# --- the warehouse built once per input folder ------------------------------

@dataclass(frozen=True)
class Warehouse:
    raw: RawTables
    cleaned: CleanedLayer
    star: dict[str, DataFrame]
    root: str


_BUILT: dict[tuple, Warehouse] = {}
_LOCK = threading.Lock()


def _fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Sizes and modification times of the raw tables, to notice changed inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in ("movies_raw", "movie_attributes", "rating_docs", "money_batches", "date_hits",
                 "language_codes"):
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        status = fs.getFileStatus(path)
        parts.append((name, fs.getContentSummary(path).getLength(), status.getModificationTime()))
    return tuple(parts)


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The cleaned layer and star for ``data_dir``, built on first use in this session.

    Later calls with unchanged inputs reuse the written tables.
    """
    apply_recommended_conf(spark)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), _fingerprint(spark, data_dir))
    with _LOCK:
        if key not in _BUILT:
            root = new_run_dir(spark, "warehouse")
            raw = read_raw(spark, data_dir)
            cleaned = clean_all(raw, f"{root}/cleaned")
            star = build_star(cleaned, raw.language_codes, f"{root}/star")
            log.info("warehouse for %s written to %s", data_dir, root)
            _BUILT[key] = Warehouse(raw, cleaned, star, root)
        return _BUILT[key]
