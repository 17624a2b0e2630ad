"""The star laid out by movie: tables bucketed on their movie id, so that joining them needs no shuffle.

The fact, the ratings and the bridges are written with the same number of buckets, sorted by movie
inside each.  Joins and groupings by movie then read matching buckets side by side; other tables
are small dimensions and stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import partitions, run_together

#: The column that names the movie in each table laid out by movie.
MOVIE_KEYS = {
    "fact_movies": "id", "dim_ratings": "id", "br_movie_genres": "movie_id", "br_movie_companies": "movie_id",
    "br_movie_countries": "movie_id", "br_movie_languages": "movie_id",
}


def write_by_movie(star: dict[str, DataFrame], path: str, prefix: str, buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the movie tables of ``star`` below ``path`` in ``buckets`` buckets and return the star with them.

    They are saved in the session's catalog as ``<prefix>_<table>``, which must be new names.
    ``buckets`` is by default the session's number of shuffle partitions; choose it so that a
    bucket of the largest table fits in a task.
    """
    spark = next(iter(star.values())).sparkSession
    buckets = buckets or partitions(spark)

    def write(name: str) -> None:
        key = MOVIE_KEYS[name]
        # Dealt like the buckets, each task writes one file.
        (star[name].repartition(buckets, key).write.format("parquet").option("path", f"{path}/{name}")
         .bucketBy(buckets, key).sortBy(key).saveAsTable(f"{prefix}_{name}"))

    run_together([lambda n=name: write(n) for name in MOVIE_KEYS if name in star])
    return star | read_by_movie(spark, prefix, [name for name in MOVIE_KEYS if name in star])


def read_by_movie(spark: SparkSession, prefix: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """The tables that :func:`write_by_movie` saved under ``prefix``."""
    return {name: spark.table(f"{prefix}_{name}") for name in names or MOVIE_KEYS}
