"""Names that differ only in case or accents: one master name for each group of variants.

Names are compared at the primary level of the Unicode collation: case, accents and composed or
decomposed form do not count; letters, digits, spaces and punctuation do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.schemas import STAR_SPECS

COLLATION = "UNICODE_CI_AI"

#: Dimensions of names, the bridges to them and what they hold.
NAMED = {"dim_genre": ("br_movie_genres", "genre"), "dim_production_company": ("br_movie_companies", "company")}


def _masters(star: dict[str, DataFrame], dim: str) -> DataFrame:
    """(id, name, master_id, master_name) for each name of a dimension: the master is the variant with most movies."""
    key, name = STAR_SPECS[dim].key[0], STAR_SPECS[dim].numbers
    movies = star[NAMED[dim][0]].groupBy(key).agg(F.count("*").alias("_movies"))
    names = star[dim].join(movies, key, "left").select(
        F.col(key).alias("id"), F.col(name).alias("name"), F.coalesce("_movies", F.lit(0)).alias("_movies"))
    variants = Window.partitionBy(F.collate("name", COLLATION)).orderBy(F.desc("_movies"), "name")
    return names.select("id", "name", F.first("id").over(variants).alias("master_id"), F.first("name").over(variants).alias("master_name"))


def master_names(star: dict[str, DataFrame]) -> DataFrame:
    """(kind, name, master_name, num_movies) for each genre and company name; ``num_movies`` are those of all its variants."""
    found = []
    for dim, (bridge, kind) in NAMED.items():
        masters = _masters(star, dim)
        links = star[bridge].withColumnRenamed(STAR_SPECS[dim].key[0], "id").join(masters.select("id", "master_id"), "id")
        movies = links.groupBy("master_id").agg(F.count_distinct("movie_id").alias("num_movies"))
        found.append(masters.join(movies, "master_id", "left").select(
            F.lit(kind).alias("kind"), "name", "master_name", F.coalesce("num_movies", F.lit(0)).cast("bigint").alias("num_movies")))
    return found[0].unionByName(found[1])


def merge_variants(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star with one genre and one company for each group of variants, under the master name; every report can read it."""
    merged = dict(star)
    for dim, (bridge, _) in NAMED.items():
        key, masters = STAR_SPECS[dim].key[0], _masters(star, dim)
        merged[dim] = star[dim].join(masters.where("id = master_id").select(F.col("id").alias(key)), key, "left_semi").select(*star[dim].columns)
        merged[bridge] = (star[bridge].join(masters.select(F.col("id").alias(key), "master_id"), key)
                          .select("movie_id", F.col("master_id").alias(key)).distinct())
    return merged
