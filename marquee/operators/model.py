"""Dimensional modelling: the eleven-table star schema from the cleaned layer.

The attribute lists are parsed once into item tables (one row per movie and
name or code) that feed both the dimensions and the bridges.  Dimension keys
of names are numbered in code-point order of the name with a parallel
numbering (:func:`marquee.operators.ordering.row_numbers`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import COUNTRY_ITEMS, LANGUAGE_ITEMS, nan_to_null, parse_list, split_tokens
from marquee.operators.enrich import repair_names
from marquee.operators.ordering import row_numbers
from marquee.schemas import STAR_SPECS, conform
from marquee.session import run_together

#: Day-of-week numbers (1 = Sunday ... 7 = Saturday) that count as weekend.
WEEKEND_DAYS = (1, 7)


def dim_date(movies: DataFrame, weekend_days: tuple[int, ...] = WEEKEND_DAYS) -> DataFrame:
    """One row per distinct non-null release date, with calendar parts and English names.

    Weeks are ISO 8601; day 1 is Sunday.
    """
    d = F.col("full_date")
    dates = movies.select(F.col("release_date").alias("full_date")).where(d.isNotNull()).distinct()
    out = dates.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(*weekend_days).alias("is_weekend"),
    )
    return conform(out, STAR_SPECS["dim_date"].schema)


def fact_movies(movies: DataFrame) -> DataFrame:
    """Cleaned movies with ``release_date`` replaced by the ``yyyyMMdd`` date key."""
    out = movies.withColumn("date_id", F.date_format("release_date", "yyyyMMdd").cast("int"))
    return conform(out, STAR_SPECS["fact_movies"].schema)


# --- attribute items --------------------------------------------------------

def name_tokens(attributes: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """(movie_id, columns to keep, name): one row per token of a comma-separated name list."""
    return attributes.select(
        F.col("id").alias("movie_id"), *keep,
        F.explode(split_tokens(text_col)).alias("name"))


def list_items(attributes: DataFrame, list_col: str, code_col: str, *keep: str) -> DataFrame:
    """(movie_id, columns to keep, code, name): one row per element of a JSON-like list column.

    List text that does not parse gives no rows for its own row only.
    """
    items_type = COUNTRY_ITEMS if code_col == "iso_3166_1" else LANGUAGE_ITEMS
    return (attributes
            .select(F.col("id").alias("movie_id"), *keep, F.explode(parse_list(list_col, items_type)).alias("_it"))
            .select("movie_id", *keep, F.col(f"_it.{code_col}").alias(code_col), F.col("_it.name").alias("name")))


def numbered_names(tokens: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Distinct names numbered 1..n in code-point order (Spark compares strings
    by their UTF-8 bytes, which is code-point order)."""
    names = tokens.select(F.col("name").alias(name_col)).distinct()
    return row_numbers(names, [name_col], id_col).select(F.col(id_col).cast("int"), name_col)


def stable_numbering(existing: DataFrame, candidates: DataFrame, id_col: str, name_col: str,
                     order: list[str]) -> DataFrame:
    """Keys that never change: ``existing`` (id, name, ...) rows are kept as they are,
    and names of ``candidates`` not yet numbered get ids after the current
    maximum, in ``order``.  Returns existing and new rows together."""
    new = candidates.join(existing.select(name_col), name_col, "left_anti")
    top = existing.agg(F.max(id_col)).first()[0] or 0
    numbered = row_numbers(new, order, "_n")
    numbered = numbered.withColumn(id_col, (F.lit(top) + F.col("_n")).cast("int")).drop("_n")
    return existing.unionByName(numbered.select(*existing.columns))


def dim_genre(attributes: DataFrame) -> DataFrame:
    return conform(numbered_names(name_tokens(attributes, "genres"), "genre_id", "genre_name"),
                   STAR_SPECS["dim_genre"].schema)


def dim_production_company(attributes: DataFrame) -> DataFrame:
    return conform(numbered_names(name_tokens(attributes, "production_companies"),
                                  "company_id", "company_name"),
                   STAR_SPECS["dim_production_company"].schema)


def dim_production_countries(attributes: DataFrame) -> DataFrame:
    """One row per country code, with the smallest of its non-null names."""
    items = list_items(attributes, "production_countries", "iso_3166_1")
    out = (items.where(F.col("iso_3166_1").isNotNull() & F.col("name").isNotNull())
           .groupBy("iso_3166_1").agg(F.min("name").alias("name")))
    return conform(out, STAR_SPECS["dim_production_countries"].schema)


def repaired_language_items(attributes: DataFrame, language_codes: DataFrame, *keep: str) -> DataFrame:
    """(movie_id, columns to keep, iso_639_1, raw_name, name) for every coded spoken-language item."""
    items = (list_items(attributes, "spoken_languages", "iso_639_1", *keep)
             .where(F.col("iso_639_1").isNotNull())
             .withColumnRenamed("name", "raw_name"))
    return repair_names(items, language_codes, name="raw_name", out="name")


def dim_spoken_language(attributes: DataFrame, language_codes: DataFrame) -> DataFrame:
    """One row per language code, with the smallest non-null repaired name (or null)."""
    items = repaired_language_items(attributes, language_codes)
    out = items.groupBy("iso_639_1").agg(F.min("name").alias("name"))
    return conform(out, STAR_SPECS["dim_spoken_language"].schema)


def dim_ratings(ratings: DataFrame) -> DataFrame:
    """At most one rating row per movie, NaN turned into null.

    The kept row is the greatest by (last_rated, total_ratings, avg_rating,
    std_dev), a null counting below any value; struct ordering puts nulls
    first, so ``max`` of the struct picks it with map-side partial aggregation.
    """
    clean = ratings.select("id", nan_to_null("avg_rating").alias("avg_rating"), "total_ratings",
                           nan_to_null("std_dev").alias("std_dev"), "last_rated")
    best = F.max(F.struct("last_rated", "total_ratings", "avg_rating", "std_dev")).alias("_b")
    out = clean.groupBy("id").agg(best).select("id", "_b.*")
    return conform(out, STAR_SPECS["dim_ratings"].schema)


def bridge_by_name(tokens: DataFrame, dim: DataFrame, id_col: str, name_col: str, table: str) -> DataFrame:
    """Distinct (movie_id, key) pairs by joining name tokens to their dimension."""
    d = dim.select(F.col(id_col), F.col(name_col).alias("name"))
    # Names are unique in the dimension, so distinct (movie, name) tokens give
    # distinct pairs; deduplicating first shrinks the join input.
    out = tokens.distinct().join(d, "name", "inner").select("movie_id", id_col)
    return conform(out, STAR_SPECS[table].schema)


def bridge_by_code(items: DataFrame, dim: DataFrame, code_col: str, table: str) -> DataFrame:
    """Distinct (movie_id, code) pairs for codes that have a dimension row."""
    out = (items.where(F.col(code_col).isNotNull()).select("movie_id", code_col).distinct()
           .join(dim.select(code_col), code_col, "left_semi"))
    return conform(out, STAR_SPECS[table].schema)


def build_star_tables(movies: DataFrame, attributes: DataFrame, ratings: DataFrame,
                      language_codes: DataFrame) -> dict[str, DataFrame]:
    """All eleven star tables from the cleaned layer, as lazy DataFrames.

    Dimensions that number names are checkpointed as they are built; callers
    that reuse the star should write it once (see :mod:`marquee.plans.jobs`).
    """
    genres = name_tokens(attributes, "genres")
    companies = name_tokens(attributes, "production_companies")
    countries = list_items(attributes, "production_countries", "iso_3166_1")
    languages = list_items(attributes, "spoken_languages", "iso_639_1")
    star: dict[str, DataFrame] = {}
    star["dim_date"] = dim_date(movies)
    star["fact_movies"] = fact_movies(movies)
    # The two numberings checkpoint their ranged names; they are independent,
    # so their jobs run at the same time.
    genre_dim, company_dim = run_together([
        lambda: numbered_names(genres, "genre_id", "genre_name"),
        lambda: numbered_names(companies, "company_id", "company_name"),
    ])
    star["dim_genre"] = conform(genre_dim, STAR_SPECS["dim_genre"].schema)
    star["dim_production_company"] = conform(company_dim, STAR_SPECS["dim_production_company"].schema)
    star["dim_production_countries"] = dim_production_countries(attributes)
    star["dim_spoken_language"] = dim_spoken_language(attributes, language_codes)
    star["dim_ratings"] = dim_ratings(ratings)
    star["br_movie_genres"] = bridge_by_name(genres, star["dim_genre"], "genre_id", "genre_name",
                                             "br_movie_genres")
    star["br_movie_companies"] = bridge_by_name(companies, star["dim_production_company"],
                                                "company_id", "company_name", "br_movie_companies")
    star["br_movie_countries"] = bridge_by_code(countries, star["dim_production_countries"],
                                                "iso_3166_1", "br_movie_countries")
    star["br_movie_languages"] = bridge_by_code(languages, star["dim_spoken_language"],
                                                "iso_639_1", "br_movie_languages")
    return star


def wide_movies(movies: DataFrame, attributes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Cleaned movies left-joined on id to their attribute rows, then to their rating rows."""
    a = attributes.drop("delivered_at")
    return (movies.join(a, "id", "left").join(ratings, "id", "left")
            .select("id", "title", "release_date", "budget", "revenue", "genres",
                    "production_companies", "production_countries", "spoken_languages",
                    "avg_rating", "total_ratings", "std_dev", "last_rated"))


def movie_profiles(star: dict[str, DataFrame]) -> DataFrame:
    """The star as one row per movie, with its rating and the sorted names or codes of what it is linked to."""
    lists = {
        "genres": star["br_movie_genres"].join(star["dim_genre"], "genre_id").select("movie_id", F.col("genre_name").alias("name")),
        "companies": (star["br_movie_companies"].join(star["dim_production_company"], "company_id")
                      .select("movie_id", F.col("company_name").alias("name"))),
        "countries": star["br_movie_countries"].select("movie_id", F.col("iso_3166_1").alias("name")),
        "languages": star["br_movie_languages"].select("movie_id", F.col("iso_639_1").alias("name")),
    }
    out = (star["fact_movies"].join(star["dim_date"].select("date_id", "full_date"), "date_id", "left")
           .join(star["dim_ratings"].select("id", "avg_rating", "total_ratings"), "id", "left"))
    for name, links in lists.items():
        out = out.join(links.groupBy(F.col("movie_id").alias("id")).agg(F.array_sort(F.collect_set("name")).alias(name)), "id", "left")
    return out.select("id", "title", F.col("full_date").alias("release_date"), "budget", "revenue",
                      *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in lists], "avg_rating", "total_ratings")
