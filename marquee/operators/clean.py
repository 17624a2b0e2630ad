"""Cleaning operators: typing, deduplication, validation and amount filters.

The movie feed is cleaned in the order the business rules require: parse,
keep the first line per id text, keep the first remaining line per title,
validate ids and titles, backfill dates and money, then apply the amount
filters.  "First" always means file order: ``source_file`` then ``line_no``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import (
    ascii_digit_id,
    is_empty_list,
    parse_amount,
    parse_release_date,
)

#: Order of lines in the movie feed.
FILE_ORDER = ("source_file", "line_no")

#: Movies need both budget and revenue at least this large to be kept.
MIN_AMOUNT = 100000.0


def parse_movie_lines(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Type the raw feed: amounts as double (junk is 0), dates as date (or null).

    ``id`` and ``title`` stay as delivered text; ``source_file`` and ``line_no``
    are kept for file order, and ``carry`` columns pass through.  A feed
    without a money column reads it as 0 (unknown).
    """
    def money(c: str) -> Column:
        return parse_amount(c) if c in raw.columns else F.lit(0.0)

    return raw.select(
        *carry, "source_file", "line_no", "id", "title",
        parse_release_date("release_date").alias("release_date"),
        money("budget").alias("budget"),
        money("revenue").alias("revenue"),
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """One row per ``keys`` value: the row that comes first in ``order``.

    Null keys form one group.  Implemented as ``min(struct(order..., rest...))``
    per key, an aggregate with map-side partial aggregation, so a key that
    holds a large share of all rows is collapsed before the shuffle instead
    of being sorted in a single task as a window would be.  ``order`` must
    identify a row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_first")
    firsts = df.groupBy(*keys).agg(packed)
    return firsts.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [*order, *rest]]).select(*df.columns)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Remove rows identical in every column, keeping one (NaN equals NaN, null equals null)."""
    return df.distinct()


def validate_movies(df: DataFrame) -> DataFrame:
    """Keep ASCII-digit ids (as bigint) and non-null titles."""
    typed = df.withColumn("id", ascii_digit_id("id"))
    return typed.where(F.col("id").isNotNull() & F.col("title").isNotNull())


def drop_zero_amounts(df: DataFrame, cols: Sequence[str] = ("budget", "revenue")) -> DataFrame:
    """Drop rows where any of ``cols`` is 0."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != 0)
    return df.where(cond)


def filter_min_amounts(df: DataFrame, cols: Sequence[str] = ("budget", "revenue"),
                       minimum: float = MIN_AMOUNT) -> DataFrame:
    """Keep rows where every one of ``cols`` is at least ``minimum``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) >= minimum)
    return df.where(cond)


def semi_filter(child: DataFrame, parent_ids: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``child`` whose ``key`` appears in ``parent_ids`` (a left semi join)."""
    return child.join(parent_ids.select(key), key, "left_semi")


def attributes_are_empty(genres: str = "genres", companies: str = "production_companies",
                         countries: str = "production_countries",
                         languages: str = "spoken_languages") -> Column:
    """True for an attribute row that carries nothing.

    Both text columns null and both lists null or ``[ ]``; list text that is
    not a list counts as not empty.
    """
    return (F.col(genres).isNull() & F.col(companies).isNull()
            & is_empty_list(countries) & is_empty_list(languages))


def flatten_ratings(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rating documents to flat rows: ``movie_id`` becomes ``id``; the summary's
    fields are lifted (all null when the summary is null).  ``carry`` columns pass through."""
    return docs.select(
        F.col("movie_id").alias("id"),
        F.col("ratings_summary.avg_rating").alias("avg_rating"),
        F.col("ratings_summary.total_ratings").alias("total_ratings"),
        F.col("ratings_summary.std_dev").alias("std_dev"),
        F.col("last_rated"), *carry,
    )
