"""The cleaning job: raw feeds to the cleaned movie, attribute and ratings tables.

Each stage of the movie cleaning is a named DataFrame, so the same plan
feeds the cleaned table, the quarantine of removed lines and the profiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.clean import (
    MIN_AMOUNT,
    attributes_are_empty,
    drop_exact_duplicates,
    filter_min_amounts,
    flatten_ratings,
    keep_first,
    parse_movie_lines,
    semi_filter,
    validate_movies,
)
from marquee.functions import ascii_digit_id
from marquee.operators.enrich import backfill_nulls, backfill_zeros, money_patch, resolve_release_dates
from marquee.schemas import CLEAN_ATTRIBUTES, CLEAN_MOVIES, CLEAN_RATINGS, conform
from marquee.session import checkpoint


class MovieStages:
    """Intermediate results of the movie cleaning, in job order.

    Every stage keeps ``source_file`` and ``line_no`` so removed lines can be
    traced back to the feed.  Stages are built on first use, so a profile of
    the parsed feed never runs the lookups.

    ``per`` names columns of the feed (such as a delivery date) that split it
    into parts cleaned independently of each other: deduplication and "one
    row per id" then hold within each part.  Lookups are shared.
    ``dedup_titles=False`` keeps movies that share a title with an earlier
    line (remakes) instead of dropping them.
    ``reuse_firsts=True`` checkpoints the first line of each id, for callers
    that read the early stages as well as the cleaned rows.
    """

    def __init__(self, movies_raw: DataFrame, date_hits: DataFrame, money_batches: DataFrame,
                 per: Sequence[str] = (), dedup_titles: bool = True, reuse_firsts: bool = False):
        self._raw, self._hits, self._money = movies_raw, date_hits, money_batches
        self._per = list(per)
        self._dedup_titles = dedup_titles
        self._reuse_firsts = reuse_firsts

    @cached_property
    def parsed(self) -> DataFrame:
        """Every line, typed."""
        return parse_movie_lines(self._raw, carry=self._per)

    @cached_property
    def first_per_id(self) -> DataFrame:
        """The first line per exact id text."""
        firsts = keep_first(self.parsed, [*self._per, "id"])
        return checkpoint(firsts) if self._reuse_firsts else firsts

    @cached_property
    def first_per_title(self) -> DataFrame:
        """Then the first remaining line per exact title."""
        if not self._dedup_titles:
            return self.first_per_id
        return keep_first(self.first_per_id, [*self._per, "title"])

    @cached_property
    def valid(self) -> DataFrame:
        """ASCII-digit id as bigint, non-null title, one row per id.

        Distinct id texts can name the same number ("7" and "07"): the first
        line wins.  The result feeds several branches (dated or not, money
        known or not), so it is checkpointed once rather than recomputed from
        the raw feed for every branch.
        """
        valid = keep_first(validate_movies(self.first_per_title), [*self._per, "id"])
        return checkpoint(valid)

    @cached_property
    def dated(self) -> DataFrame:
        """After the date backfill, undated rows removed.  Only undated movies
        look up a date; dated ones skip the join entirely."""
        valid = self.valid
        undated = valid.where(F.col("release_date").isNull())
        resolved = resolve_release_dates(self._hits, undated.select("title"))
        filled = (backfill_nulls(undated, resolved, "title", "release_date")
                  .where(F.col("release_date").isNotNull()).select(*valid.columns))
        return valid.where(F.col("release_date").isNotNull()).unionByName(filled)

    @cached_property
    def patched(self) -> DataFrame:
        """After the money backfill; only movies with an unknown amount read the patch."""
        dated = self.dated
        zero = (F.col("budget") == 0) | (F.col("revenue") == 0)
        return dated.where(~zero).unionByName(
            backfill_zeros(dated.where(zero), money_patch(self._money)).select(*dated.columns))

    @cached_property
    def kept(self) -> DataFrame:
        """Both amounts at least the minimum."""
        return filter_min_amounts(self.patched)


def movie_stages(movies_raw: DataFrame, date_hits: DataFrame, money_batches: DataFrame,
                 per: Sequence[str] = (), dedup_titles: bool = True, reuse_firsts: bool = False) -> MovieStages:
    """The stages of the movie cleaning over these inputs (built lazily)."""
    return MovieStages(movies_raw, date_hits, money_batches, per, dedup_titles, reuse_firsts)


def clean_movies(movies_raw: DataFrame, date_hits: DataFrame, money_batches: DataFrame) -> DataFrame:
    """One typed, validated, backfilled row per movie (id, title, release_date, budget, revenue)."""
    return conform(movie_stages(movies_raw, date_hits, money_batches).kept, CLEAN_MOVIES)


def clean_attributes(movie_attributes: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Attribute rows of cleaned movies, exact repeats and empty rows removed."""
    typed = movie_attributes.withColumn("id", ascii_digit_id("id")).where(F.col("id").isNotNull())
    # Repeated rows collapse map-side before the join, so a row delivered many
    # times never piles up in one join partition.
    unique = drop_exact_duplicates(typed).where(~attributes_are_empty())
    return conform(semi_filter(unique, movie_ids, "id"), CLEAN_ATTRIBUTES)


def clean_ratings(rating_docs: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Flattened rating documents of cleaned movies, exact repeats removed (NaN kept)."""
    unique = drop_exact_duplicates(flatten_ratings(rating_docs))
    return conform(semi_filter(unique, movie_ids, "id"), CLEAN_RATINGS)


#: Reasons a feed line is removed, in the order the job applies its rules.
QUARANTINE_REASONS = ("duplicate_id", "duplicate_title", "invalid_id", "missing_title",
                      "missing_date", "zero_amount", "below_minimum")


def line_outcomes(stages: MovieStages, movies_raw: DataFrame) -> DataFrame:
    """Every feed line with the first rule that removed it; ``reason`` is null for lines that became cleaned rows.

    A line got as far as the last stage that still holds it, so each stage is joined to the feed
    once, on (source_file, line_no).  These identify a line, hence no join key repeats, however
    often a movie was delivered.  The feed is read twice: for the first line of each id, and here.
    """
    key = ["source_file", "line_no"]

    def reached(stage: DataFrame, *columns: str) -> DataFrame:
        return stage.select(*key, *[F.col(c).alias(f"_{c}") for c in columns])

    outcomes = movies_raw.select(*key, "id", "title")
    for name, stage in [("_id_first", reached(stages.first_per_id)),
                        ("_title_first", reached(stages.first_per_title)),
                        ("_valid", reached(stages.valid)),
                        ("_dated", reached(stages.patched, "budget", "revenue"))]:
        outcomes = outcomes.join(stage.withColumn(name, F.lit(True)), key, "left")
    rules = [
        ("duplicate_id", F.col("_id_first").isNull()),
        ("duplicate_title", F.col("_title_first").isNull()),
        ("invalid_id", ascii_digit_id("id").isNull()),
        ("missing_title", F.col("title").isNull()),
        ("duplicate_id", F.col("_valid").isNull()),  # another id text for the same number
        ("missing_date", F.col("_dated").isNull()),
        ("zero_amount", (F.col("_budget") == 0) | (F.col("_revenue") == 0)),
        ("below_minimum", (F.col("_budget") < MIN_AMOUNT) | (F.col("_revenue") < MIN_AMOUNT)),
    ]
    reason = F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules])
    return outcomes.select(*key, "id", "title", reason.alias("reason"))


def quarantine(stages: MovieStages, movies_raw: DataFrame) -> DataFrame:
    """Every removed feed line with the first rule that removed it.

    Lines here plus the cleaned rows number exactly the feed's lines.
    """
    return line_outcomes(stages, movies_raw).where(F.col("reason").isNotNull())
