"""What the successive versions of movie records tell: periods in which a record stayed the same, and weekly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import utc_date
from marquee.operators.clean import MIN_AMOUNT, parse_movie_lines, validate_movies
from marquee.operators.ordering import next_value, running_sum

#: What makes up a movie's record besides its id.
RECORD = ("title", "release_date", "budget", "revenue")


def record_versions(movies_raw: DataFrame) -> DataFrame:
    """One row (id, extracted_at, record columns) per version of a movie's record in the raw feed.

    Of lines extracted at the same time the last by file and line counts.  Lines without a usable
    id or title are left out.
    """
    lines = validate_movies(parse_movie_lines(movies_raw, carry=["extracted_at"]))
    last = F.max(F.struct("source_file", "line_no", *RECORD)).alias("last")
    return lines.groupBy("id", "extracted_at").agg(last).select("id", "extracted_at", *[f"last.{c}" for c in RECORD])


def movie_history(movies_raw: DataFrame) -> DataFrame:
    """Periods (``valid_from`` to ``valid_to``) of every movie's record in the raw feed.

    Versions (see :func:`record_versions`) follow ``extracted_at``, however late their lines
    arrive.  The current period has no ``valid_to``.

    Neighbouring versions are compared in one global order, so a movie with very many versions is
    spread over tasks like any others.
    """
    versions = record_versions(movies_raw).select("extracted_at", F.struct("id", *RECORD).alias("record"))
    # Backwards in time, the next version is the one before.
    compared = next_value(versions, [F.desc("record.id"), F.desc("extracted_at")], "record", "before")
    starts = (compared.where(~F.col("record").eqNullSafe(F.col("before")))
              .select("record.*", F.col("extracted_at").alias("valid_from"))
              .withColumn("start", F.struct("id", "valid_from")))
    return next_value(starts, ["id", "valid_from"], "start", "next").select(
        "id", *RECORD, "valid_from", F.when(F.col("next.id") == F.col("id"), F.col("next.valid_from")).alias("valid_to"))


def weekly_box_office(movies_raw: DataFrame, minimum: float = MIN_AMOUNT) -> DataFrame:
    """How much each movie's known revenue grew per calendar week (Monday to Sunday, UTC), with its rank in the week.

    A movie's figure for a week is the revenue of its last version in it.  Versions below
    ``minimum`` have an unknown or mistaken revenue and do not count, nor do those without a time.
    The growth is taken from the latest earlier week with a figure, so a movie's first figure gives
    no row; a figure revised down gives a negative one.  Equal growth shares a rank and leaves gaps.
    """
    week = F.date_trunc("week", utc_date("extracted_at")).cast("date").alias("week_start")
    known = record_versions(movies_raw).where((F.col("revenue") >= minimum) & F.col("extracted_at").isNotNull())
    figures = (known.groupBy("id", week).agg(F.max(F.struct("extracted_at", "title", "revenue")).alias("last"))
               .select("id", "week_start", "last.title", F.col("last.revenue").alias("total_revenue")))
    # A movie has one row per week here, however often it was extracted.
    weeks = Window.partitionBy("id").orderBy("week_start")
    growth = (figures.withColumn("prev_week_start", F.lag("week_start").over(weeks))
              .withColumn("week_revenue", F.col("total_revenue") - F.lag("total_revenue").over(weeks))
              .where(F.col("prev_week_start").isNotNull()))
    # Movies are counted per distinct growth, so no week is sorted in one task.
    counts = growth.groupBy("week_start", "week_revenue").agg(F.count(F.lit(1)).alias("_n"))
    ranks = running_sum(counts, [F.desc("week_revenue")], "_n", "_before", partition_by=["week_start"], inclusive=False)
    ranks = ranks.select("week_start", "week_revenue", (F.col("_before") + 1).cast("long").alias("chart_rank"))
    return growth.join(ranks, ["week_start", "week_revenue"]).select(
        "week_start", "id", "title", "total_revenue", "prev_week_start", "week_revenue", "chart_rank")
