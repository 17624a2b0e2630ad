"""Estimated revenue for movies whose revenue no source knows.

A linear model of the logarithm of revenue learns from movies with known revenue.  Some of these
are held out, so that :func:`held_out_error` tells how good the estimates are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.model import list_items, name_tokens
from marquee.session import checkpoint

#: Movies whose id is divisible by this are held out.
HOLD_OUT = 5

#: Larger amounts are mistakes; the model takes them for this much.
MAX_AMOUNT = 1e11

#: Columns for genres, companies, countries and languages together; names share a column by hash.
TRAIT_COLUMNS = 128


def movie_traits(attributes: DataFrame) -> DataFrame:
    """(id, traits): the distinct genres, companies, countries and languages of each movie."""
    parts = [name_tokens(attributes, c).select("movie_id", F.concat(F.lit(f"{c}:"), F.lower("name")).alias("trait"))
             for c in ("genres", "production_companies")]
    parts += [list_items(attributes, c, code).select("movie_id", F.concat(F.lit(f"{c}:"), code).alias("trait"))
              for c, code in (("production_countries", "iso_3166_1"), ("spoken_languages", "iso_639_1"))]
    traits = parts[0]
    for part in parts[1:]:
        traits = traits.unionByName(part)
    return traits.groupBy(F.col("movie_id").alias("id")).agg(F.collect_set("trait").alias("traits"))


def estimate_revenue(movies: DataFrame, attributes: DataFrame, hold_out: int = HOLD_OUT) -> DataFrame:
    """Estimates for the ``movies`` without a revenue (null) and for those held out.

    ``movies`` has one row per id with a title, a release date, a positive budget and a positive or
    null revenue.  Only movies with a revenue whose id is not divisible by ``hold_out`` are learned
    from; if there are none, the budget is the estimate.  Estimates stay within the revenues learned.
    """
    amount = {c: F.log(F.least(F.col(c), F.lit(MAX_AMOUNT))) for c in ("budget", "revenue")}
    season = 2 * 3.141592653589793 * F.dayofyear("release_date") / 366
    described = checkpoint(movies.join(movie_traits(attributes), "id", "left").select(
        "id", "title", "budget", "revenue", amount["revenue"].alias("log_revenue"), amount["budget"].alias("log_budget"),
        (F.year("release_date") / 100).alias("century"), F.sin(season).alias("season_sin"), F.cos(season).alias("season_cos"),
        F.coalesce("traits", F.array().cast("array<string>")).alias("traits")))
    learned = F.col("revenue").isNotNull() & (F.col("id") % hold_out != 0)
    learning, wanted = described.where(learned), described.where(~learned)
    low, high = learning.agg(F.min("log_revenue"), F.max("log_revenue")).first()
    if low is None:
        return wanted.select("id", "title", "budget", "revenue", F.col("budget").alias("estimated_revenue"))
    model = Pipeline(stages=[
        HashingTF(inputCol="traits", outputCol="trait_columns", numFeatures=TRAIT_COLUMNS, binary=True),
        VectorAssembler(inputCols=["log_budget", "century", "season_sin", "season_cos", "trait_columns"], outputCol="features"),
        LinearRegression(labelCol="log_revenue", solver="normal", regParam=0.02),
    ]).fit(learning)
    estimate = F.exp(F.greatest(F.lit(low), F.least(F.lit(high), F.col("prediction"))))
    return model.transform(wanted).select("id", "title", "budget", "revenue", estimate.alias("estimated_revenue"))


def held_out_error(estimates: DataFrame) -> DataFrame:
    """One row: held-out movies, the mean error of their estimates, and that of taking the budget for the revenue.

    An error is the absolute difference between the natural logarithms of guess and revenue.
    """
    def error(guess: str):
        return F.avg(F.abs(F.log(guess) - F.log("revenue")))

    return estimates.where(F.col("revenue").isNotNull()).agg(
        F.count(F.lit(1)).alias("num_movies"), error("estimated_revenue").alias("mean_error"),
        error("budget").alias("mean_error_of_budget"))
