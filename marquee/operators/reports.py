"""Reports over the star schema: revenue trends, rankings, ratings and KPIs.

Each report takes ``star``, a mapping from star table names to DataFrames.
Per-period windows (lag, running sums) run on the aggregated periods, a table
bounded by the calendar (at most twelve rows per year), never on movie rows.
Rankings over movie rows use the parallel numbering of
:mod:`marquee.operators.ordering`; top-k cuts use a ranked window that Spark
plans with a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import percent
from marquee.operators.ordering import next_value, row_numbers, running_sum

Star = dict[str, DataFrame]


def movies_dated(star: Star) -> DataFrame:
    """Fact rows with their calendar attributes (inner join to ``dim_date``)."""
    return star["fact_movies"].join(
        star["dim_date"].select("date_id", "full_date", "year", "quarter", "month", "month_name"),
        "date_id", "inner")


def movie_genres(star: Star) -> DataFrame:
    """(movie_id, genre_id, genre_name) through the genre bridge."""
    return star["br_movie_genres"].join(star["dim_genre"], "genre_id", "inner")


def mean2(col: str):
    """Mean of ``col`` rounded half-up to 2 places, computed in decimal so a mean
    that is exactly halfway (such as 2.975) rounds up instead of falling to
    whichever side floating-point summation lands on."""
    return F.round(F.avg(F.col(col).cast("decimal(24,12)")), 2).cast("double")


def monthly_revenue(star: Star) -> DataFrame:
    """(year, month, month_name, num_movies, total_revenue) per month with movies."""
    return (movies_dated(star).groupBy("year", "month", "month_name")
            .agg(F.count(F.lit(1)).alias("num_movies"), F.sum("revenue").alias("total_revenue")))


def yearly_revenue(star: Star) -> DataFrame:
    return movies_dated(star).groupBy("year").agg(F.sum("revenue").alias("total_revenue"))


# --- aggregations -----------------------------------------------------------

def revenue_by_year(star: Star) -> DataFrame:
    return yearly_revenue(star).select("year", "total_revenue").orderBy("year")


def revenue_by_month(star: Star) -> DataFrame:
    return (monthly_revenue(star).orderBy("year", "month")
            .select("year", "month_name", "total_revenue"))


def company_success(star: Star) -> DataFrame:
    """Movies, success rate (revenue above budget, percent, 2 places) and revenue
    per production company; the company literally named ``NaN`` is left out."""
    fact = star["fact_movies"].select(F.col("id").alias("movie_id"), "budget", "revenue")
    per_company = (star["br_movie_companies"].join(fact, "movie_id", "inner")
                   .groupBy("company_id")
                   .agg(F.count(F.lit(1)).alias("num_movies"),
                        F.count_if(F.col("revenue") > F.col("budget")).alias("successes"),
                        F.sum("revenue").alias("total_revenue")))
    # Bridge pairs are unique and names map 1:1 to ids, so counting bridge
    # rows per company is its number of distinct movies.
    named = per_company.join(star["dim_production_company"], "company_id", "inner")
    return (named.where(F.col("company_name") != "NaN")
            .select("company_name", F.col("num_movies").cast("long"),
                    percent(F.col("successes"), F.col("num_movies")).alias("success_rate"),
                    "total_revenue")
            .orderBy(F.desc("num_movies"), "company_name"))


def _rated_movies(star: Star) -> DataFrame:
    """(movie_id, revenue, avg_rating) for every fact movie; avg_rating null if unrated."""
    fact = star["fact_movies"].select("id", "revenue", "budget", "date_id")
    rated = fact.join(star["dim_ratings"].select("id", "avg_rating"), "id", "left")
    return rated.withColumnRenamed("id", "movie_id")


def genre_performance(star: Star) -> DataFrame:
    """Movies, revenue and mean rating (2 places) per genre, highest revenue first."""
    per_genre = (star["br_movie_genres"].join(_rated_movies(star), "movie_id", "inner")
                 .groupBy("genre_id")
                 .agg(F.count(F.lit(1)).alias("num_movies"), F.sum("revenue").alias("total_revenue"),
                      mean2("avg_rating").alias("avg_rating")))
    return (per_genre.join(star["dim_genre"], "genre_id", "inner")
            .select("genre_name", F.col("num_movies").cast("long"), "total_revenue", "avg_rating")
            .orderBy(F.desc("total_revenue"), "genre_name"))


def language_performance(star: Star) -> DataFrame:
    """Movies, revenue and mean rating (2 places) per spoken language, highest revenue first.

    A movie counts once for each of its languages, with its whole revenue.
    """
    per_language = (star["br_movie_languages"].join(_rated_movies(star), "movie_id", "inner")
                    .groupBy("iso_639_1")
                    .agg(F.count(F.lit(1)).alias("num_movies"), F.sum("revenue").alias("total_revenue"),
                         mean2("avg_rating").alias("avg_rating")))
    return (per_language.join(star["dim_spoken_language"], "iso_639_1", "inner")
            .select("iso_639_1", F.col("name").alias("language_name"), F.col("num_movies").cast("long"),
                    "total_revenue", "avg_rating")
            .orderBy(F.desc("total_revenue"), "iso_639_1"))


def company_year_trend(star: Star) -> DataFrame:
    """Movies and revenue per production company and release year (``NaN`` left out)."""
    movies = (star["fact_movies"].select(F.col("id").alias("movie_id"), "revenue", "date_id")
              .join(star["dim_date"].select("date_id", "year"), "date_id", "inner"))
    per = (star["br_movie_companies"].join(movies, "movie_id", "inner")
           .groupBy("company_id", "year")
           .agg(F.count(F.lit(1)).alias("num_movies"), F.sum("revenue").alias("total_revenue")))
    return (per.join(star["dim_production_company"], "company_id", "inner")
            .where(F.col("company_name") != "NaN")
            .select("company_name", "year", F.col("num_movies").cast("long"), "total_revenue")
            .orderBy("company_name", "year"))


#: Lower edges of the budget bands, in dollars; the last band is open-ended.
BUDGET_BANDS = [0.0, 1e6, 1e7, 5e7, 1e8]


def profitability_by_budget_band(star: Star, edges: list[float] | None = None) -> DataFrame:
    """Movies, budget, revenue, profit and success rate (revenue above budget, percent,
    2 places) per budget band: whether bigger budgets pay."""
    edges = edges or BUDGET_BANDS
    band = F.lit(None).cast("double")
    for edge in edges:
        band = F.when(F.col("budget") >= edge, F.lit(edge)).otherwise(band)
    per = (star["fact_movies"].withColumn("band_start", band)
           .groupBy("band_start")
           .agg(F.count(F.lit(1)).cast("long").alias("num_movies"),
                F.sum("budget").alias("total_budget"), F.sum("revenue").alias("total_revenue"),
                F.count_if(F.col("revenue") > F.col("budget")).alias("_wins")))
    return (per.select("band_start", "num_movies", "total_budget", "total_revenue",
                       (F.col("total_revenue") - F.col("total_budget")).alias("total_profit"),
                       percent(F.col("_wins"), F.col("num_movies")).alias("success_rate"))
            .orderBy("band_start"))


def avg_rating_by_year(star: Star) -> DataFrame:
    rated = star["fact_movies"].join(star["dim_ratings"].select("id", "avg_rating"), "id", "inner")
    return (rated.join(star["dim_date"].select("date_id", "year"), "date_id", "inner")
            .groupBy("year").agg(F.avg("avg_rating").alias("avg_rating")).orderBy("year"))


def genre_year_trend(star: Star) -> DataFrame:
    """Movies, revenue and mean rating (2 places) per genre and release year."""
    movies = _rated_movies(star).join(star["dim_date"].select("date_id", "year"), "date_id", "inner")
    per = (star["br_movie_genres"].join(movies, "movie_id", "inner")
           .groupBy("genre_id", "year")
           .agg(F.count(F.lit(1)).alias("num_movies"), F.sum("revenue").alias("total_revenue"),
                mean2("avg_rating").alias("avg_rating")))
    return (per.join(star["dim_genre"], "genre_id", "inner")
            .select("genre_name", "year", F.col("num_movies").cast("long"), "total_revenue", "avg_rating")
            .orderBy("genre_name", "year"))


def kpi_summary(star: Star, movie_filter: DataFrame | None = None) -> DataFrame:
    """Headline KPIs over all movies, or over those in ``movie_filter`` (an ``id``
    column, e.g. the movies of one genre); a semi join counts each movie once."""
    movies = _rated_movies(star).withColumnRenamed("movie_id", "id")
    if movie_filter is not None:
        movies = movies.join(movie_filter.select("id"), "id", "left_semi")
    return movies.agg(
        F.count(F.lit(1)).cast("long").alias("num_movies"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
        (F.sum("revenue") - F.sum("budget")).alias("total_profit"),
        F.count_if(F.col("revenue") > F.col("budget")).cast("long").alias("profitable_movies"),
        F.avg("avg_rating").alias("avg_rating"),
    )


def revenue_drilldown(star: Star) -> DataFrame:
    """Revenue subtotals: level 0 per month, 1 per quarter, 2 per year, 3 overall."""
    rolled = (movies_dated(star).rollup("year", "quarter", "month")
              .agg(F.count(F.lit(1)).cast("long").alias("num_movies"),
                   F.sum("revenue").alias("total_revenue"),
                   F.grouping_id().alias("_gid")))
    # grouping_id bits: year=4, quarter=2, month=1; the rollup yields 0, 1, 3, 7.
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return (rolled.select(level.cast("int").alias("level"), "year", "quarter", "month",
                          "num_movies", "total_revenue")
            .orderBy("level", "year", "quarter", "month"))


# --- period-over-period windows ---------------------------------------------

def monthly_change_within_year(star: Star) -> DataFrame:
    m = monthly_revenue(star)
    prev = F.lag("total_revenue").over(Window.partitionBy("year").orderBy("month"))
    return (m.select("year", "month", "total_revenue", prev.alias("prev_month_revenue"))
            .withColumn("revenue_change", F.col("total_revenue") - F.col("prev_month_revenue"))
            .orderBy("year", "month"))


def monthly_change_continuous(star: Star) -> DataFrame:
    m = monthly_revenue(star)
    # One row per calendar month present: the window input is calendar-bounded.
    prev = F.lag("total_revenue").over(Window.orderBy("year", "month"))
    return (m.select("year", "month", "total_revenue", prev.alias("prev_month_revenue"))
            .withColumn("revenue_change", F.col("total_revenue") - F.col("prev_month_revenue"))
            .orderBy("year", "month"))


def yoy_change(star: Star) -> DataFrame:
    y = yearly_revenue(star)
    prev = F.lag("total_revenue").over(Window.orderBy("year"))
    return (y.select("year", "total_revenue", prev.alias("prev_year_revenue"))
            .withColumn("yoy_change", F.col("total_revenue") - F.col("prev_year_revenue"))
            .orderBy("year"))


def revenue_ytd(star: Star) -> DataFrame:
    m = monthly_revenue(star)
    ytd = F.sum("total_revenue").over(
        Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return m.select("year", "month", "total_revenue", ytd.alias("ytd_revenue")).orderBy("year", "month")


def _growth(cur: str, prev: str):
    return F.when(F.col(prev).isNull() | (F.col(prev) == 0), F.lit(None).cast("double")).otherwise(
        (F.col(cur) - F.col(prev)) * 100.0 / F.col(prev))


def calendar_growth(star: Star) -> DataFrame:
    """Growth on the calendar month just before (null if it had no movies or no revenue)."""
    m = monthly_revenue(star).withColumn("_period", F.col("year") * 12 + F.col("month") - 1)
    prev = F.sum("total_revenue").over(Window.orderBy("_period").rangeBetween(-1, -1))
    return (m.select("year", "month", "total_revenue", prev.alias("prev_period_revenue"))
            .withColumn("growth_pct", _growth("total_revenue", "prev_period_revenue"))
            .orderBy("year", "month"))


def calendar_growth_yearly(star: Star) -> DataFrame:
    y = yearly_revenue(star)
    prev = F.sum("total_revenue").over(Window.orderBy("year").rangeBetween(-1, -1))
    return (y.select("year", "total_revenue", prev.alias("prev_period_revenue"))
            .withColumn("growth_pct", _growth("total_revenue", "prev_period_revenue"))
            .orderBy("year"))


# --- rankings over movies ---------------------------------------------------

def sequential_performance(star: Star) -> DataFrame:
    """Each movie's revenue against the next movie in (release date, id) order."""
    movies = movies_dated(star).select(F.col("id").alias("movie_id"), "title", "full_date", "revenue")
    nxt = next_value(movies, ["full_date", "movie_id"], "revenue", "next_movie_revenue")
    return nxt.withColumn("revenue_difference", F.col("revenue") - F.col("next_movie_revenue")).select(
        "movie_id", "title", "full_date", "revenue", "next_movie_revenue", "revenue_difference")


def rank_in_genre(star: Star) -> DataFrame:
    """Every (genre, movie) pair ranked by revenue (then id) within the genre."""
    pairs = (movie_genres(star)
             .join(star["fact_movies"].select(F.col("id").alias("movie_id"), "title", "revenue"),
                   "movie_id", "inner"))
    ranked = row_numbers(pairs, [F.desc("revenue"), F.asc("movie_id")], "genre_rank",
                         partition_by=["genre_name"])
    return ranked.select("genre_name", "title", "revenue", F.col("genre_rank").cast("int"))


def rank_in_year(star: Star) -> DataFrame:
    movies = movies_dated(star).select("id", "year", "title", "revenue")
    ranked = row_numbers(movies, [F.desc("revenue"), F.asc("id")], "year_rank", partition_by=["year"])
    return ranked.select("year", "title", "revenue", F.col("year_rank").cast("int"))


def revenue_rank(star: Star) -> DataFrame:
    """All movies ranked by revenue; equal revenues share a rank and leave gaps.

    rank = 1 + number of movies with a greater revenue: movies are counted
    per distinct revenue, a parallel running count gives each revenue its
    rank, and the (revenue, rank) table is joined back.
    """
    fact = star["fact_movies"].select("title", "revenue")
    per_value = fact.groupBy("revenue").agg(F.count(F.lit(1)).alias("_n"))
    ranks = running_sum(per_value, [F.desc("revenue")], "_n", "_before", inclusive=False)
    ranks = ranks.select("revenue", (F.col("_before") + 1).cast("int").alias("rank"))
    return fact.join(ranks, "revenue", "inner").select("title", "revenue", "rank")


def _top_k(df: DataFrame, group: str, order, k: int, out: str) -> DataFrame:
    # row_number() <= k is planned with a map-side WindowGroupLimit, so at most
    # k rows per group and partition reach the shuffle.
    rn = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn(out, rn).where(F.col(out) <= k)


def top_in_genre(star: Star, n: int = 5) -> DataFrame:
    pairs = (movie_genres(star)
             .join(star["fact_movies"].select(F.col("id").alias("movie_id"), "title", "revenue"),
                   "movie_id", "inner"))
    top = _top_k(pairs, "genre_name", [F.desc("revenue"), F.asc("movie_id")], n, "genre_rank")
    return (top.select("genre_name", "title", "revenue", F.col("genre_rank").cast("int"))
            .orderBy("genre_name", "genre_rank"))


def top_in_year(star: Star, n: int = 5) -> DataFrame:
    movies = movies_dated(star).select("id", "year", "title", "revenue")
    top = _top_k(movies, "year", [F.desc("revenue"), F.asc("id")], n, "year_rank")
    return (top.select("year", "title", "revenue", F.col("year_rank").cast("int"))
            .orderBy("year", "year_rank"))


def top_rated(star: Star, n: int = 10) -> DataFrame:
    """Best mean rating, then most votes, then lowest id; nulls after all values."""
    rated = star["fact_movies"].join(star["dim_ratings"], "id", "inner")
    return (rated.orderBy(F.desc_nulls_last("avg_rating"), F.desc_nulls_last("total_ratings"),
                          F.asc("id"))
            .limit(n).select("title", "avg_rating", "total_ratings"))


def top_genres_by_count(star: Star, n: int = 10) -> DataFrame:
    counts = (star["br_movie_genres"].groupBy("genre_id").agg(F.count(F.lit(1)).alias("count"))
              .join(star["dim_genre"], "genre_id", "inner"))
    return (counts.orderBy(F.desc("count"), "genre_name").limit(n)
            .select("genre_name", F.col("count").cast("long")))


def top_countries_by_count(star: Star, n: int = 5) -> DataFrame:
    per_code = star["br_movie_countries"].groupBy("iso_3166_1").agg(F.count(F.lit(1)).alias("_n"))
    per_name = (per_code.join(star["dim_production_countries"], "iso_3166_1", "inner")
                .groupBy("name").agg(F.sum("_n").alias("count")))
    return per_name.orderBy(F.desc("count"), "name").limit(n).select("name", F.col("count").cast("long"))


def approx_company_movie_counts(star: Star, size: int = 14) -> DataFrame:
    """Approximate distinct movies per company, from sketches of 2**``size`` registers at most.

    Small counts are exact but for hash collisions; large ones are off by about one percent.
    """
    counts = star["br_movie_companies"].groupBy("company_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("movie_id", size)).cast("long").alias("approx_movies"))
    return (counts.join(star["dim_production_company"], "company_id").where(F.col("company_name") != "NaN")
            .select("company_name", "approx_movies"))


def rating_by_decade_and_genre(star: Star) -> DataFrame:
    """Mean rating (each rated movie weighs the same) and total votes per release decade and genre."""
    rated = (movies_dated(star).select("id", F.expr("year div 10 * 10").cast("int").alias("decade"))
             .join(star["dim_ratings"].select("id", "avg_rating", "total_ratings"), "id")
             .withColumnRenamed("id", "movie_id"))
    return (movie_genres(star).join(rated, "movie_id").groupBy("decade", "genre_name")
            .agg(F.avg("avg_rating").alias("avg_rating"), F.sum("total_ratings").alias("total_votes")))


def country_revenue_share(star: Star) -> DataFrame:
    """Revenue of each production country per release year, and its percentage of the year's revenue.

    A movie's whole revenue counts once for each of its countries, so shares may add up to more than 100.
    """
    made = (star["br_movie_countries"].join(star["dim_production_countries"], "iso_3166_1")
            .select("movie_id", F.col("name").alias("country_name")).distinct())
    dated = movies_dated(star).select(F.col("id").alias("movie_id"), "year", "revenue")
    per_country = made.join(dated, "movie_id").groupBy("year", "country_name").agg(F.sum("revenue").alias("total_revenue"))
    whole = yearly_revenue(star).withColumnRenamed("total_revenue", "year_revenue")
    return (per_country.join(whole, "year")
            .select("year", "country_name", "total_revenue",
                    F.try_divide(100 * F.col("total_revenue"), F.col("year_revenue")).alias("share_pct")))


def movie_scorecard(star: Star) -> DataFrame:
    """One row per movie: its money, rating and how many genres, companies, countries and languages it is linked to.

    All joins and groupings are by movie, so a star laid out by movie
    (:mod:`marquee.sources.bucketed`) is read without a shuffle.
    """
    out = star["fact_movies"].select("id", "title", "budget", "revenue").join(
        star["dim_ratings"].select("id", "avg_rating", "total_ratings"), "id", "left")
    counts = {"br_movie_genres": "num_genres", "br_movie_companies": "num_companies",
              "br_movie_countries": "num_countries", "br_movie_languages": "num_languages"}
    for bridge, name in counts.items():
        links = star[bridge].groupBy("movie_id").agg(F.count(F.lit(1)).alias(name))
        out = out.join(links, F.col("id") == F.col("movie_id"), "left").drop("movie_id")
    return out.na.fill(0, list(counts.values()))


def release_competition(star: Star, days: int = 7) -> DataFrame:
    """Each movie's rivals: the other movies that share a genre with it and came out within ``days`` of it.

    ``market_share_pct`` is the movie's part of what it and its rivals earned.  Movies without a
    genre have no rivals and are nobody's.

    Movies are first added up per set of genres and date, and only these sums meet each other, so
    the work is bounded by the calendar and the sets of genres in use, not by pairs of movies.
    """
    sets = (star["br_movie_genres"].groupBy(F.col("movie_id").alias("id"))
            .agg(F.array_sort(F.collect_set("genre_id")).alias("genres")))
    movies = movies_dated(star).join(sets, "id").select("id", "title", F.col("full_date").alias("release_date"), "revenue", "genres")
    released = movies.groupBy("genres", "release_date").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("earned"))
    around = F.explode(F.sequence(F.date_sub("release_date", days), F.date_add("release_date", days)))
    nearby = (released.select(F.col("genres").alias("other"), "n", "earned", around.alias("release_date"))
              .groupBy("other", "release_date").agg(F.sum("n").alias("n"), F.sum("earned").alias("earned"))
              .withColumn("genre", F.explode("other")))
    # Two sets meet once for each genre they share; the smallest of these counts.
    meeting = (released.select("genres", "release_date", F.explode("genres").alias("genre")).join(nearby, ["release_date", "genre"])
               .where(F.col("genre") == F.array_min(F.array_intersect("genres", "other"))))
    market = meeting.groupBy("genres", "release_date").agg(F.sum("n").alias("n"), F.sum("earned").alias("earned"))
    rivals = F.col("n") - 1  # the movie itself is among them
    return (movies.join(market, ["genres", "release_date"])
            .withColumn("num_rivals", rivals)
            .withColumn("rival_revenue", F.when(rivals > 0, F.col("earned") - F.col("revenue")).otherwise(0.0))
            .select("id", "title", "release_date", "num_rivals", "rival_revenue",
                    (100 * F.col("revenue") / (F.col("revenue") + F.col("rival_revenue"))).alias("market_share_pct")))


def dashboard_cube(star: Star) -> DataFrame:
    """KPIs for every choice of release year, genre and country that matches a movie; null means all.

    Each row counts a movie once.  A movie stands in one row for each of its own choices, so the
    cube grows with the movies' lists, and the sums combine before the shuffle.
    """
    genres = movie_genres(star).groupBy(F.col("movie_id").alias("id")).agg(F.collect_set("genre_name").alias("genres"))
    countries = (star["br_movie_countries"].join(star["dim_production_countries"], "iso_3166_1")
                 .groupBy(F.col("movie_id").alias("id")).agg(F.collect_set("name").alias("countries")))
    movies = (movies_dated(star).select("id", F.array("year").alias("years"), "budget", "revenue")
              .join(star["dim_ratings"].select("id", "avg_rating"), "id", "left")
              .join(genres, "id", "left").join(countries, "id", "left"))
    for values, choice in (("years", "year"), ("genres", "genre_name"), ("countries", "country_name")):
        movies = movies.withColumn(choice, F.expr(f"explode(concat(coalesce({values}, array()), array(null)))")).drop(values)
    return movies.groupBy("year", "genre_name", "country_name").agg(
        F.count("*").alias("num_movies"), F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"), F.avg("avg_rating").alias("avg_rating"))
