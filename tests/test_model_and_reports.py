"""Star modelling and reports on small hand-made tables (titles and figures are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import model, quality, reports
from marquee.schemas import CLEAN_ATTRIBUTES, CLEAN_MOVIES, CLEAN_RATINGS, LANGUAGE_CODES

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def movies(spark, rows):
    return spark.createDataFrame(rows, CLEAN_MOVIES)


def attrs(spark, rows):
    return spark.createDataFrame([(i, g, c, co, la, T0) for i, g, c, co, la in rows], CLEAN_ATTRIBUTES)


def star_of(spark, movie_rows, attr_rows=(), rating_rows=(), codes=(("en", "English"), ("fr", "French"))):
    m = movies(spark, movie_rows)
    a = attrs(spark, list(attr_rows))
    r = spark.createDataFrame(list(rating_rows), CLEAN_RATINGS)
    lc = spark.createDataFrame(list(codes), LANGUAGE_CODES)
    return model.build_star_tables(m, a, r, lc)


def test_dim_date_calendar_parts(spark):
    m = movies(spark, [(i, f"M{i}", dt.date(2021, 1, d), 1e6, 1e6) for i, d in ((1, 1), (2, 2), (3, 3))])
    out = {r.full_date.day: r for r in model.dim_date(m).collect()}
    assert [out[d].day_of_week for d in (1, 2, 3)] == [6, 7, 1]
    assert [out[d].is_weekend for d in (1, 2, 3)] == [False, True, True]
    assert out[1].week_of_year == 53 and out[1].date_id == 20210101
    assert out[3].day_name == "Sunday" and out[1].month_name == "January"


def test_genre_numbering_and_bridge(spark):
    star = star_of(spark, [(7, "Seven", dt.date(2000, 1, 1), 1e6, 1e6)],
                   [(7, "Drama, Comedy,,Drama", None, None, None), (7, "drama", None, None, None)])
    dim = {r.genre_name: r.genre_id for r in star["dim_genre"].collect()}
    assert dim == {"Comedy": 1, "Drama": 2, "drama": 3}
    assert star["br_movie_genres"].count() == 3


def test_countries_languages_and_repairs(spark):
    countries = "[{'iso_3166_1': 'CI', 'name': \"Côte d'Ivoire\"}, {'iso_3166_1': 'FR', 'name': 'France'}]"
    langs = ("[{'iso_639_1': 'sh', 'name': '?????'}, {'iso_639_1': 'fr', 'name': ''}, "
             "{'iso_639_1': 'xx', 'name': ''}, {'iso_639_1': 'en', 'name': 'English'}, "
             "{'iso_639_1': 'en', 'name': 'Anglais'}]")
    star = star_of(spark, [(1, "One", dt.date(2000, 1, 1), 1e6, 1e6)],
                   [(1, None, None, countries, langs), (1, None, None, "[{'iso_3166_1': 'FR', 'name': 'Frankreich'}]", None)])
    assert {r.iso_3166_1: r.name for r in star["dim_production_countries"].collect()} == {
        "CI": "Côte d'Ivoire", "FR": "France"}
    assert {r.iso_639_1: r.name for r in star["dim_spoken_language"].collect()} == {
        "sh": "Serbo-Croatian", "fr": "French", "xx": None, "en": "Anglais"}
    assert star["br_movie_languages"].count() == 4
    assert star["br_movie_countries"].count() == 2


def test_dim_ratings_keeps_latest_and_nulls_nan(spark):
    star = star_of(spark, [(1, "One", dt.date(2000, 1, 1), 1e6, 1e6)], rating_rows=[
        (1, float("nan"), 5, float("nan"), 100), (1, 4.0, 3, 0.5, 90), (1, 2.0, 1, None, None)])
    (row,) = star["dim_ratings"].collect()
    assert (row.avg_rating, row.total_ratings, row.std_dev, row.last_rated) == (None, 5, None, 100)


def test_changes_and_calendar_growth(spark):
    rows = [(1, "Nov", dt.date(2020, 11, 5), 1e6, 100.0), (2, "Jan", dt.date(2021, 1, 5), 1e6, 200.0),
            (3, "Mar", dt.date(2021, 3, 5), 1e6, 50.0)]
    star = star_of(spark, rows)
    within = {(r.year, r.month): r.prev_month_revenue for r in reports.monthly_change_within_year(star).collect()}
    assert within == {(2020, 11): None, (2021, 1): None, (2021, 3): 200.0}
    cont = {(r.year, r.month): r.revenue_change for r in reports.monthly_change_continuous(star).collect()}
    assert cont == {(2020, 11): None, (2021, 1): 100.0, (2021, 3): -150.0}
    growth = [r.growth_pct for r in reports.calendar_growth(star).collect()]
    assert growth == [None, None, None]
    yearly = {r.year: r.growth_pct for r in reports.calendar_growth_yearly(star).collect()}
    assert yearly == {2020: None, 2021: 150.0}
    ytd = [(r.month, r.ytd_revenue) for r in reports.revenue_ytd(star).where("year = 2021").collect()]
    assert ytd == [(1, 200.0), (3, 250.0)]


def test_ties_in_rankings(spark):
    rows = [(1, "A", dt.date(2020, 1, 1), 1e6, 9.0), (2, "B", dt.date(2020, 2, 1), 1e6, 9.0),
            (3, "C", dt.date(2020, 3, 1), 1e6, 5.0)]
    star = star_of(spark, rows)
    assert {r.title: r.year_rank for r in reports.rank_in_year(star).collect()} == {"A": 1, "B": 2, "C": 3}
    assert {r.title: r.rank for r in reports.revenue_rank(star).collect()} == {"A": 1, "B": 1, "C": 3}
    seq = {r.movie_id: r.revenue_difference for r in reports.sequential_performance(star).collect()}
    assert seq == {1: 0.0, 2: 4.0, 3: None}


def test_company_success_excludes_nan_and_equal_revenue(spark):
    rows = [(1, "A", dt.date(2020, 1, 1), 100.0, 100.0), (2, "B", dt.date(2020, 1, 1), 100.0, 300.0)]
    star = star_of(spark, rows, [(1, None, "North,NaN", None, None), (2, None, "North", None, None)])
    out = {r.company_name: (r.num_movies, r.success_rate, r.total_revenue)
           for r in reports.company_success(star).collect()}
    assert out == {"North": (2, 50.0, 400.0)}


def test_genre_performance_counts_unrated_movies(spark):
    rows = [(1, "A", dt.date(2020, 1, 1), 1e6, 10.0), (2, "B", dt.date(2020, 1, 1), 1e6, 20.0)]
    star = star_of(spark, rows, [(1, "Drama", None, None, None), (2, "Drama", None, None, None)],
                   [(1, 3.0, 1, None, 5)])
    (row,) = reports.genre_performance(star).collect()
    assert (row.num_movies, row.total_revenue, row.avg_rating) == (2, 30.0, 3.0)
    assert [(r.year, r.avg_rating) for r in reports.avg_rating_by_year(star).collect()] == [(2020, 3.0)]
    kpi = reports.kpi_summary(star).first()
    assert (kpi.num_movies, kpi.total_profit, kpi.profitable_movies) == (2, 30.0 - 2e6, 0)


def test_drilldown_levels_add_up(spark):
    rows = [(i, f"M{i}", dt.date(2020, m, 1), 1e6, float(i)) for i, m in enumerate([1, 1, 2, 5, 11], 1)]
    out = reports.revenue_drilldown(star_of(spark, rows))
    by_level = {lvl: out.where(F.col("level") == lvl).agg(F.sum("total_revenue")).first()[0] for lvl in range(4)}
    assert len(set(by_level.values())) == 1 and by_level[3] == 15.0
    assert out.where("level = 3").first().num_movies == 5


def test_quartiles_exact_and_interpolated(spark):
    df = spark.createDataFrame([("x", float(v)) for v in (4, 1, 3, 2)] + [("x", None)], "measure string, value double")
    (s,) = quality.summary_measures(df, ["x"]).collect()
    assert (s["count"], s.p25, s.p50, s.p75, s.min, s.max) == (4, 1.0, 2.0, 3.0, 1.0, 4.0)
    m = spark.createDataFrame([(float(v), float(v)) for v in (1, 2, 3, 4, 100)], "budget double, revenue double")
    b = {r.measure: r for r in quality.boxplot_stats(m).collect()}
    assert (b["budget"].q1, b["budget"].median, b["budget"].q3) == (2.0, 3.0, 4.0)
    assert b["budget"].upper_whisker == 4.0 and b["budget"].outliers == 1
    small = spark.createDataFrame([(float(v), float(v)) for v in (1, 2, 3, 4)], "budget double, revenue double")
    q = quality.boxplot_stats(small).where("measure = 'budget'").first()
    assert (q.q1, q.median, q.q3) == (1.75, 2.5, 3.25)


def test_check_constraints_on_built_and_broken_stars(spark):
    star = star_of(spark, [(1, "A", dt.date(2020, 1, 1), 1e6, 1.0)], [(1, "Drama", "North", None, None)])
    out = {r.constraint_name: r.violations for r in quality.check_constraints(star).collect()}
    assert len(out) == 21 and set(out.values()) == {0}
    broken = dict(star)
    broken["br_movie_genres"] = star["br_movie_genres"].unionByName(
        spark.createDataFrame([(99, 1), (99, 1)], "movie_id long, genre_id int"))
    out = {r.constraint_name: r.violations for r in quality.check_constraints(broken).collect()}
    assert out["pk_br_movie_genres"] == 2 and out["fk_br_movie_genres_fact_movies"] == 2


def test_stable_numbering_keeps_old_ids(spark):
    existing = spark.createDataFrame([(1, "Drama"), (2, "Western")], "genre_id int, genre_name string")
    candidates = spark.createDataFrame([("Action",), ("Drama",), ("Comedy",)], "genre_name string")
    out = {r.genre_name: r.genre_id for r in
           model.stable_numbering(existing, candidates, "genre_id", "genre_name", ["genre_name"]).collect()}
    assert out == {"Drama": 1, "Western": 2, "Action": 3, "Comedy": 4}


def test_kpi_filtered_through_a_bridge_counts_each_movie_once(spark):
    rows = [(1, "A", dt.date(2020, 1, 1), 10.0, 30.0), (2, "B", dt.date(2020, 1, 1), 10.0, 5.0)]
    star = star_of(spark, rows, [(1, "Drama, Comedy", None, None, None), (1, "Drama", None, None, None),
                                 (2, "Western", None, None, None)])
    drama_or_comedy = (reports.movie_genres(star).where(F.col("genre_name").isin("Drama", "Comedy"))
                       .select(F.col("movie_id").alias("id")))
    kpi = reports.kpi_summary(star, drama_or_comedy).first()
    assert (kpi.num_movies, kpi.total_revenue, kpi.profitable_movies) == (1, 30.0, 1)
