"""Named queries: each takes a SparkSession and the folder holding the raw
tables, and returns a DataFrame.

Reports read the warehouse (cleaned layer and star) that
:func:`marquee.plans.jobs.warehouse` builds once per folder and session.
Job queries (cleaning, star building, loading) run their job into a fresh
folder below the cluster's checkpoint directory each time they are called.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import ascii_digit_id
from marquee.operators import history, model, quality, reports, variants
from marquee.operators.clean import MIN_AMOUNT
from marquee.plans import cleaning, jobs
from marquee.schemas import CLEAN_MOVIES, RATING_DELIVERIES, conform
from marquee.session import apply_recommended_conf, new_run_dir
from marquee.sources.bucketed import write_by_movie
from marquee.sources.tables import read_raw, read_table, table_path


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return jobs.warehouse(spark, data_dir).star


def _cleaned(spark: SparkSession, data_dir: str) -> jobs.CleanedLayer:
    return jobs.warehouse(spark, data_dir).cleaned


def _stages(spark: SparkSession, data_dir: str) -> cleaning.MovieStages:
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    return cleaning.movie_stages(raw.movies_raw, raw.date_hits, raw.money_batches)


# --- cleaning jobs ------------------------------------------------------------

def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the movie feed and write the cleaned movie table; returns the written table."""
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    out = new_run_dir(spark, "clean_movies")
    return jobs.write_table(cleaning.clean_movies(raw.movies_raw, raw.date_hits, raw.money_batches),
                            f"{out}/movies")


def clean_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the movies, then write the attribute rows of cleaned movies; returns them."""
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    out = new_run_dir(spark, "clean_attributes")
    movies = jobs.write_table(cleaning.clean_movies(raw.movies_raw, raw.date_hits, raw.money_batches),
                              f"{out}/movies")
    return jobs.write_table(cleaning.clean_attributes(raw.movie_attributes, movies.select("id")),
                            f"{out}/attributes")


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the movies, then write the flattened rating documents of cleaned movies."""
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    out = new_run_dir(spark, "clean_ratings")
    movies = jobs.write_table(cleaning.clean_movies(raw.movies_raw, raw.date_hits, raw.money_batches),
                              f"{out}/movies")
    return jobs.write_table(cleaning.clean_ratings(raw.rating_docs, movies.select("id")),
                            f"{out}/ratings")


def clean_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole cleaning job; one row per written table with its row count."""
    apply_recommended_conf(spark)
    layer = jobs.clean_all(read_raw(spark, data_dir), new_run_dir(spark, "clean_all"))
    return jobs.layer_counts(layer)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, write the cleaned layer, build and write the star; row count per star table."""
    apply_recommended_conf(spark)
    root = new_run_dir(spark, "build_star")
    raw = read_raw(spark, data_dir)
    jobs.clean_all(raw, f"{root}/cleaned")
    star = jobs.build_star(jobs.read_cleaned(spark, f"{root}/cleaned"), raw.language_codes, f"{root}/star")
    return jobs.star_counts(star)


# --- star tables --------------------------------------------------------------

def _star_table(name: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return _star(spark, data_dir)[name]
    query.__name__ = name
    query.__doc__ = f"The {name} star table."
    return query


dim_date = _star_table("dim_date")
fact_movies = _star_table("fact_movies")
dim_genre = _star_table("dim_genre")
dim_production_company = _star_table("dim_production_company")
dim_production_countries = _star_table("dim_production_countries")
dim_spoken_language = _star_table("dim_spoken_language")
dim_ratings = _star_table("dim_ratings")
br_movie_genres = _star_table("br_movie_genres")
br_movie_companies = _star_table("br_movie_companies")
br_movie_countries = _star_table("br_movie_countries")
br_movie_languages = _star_table("br_movie_languages")


def wide_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned movies with their attribute and rating rows, for ad-hoc analysis."""
    c = _cleaned(spark, data_dir)
    return model.wide_movies(c.movies, c.attributes, c.ratings)


# --- reports ------------------------------------------------------------------

def _report(fn):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_star(spark, data_dir))
    query.__name__ = fn.__name__
    query.__doc__ = fn.__doc__
    return query


revenue_by_year = _report(reports.revenue_by_year)
revenue_by_month = _report(reports.revenue_by_month)
company_success = _report(reports.company_success)
genre_performance = _report(reports.genre_performance)
avg_rating_by_year = _report(reports.avg_rating_by_year)
language_performance = _report(reports.language_performance)
rating_by_decade_and_genre = _report(reports.rating_by_decade_and_genre)
country_revenue_share = _report(reports.country_revenue_share)
company_year_trend = _report(reports.company_year_trend)
profitability_by_budget_band = _report(reports.profitability_by_budget_band)
genre_year_trend = _report(reports.genre_year_trend)
kpi_summary = _report(reports.kpi_summary)
revenue_drilldown = _report(reports.revenue_drilldown)
monthly_change_within_year = _report(reports.monthly_change_within_year)
monthly_change_continuous = _report(reports.monthly_change_continuous)
yoy_change = _report(reports.yoy_change)
revenue_ytd = _report(reports.revenue_ytd)
calendar_growth = _report(reports.calendar_growth)
calendar_growth_yearly = _report(reports.calendar_growth_yearly)
sequential_performance = _report(reports.sequential_performance)
rank_in_genre = _report(reports.rank_in_genre)
rank_in_year = _report(reports.rank_in_year)
revenue_rank = _report(reports.revenue_rank)
top_in_genre = _report(reports.top_in_genre)
top_in_year = _report(reports.top_in_year)
top_rated = _report(reports.top_rated)
top_genres_by_count = _report(reports.top_genres_by_count)
top_countries_by_count = _report(reports.top_countries_by_count)
approx_company_movie_counts = _report(reports.approx_company_movie_counts)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of rating and money measures."""
    return quality.describe_measures(quality.measures_long(_star(spark, data_dir)))


def summary_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe_measures plus exact quartiles."""
    return quality.summary_measures(quality.measures_long(_star(spark, data_dir)))


def approx_summary_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe_measures plus approximate quartiles, for very large inputs."""
    return quality.approx_summary_measures(quality.measures_long(_star(spark, data_dir)))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per primary and foreign key of the star."""
    return quality.check_constraints(_star(spark, data_dir))


def genre_performance_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw tables: clean, write the cleaned layer, build and write the
    star, and answer the highest-grossing-genres report."""
    apply_recommended_conf(spark)
    root = new_run_dir(spark, "genre_performance")
    raw = read_raw(spark, data_dir)
    jobs.clean_all(raw, f"{root}/cleaned")
    star = jobs.build_star(jobs.read_cleaned(spark, f"{root}/cleaned"), raw.language_codes, f"{root}/star")
    return reports.genre_performance(star)


# --- data quality ---------------------------------------------------------------

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and non-null line counts of the parsed feed per column."""
    return quality.null_profile(_stages(spark, data_dir).parsed)


def zero_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines with an unknown amount against lines with both known."""
    return quality.zero_profile(_stages(spark, data_dir).parsed)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines repeating an earlier identical line."""
    raw = read_raw(spark, data_dir)
    return quality.duplicate_profile(raw.movies_raw, ["id", "title", "release_date", "budget", "revenue"])


def retention_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines before and movies after cleaning."""
    w = jobs.warehouse(spark, data_dir)
    return quality.retention_profile(w.raw.movies_raw, w.cleaned.movies)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of cleaned budgets and revenues."""
    return quality.boxplot_stats(_cleaned(spark, data_dir).movies)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines with a bad id or an implausibly small amount, with the reason."""
    return quality.rejected_rows(_stages(spark, data_dir).parsed)


def title_dedup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid movies lost because an earlier line had the same title."""
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    s = cleaning.movie_stages(raw.movies_raw, raw.date_hits, raw.money_batches, reuse_firsts=True)
    return quality.title_dedup_losses(s.first_per_id, s.first_per_title)


def incomplete_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated valid movies that need a date or an amount."""
    return quality.incomplete_movies(_stages(spark, data_dir).valid)


def list_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and language codes delivered with several names."""
    raw = read_raw(spark, data_dir)
    return quality.list_name_conflicts(
        model.list_items(raw.movie_attributes, "production_countries", "iso_3166_1"),
        model.list_items(raw.movie_attributes, "spoken_languages", "iso_639_1"))


def quarantine_movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every removed feed line with its reason beside the cleaned table; return it."""
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    s = cleaning.movie_stages(raw.movies_raw, raw.date_hits, raw.money_batches, reuse_firsts=True)
    root = new_run_dir(spark, "quarantine")
    kept = s.kept  # its checkpoints are written before the two tables use them side by side
    _, out = jobs.run_together([
        lambda: jobs.write_table(conform(kept, CLEAN_MOVIES), f"{root}/movies"),
        lambda: jobs.write_table(cleaning.quarantine(s, raw.movies_raw), f"{root}/movies_quarantine"),
    ])
    return out


def resolve_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release dates of undated titles from the saved lookup log."""
    from marquee.operators.enrich import resolve_release_dates as resolve
    s = _stages(spark, data_dir)
    raw = read_raw(spark, data_dir)
    titles = quality.incomplete_movies(s.valid).where(F.col("needs_date")).select("title")
    return resolve(raw.date_hits, titles)


def audit_looked_up_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release dates found by title, checked against the dates saved for the movies' ids."""
    from marquee.operators.enrich import audit_dates
    s = _stages(spark, data_dir)
    undated = s.valid.where(F.col("release_date").isNull())
    return audit_dates(s.kept.join(undated, "id", "left_semi"), read_raw(spark, data_dir).money_batches)


def estimate_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write estimates for movies dropped because their revenue is unknown, with the error on held-out ones beside them."""
    from marquee.operators import estimates
    raw = read_raw(spark, data_dir)
    revenue = F.col("revenue")
    movies = (_stages(spark, data_dir).patched
              .where((F.col("budget") >= MIN_AMOUNT) & ((revenue >= MIN_AMOUNT) | (revenue == 0)))
              .withColumn("revenue", F.when(revenue != 0, revenue)))
    attributes = raw.movie_attributes.withColumn("id", ascii_digit_id("id"))
    root = new_run_dir(spark, "revenue_estimates")
    found = jobs.write_table(estimates.estimate_revenue(movies, attributes), f"{root}/estimates")
    jobs.write_table(estimates.held_out_error(found), f"{root}/held_out_error")
    return found


def pending_date_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undated titles with no answered lookup yet, with failed attempts."""
    from marquee.operators.enrich import pending_lookups
    s = _stages(spark, data_dir)
    raw = read_raw(spark, data_dir)
    titles = quality.incomplete_movies(s.valid).where(F.col("needs_date")).select("title")
    return pending_lookups(raw.date_hits, titles)


def repair_language_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered (code, name) of spoken languages with its repaired name."""
    raw = read_raw(spark, data_dir)
    items = (model.list_items(raw.movie_attributes, "spoken_languages", "iso_639_1")
             .where(F.col("iso_639_1").isNotNull()).withColumnRenamed("name", "raw_name")
             .select("iso_639_1", "raw_name").distinct())
    from marquee.operators.enrich import repair_names
    return repair_names(items, raw.language_codes, name="raw_name", out="name").select(
        "iso_639_1", "raw_name", "name")


# --- loading --------------------------------------------------------------------

#: Feed files dated before this day form the "earlier" batch in the merge demos.
SPLIT_DAY = "2024-07-01"


def _split_feed(raw_movies: DataFrame):
    from marquee.plans.incremental import delivery_date
    day = delivery_date()
    return (raw_movies.where(day < F.lit(SPLIT_DAY).cast("date")),
            raw_movies.where(day >= F.lit(SPLIT_DAY).cast("date")))


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the movies cleaned from the later feed files into the table cleaned
    from the earlier ones, as a new table version."""
    from marquee.operators.load import upsert
    from marquee.sources.versioned import read_current, write_version
    from marquee.schemas import CLEAN_MOVIES
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    early, late = _split_feed(raw.movies_raw)
    root = new_run_dir(spark, "upsert_movies") + "/movies"
    write_version(cleaning.clean_movies(early, raw.date_hits, raw.money_batches), root)
    updates = cleaning.clean_movies(late, raw.date_hits, raw.money_batches)
    write_version(upsert(read_current(spark, root, CLEAN_MOVIES), updates, ["id"]), root)
    return read_current(spark, root, CLEAN_MOVIES)


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    return jobs.star_counts(tables)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the star into an empty warehouse twice; row counts after the second load."""
    from marquee.operators.load import load_warehouse as load
    star = _star(spark, data_dir)
    root = new_run_dir(spark, "load_warehouse")
    load(star, root, mode="upsert")
    return _counts(load(star, root, mode="upsert"))


def replace_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a warehouse holding an older star (from the earlier feed files) with
    the current star, twice; row counts after the reload."""
    from marquee.operators.load import load_warehouse as load
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    early, _ = _split_feed(raw.movies_raw)
    root = new_run_dir(spark, "replace_warehouse")
    older = dataclasses.replace(raw, movies_raw=early)
    cleaned = jobs.clean_all(older, f"{root}/older/cleaned")
    load(jobs.build_star(cleaned, raw.language_codes, f"{root}/older/star"), f"{root}/warehouse", mode="upsert")
    star = _star(spark, data_dir)
    load(star, f"{root}/warehouse", mode="replace")
    return _counts(load(star, f"{root}/warehouse", mode="replace"))


def export_star_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every star table to its own CSV folder and read each back with its schema."""
    from marquee.schemas import STAR_SPECS
    from marquee.sources.files import read_csv, write_csv
    star = _star(spark, data_dir)
    root = new_run_dir(spark, "export_star_csv")
    back = {}
    for name, df in star.items():
        write_csv(df, f"{root}/{name}")
        back[name] = read_csv(spark, f"{root}/{name}", STAR_SPECS[name].schema)
    return _counts(back)


def _derby(spark: SparkSession, name: str):
    """An in-memory Derby database inside this Spark JVM (local sessions and tests)."""
    import uuid

    from marquee.sources.jdbc import JdbcTarget
    url = f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:8]};create=true"
    return JdbcTarget(spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def _jdbc_counts(target, names) -> DataFrame:
    return _counts({n: target.read(n) for n in names})


def jdbc_upsert_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse tables in a JDBC database, merge the star into them
    twice (stage, merge, drop stage) and count the rows read back."""
    from marquee.schemas import LOAD_ORDER
    from marquee.sources.jdbc import create_warehouse_tables, upsert_warehouse
    star = _star(spark, data_dir)
    target = _derby(spark, "warehouse")
    create_warehouse_tables(target)
    upsert_warehouse(target, star)
    upsert_warehouse(target, star)
    return _jdbc_counts(target, LOAD_ORDER)


def transform_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned layer written by the cleaning job, build the star, turn NaN
    into null, and merge every table into the JDBC warehouse."""
    from marquee.plans.transform import transform_and_export as run
    from marquee.schemas import LOAD_ORDER
    apply_recommended_conf(spark)
    root = new_run_dir(spark, "transform_and_export")
    raw = read_raw(spark, data_dir)
    jobs.clean_all(raw, f"{root}/cleaned")
    target = _derby(spark, "warehouse")
    run(spark, f"{root}/cleaned", raw.language_codes, f"{root}/star", target)
    run(spark, f"{root}/cleaned", raw.language_codes, f"{root}/star2", target)
    return _jdbc_counts(target, LOAD_ORDER)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's deliveries in two runs (to the split day, then the rest)."""
    import datetime as dt

    from marquee.plans import incremental
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    root = new_run_dir(spark, "incremental")
    first = dt.date.fromisoformat(SPLIT_DAY) - dt.timedelta(days=1)
    incremental.incremental_load(spark, raw.movies_raw, raw.date_hits, raw.money_batches, root, upto=first)
    return incremental.incremental_load(spark, raw.movies_raw, raw.date_hits, raw.money_batches, root)


def incremental_genre_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily genre keys over two runs: ids from the first run never change."""
    import datetime as dt

    from marquee.plans import incremental
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    root = new_run_dir(spark, "incremental")
    first = dt.date.fromisoformat(SPLIT_DAY) - dt.timedelta(days=1)
    for upto in (first, None):
        incremental.incremental_load(spark, raw.movies_raw, raw.date_hits, raw.money_batches, root, upto=upto)
        keys = incremental.incremental_genre_keys(spark, raw.movie_attributes, root, upto=upto)
    return keys


def incremental_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily rating documents in two runs (to the split day, then the rest)."""
    import datetime as dt

    from marquee.plans import incremental
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    root = new_run_dir(spark, "incremental")
    movies = incremental.incremental_load(spark, raw.movies_raw, raw.date_hits, raw.money_batches, root)
    docs = spark.read.schema(RATING_DELIVERIES).parquet(table_path(data_dir, "rating_deliveries"))
    first = dt.date.fromisoformat(SPLIT_DAY) - dt.timedelta(days=1)
    incremental.incremental_ratings(spark, docs, movies, root, upto=first)
    return incremental.incremental_ratings(spark, docs, movies, root)


def _daily_warehouse(spark: SparkSession, data_dir: str):
    """Apply all days in two runs (to the split day, then the rest); yields the star and the genre figures after each."""
    import datetime as dt

    from marquee.plans import daily_star
    apply_recommended_conf(spark)
    raw = read_raw(spark, data_dir)
    docs = spark.read.schema(RATING_DELIVERIES).parquet(table_path(data_dir, "rating_deliveries"))
    days = daily_star.Deliveries(raw.movies_raw, raw.movie_attributes, docs, raw.date_hits, raw.money_batches, raw.language_codes)
    root = new_run_dir(spark, "daily_star")
    tables, report = daily_star.warehouse(spark, f"{root}/star"), daily_star.genre_figures(spark, f"{root}/genres")
    for upto in (dt.date.fromisoformat(SPLIT_DAY) - dt.timedelta(days=1), None):
        daily_star.apply_days(tables, days, upto)
        yield tables, report


def daily_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every day's deliveries to the star; returns it as one row per movie."""
    from marquee.plans import daily_star
    *_, (tables, _) = _daily_warehouse(spark, data_dir)
    return model.movie_profiles(daily_star.star(tables))


def publish_warehouse_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a version of the star for every day; returns what each day changed in each table."""
    from marquee.plans import daily_star
    *_, (tables, _) = _daily_warehouse(spark, data_dir)
    return daily_star.report_changes(tables)


def refresh_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the genre report up to date after each run; returns its figures for every day."""
    from marquee.plans import daily_star
    for tables, report in _daily_warehouse(spark, data_dir):
        daily_star.refresh_genre_figures(tables, report)
    return daily_star.genre_report(report)


# --- tables for analysts --------------------------------------------------------

def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every movie's record in the raw feed; returns the written table."""
    apply_recommended_conf(spark)
    periods = history.movie_history(read_table(spark, data_dir, "movies_raw"))
    return jobs.write_table(periods, f"{new_run_dir(spark, 'movie_history')}/history")


def weekly_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of every movie's known revenue per calendar week, ranked within the week."""
    apply_recommended_conf(spark)
    return history.weekly_box_office(read_table(spark, data_dir, "movies_raw"))


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay the star out by movie and read one row per movie from it, without a shuffle."""
    root = new_run_dir(spark, "by_movie")
    prefix = root.rsplit("/", 1)[-1].replace("-", "_")
    return reports.movie_scorecard(write_by_movie(_star(spark, data_dir), root, prefix))


def release_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies of the same genres released within a week of each movie, and its share of that market."""
    return reports.release_competition(_star(spark, data_dir))


def merge_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of master names for genres and companies; returns the written table."""
    return jobs.write_table(variants.master_names(_star(spark, data_dir)), f"{new_run_dir(spark, 'master_names')}/names")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPIs of every dashboard filter choice; returns the written table."""
    cube = reports.dashboard_cube(_star(spark, data_dir))
    return jobs.write_table(cube, f"{new_run_dir(spark, 'dashboard_cube')}/cube")
