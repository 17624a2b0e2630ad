"""Each query with a plain-SQL statement of its result must match DuckDB."""

import duckdb
import pytest

from marquee.plans import catalog
from marquee.plans.sql import statement

RAW = ["movies_raw", "movie_attributes", "rating_docs", "rating_deliveries", "money_batches", "date_hits", "language_codes"]

CHECKED = [
    "clean_movies", "clean_attributes", "clean_ratings", "clean_all", "build_star",
    "dim_date", "fact_movies", "dim_genre", "dim_production_company", "dim_production_countries",
    "dim_spoken_language", "dim_ratings", "br_movie_genres", "br_movie_companies",
    "br_movie_countries", "br_movie_languages", "wide_movies",
    "revenue_by_year", "revenue_by_month", "company_success", "genre_performance",
    "genre_performance_from_raw", "avg_rating_by_year", "genre_year_trend", "kpi_summary",
    "revenue_drilldown", "monthly_change_within_year", "monthly_change_continuous", "yoy_change",
    "revenue_ytd", "calendar_growth", "calendar_growth_yearly", "sequential_performance",
    "rank_in_genre", "rank_in_year", "revenue_rank", "top_in_genre", "top_in_year", "top_rated",
    "top_genres_by_count", "top_countries_by_count", "describe_measures", "summary_measures",
    "boxplot_stats", "null_profile", "zero_profile", "duplicate_profile", "retention_profile",
    "rejected_rows", "title_dedup_losses", "incomplete_movies", "resolve_release_dates",
    "pending_date_lookups", "list_name_conflicts", "repair_language_names",
    "upsert_movies", "incremental_load", "incremental_genre_keys", "check_constraints",
    "quarantine_movie_rows", "language_performance", "company_year_trend", "profitability_by_budget_band", "daily_star_load",
    "weekly_box_office", "movie_scorecard", "release_competition", "audit_looked_up_dates",
]

#: Loading and export queries report the star's row counts after their round trip.
STAR_COUNTS = ["load_warehouse", "replace_warehouse", "export_star_csv", "jdbc_upsert_warehouse",
               "transform_and_export"]


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def test_approx_company_counts_within_five_percent(spark, sf_dir, duck):
    approx = getattr(catalog, "approx_company_movie_counts")(spark, sf_dir).toPandas()
    exact = duck.execute(statement("approx_company_movie_counts")).df()
    merged = approx.merge(exact, on="company_name", suffixes=("", "_exact"))
    assert len(merged) == len(exact) == len(approx)
    rel = (merged["approx_movies"] - merged["approx_movies_exact"]).abs() / merged["approx_movies_exact"]
    assert (rel <= 0.05).all()


def test_approx_quartiles_within_one_percent_rank(spark, sf_dir, duck):
    """Each approximate quartile is an observed value whose rank fits p within 1% of n."""
    approx = {r.measure: r for r in catalog.approx_summary_measures(spark, sf_dir).collect()}
    exact = {r[0]: r for r in duck.execute(statement("describe_measures")).fetchall()}
    long_sql = statement("measures_long")
    for measure, row in approx.items():
        assert row["count"] == exact[measure][1]
        n = row["count"]
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            below, upto, seen = duck.execute(
                f"WITH m AS ({long_sql}) SELECT count(*) FILTER (WHERE value < ?), "
                f"count(*) FILTER (WHERE value <= ?), count(*) FILTER (WHERE value = ?) "
                f"FROM m WHERE measure = ? AND value IS NOT NULL", [v, v, v, measure]).fetchone()
            assert seen > 0
            assert below <= (p + 0.01) * n and upto >= (p - 0.01) * n
