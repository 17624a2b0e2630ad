"""Physical plans: built-in expressions only, pruned scans, limits before shuffles."""

import pytest

from marquee.plans import catalog
from marquee.plans.cleaning import clean_movies
from marquee.sources.tables import read_raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["genre_performance", "company_success", "rank_in_genre",
                                  "sequential_performance", "revenue_rank", "summary_measures",
                                  "dim_spoken_language", "null_profile"])
def test_no_python_in_plans(spark, sf_dir, name):
    plan = _plan(getattr(catalog, name)(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cleaning_plan_reads_only_needed_columns(spark, sf_dir):
    raw = read_raw(spark, sf_dir)
    df = clean_movies(raw.movies_raw, raw.date_hits, raw.money_batches)
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)
    # The feed's timestamps are never needed for cleaning.
    assert "extracted_at" not in plan and "delivered_at" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf_dir):
    plan = catalog.top_in_genre(spark, sf_dir)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2, plan


def _unpartitioned_windows_have_aggregated_input(plan: str) -> list[str]:
    """Single-partition exchanges (as a window without a partition key needs) whose
    input is not an aggregate or a limit, i.e. that would move raw rows into one task."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not any(k in child for k in ("Aggregate", "LocalLimit", "TakeOrderedAndProject")):
                bad.append(line.strip() + " <- " + child.strip()[:80])
    return bad


@pytest.mark.parametrize("name", ["rank_in_genre", "rank_in_year", "revenue_rank", "sequential_performance",
                                  "summary_measures", "boxplot_stats", "monthly_change_continuous", "yoy_change"])
def test_single_partition_windows_only_over_summaries(spark, sf_dir, name):
    df = getattr(catalog, name)(spark, sf_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not _unpartitioned_windows_have_aggregated_input(plan), plan


def test_dimension_numbering_has_no_movie_level_global_window(spark, sf_dir):
    from marquee.operators.model import name_tokens, numbered_names
    from marquee.plans import jobs
    attrs = jobs.warehouse(spark, sf_dir).cleaned.attributes
    dim = numbered_names(name_tokens(attrs, "production_companies"), "company_id", "company_name")
    plan = dim._jdf.queryExecution().executedPlan().toString()
    assert not _unpartitioned_windows_have_aggregated_input(plan), plan


def test_window_check_flags_a_global_window_over_movies(spark, sf_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    fact = catalog.fact_movies(spark, sf_dir)
    naive = fact.withColumn("n", F.row_number().over(Window.orderBy(F.desc("revenue"))))
    naive.write.format("noop").mode("overwrite").save()
    assert _unpartitioned_windows_have_aggregated_input(naive._jdf.queryExecution().executedPlan().toString())


def test_joins_by_movie_need_no_shuffle(spark, sf_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(catalog.movie_scorecard(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("SortMergeJoin") == 5 and "Exchange" not in plan, plan
