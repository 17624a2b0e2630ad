"""Weekly revenue, release competition, date audits and revenue estimates on made-up movies."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.enrich import audit_dates
from marquee.operators.estimates import estimate_revenue, held_out_error
from marquee.operators.history import weekly_box_office
from marquee.operators.reports import movie_scorecard, release_competition
from marquee.schemas import CLEAN_MOVIES, MONEY_BATCHES, MOVIES_RAW
from tests.test_model_and_reports import attrs, movies, star_of


def version(movie, day, revenue, title="A", line=1):
    # 2024-01-01 is a Monday.
    at = dt.datetime(2024, 1, 1, 5) + dt.timedelta(days=day)
    return movie, title, "2001-01-01", "5", revenue, "f.csv", line, at, dt.datetime(2025, 1, 1)


def test_weekly_box_office_takes_the_last_figure_of_each_week(spark):
    lines = [
        version("1", 0, "100000"), version("1", 6, "150000", "B"),  # Monday and Sunday of one week
        version("1", 7, "90000"),  # too small to count
        version("1", 15, "250000", "C"), version("1", 15, "250000", "C"), version("1", 22, "240000"),
        version("2", 1, "100000"), version("02", 16, "200000"), version("3", 16, "999999"), version("x", 16, "999999"),
        version("4", 2, "100000"), version("4", 17, "150000", None), version("4", 18, "100001", line=2), version("4", 18, "1e5", line=1),
    ]
    week = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * n) for n in range(4)]
    for order in (lines, lines[::-1]):
        found = sorted(map(tuple, weekly_box_office(spark.createDataFrame(order, MOVIES_RAW)).collect()))
        assert found == [
            (week[2], 1, "C", 250000.0, week[0], 100000.0, 1), (week[2], 2, "A", 200000.0, week[0], 100000.0, 1),
            (week[2], 4, "A", 100001.0, week[0], 1.0, 3), (week[3], 1, "A", 240000.0, week[2], -10000.0, 1)]
    assert weekly_box_office(spark.createDataFrame([], MOVIES_RAW)).count() == 0


def test_release_competition_matches_all_pairs(spark):
    rng, rows, links = random.Random(3), [], []
    for n in range(1, 121):
        rows.append((n, f"M{n}", dt.date(2019, 12, 1) + dt.timedelta(days=rng.randrange(90)), 1e6, float(rng.randrange(1, 9) * 100000)))
        links.append((n, ",".join(rng.sample("abcdefgh", rng.choice([0, 1, 1, 2, 4]))) or None, None, None, None))
    genres = {n: set(text.split(",")) if text else set() for n, text, *_ in links}
    want = []
    for movie, title, day, _, revenue in rows:
        rivals = [r for r in rows if r[0] != movie and genres[movie] & genres[r[0]] and abs((r[2] - day).days) <= 7]
        earned = sum(r[4] for r in rivals)
        if genres[movie]:
            want.append((movie, title, day, len(rivals), earned, pytest.approx(100 * revenue / (revenue + earned))))
    found = sorted(map(tuple, release_competition(star_of(spark, rows, links)).collect()))
    assert found == want and sum(r[3] for r in found) % 2 == 0


def test_scorecard_counts_links(spark):
    day = dt.date(2000, 1, 1)
    star = star_of(spark, [(1, "One", day, 1e6, 2e6), (2, "Two", day, 1e6, 2e6)],
                   [(1, "a,b", "X", "[{'iso_3166_1': 'FR', 'name': 'France'}]", None)], [(1, 4.0, 3, 0.5, 90)])
    assert sorted(map(tuple, movie_scorecard(star).collect())) == [
        (1, "One", 1e6, 2e6, 4.0, 3, 2, 1, 1, 0), (2, "Two", 1e6, 2e6, None, None, 0, 0, 0, 0)]


def test_date_audit_uses_the_first_saved_answer(spark):
    one, two = dt.date(2001, 1, 1), dt.date(2001, 1, 2)
    saved = spark.createDataFrame([(1, "a", one, 5.0, 9.0, 1, 2), (1, "a", two, 5.0, 9.0, 1, 3), (2, "b", two, 5.0, 9.0, 1, 4),
                                   (3, "c", None, 5.0, 9.0, 1, 5), (3, "c", one, 5.0, 9.0, 2, 2)], MONEY_BATCHES)
    looked_up = movies(spark, [(n, "T", one, 1e6, 1e6) for n in (1, 2, 3, 4)])
    assert sorted((r.id, r.saved_date, r.verdict) for r in audit_dates(looked_up, saved).collect()) == [
        (1, one, "confirmed"), (2, two, "contradicted"), (3, None, "unconfirmed"), (4, None, "unconfirmed")]


def test_estimates_learn_budget_and_genre_but_nothing_from_held_out_revenue(spark):
    rng, rows, traits = random.Random(11), [], []
    for n in range(1, 1501):
        budget = math.exp(rng.uniform(12, 19))
        hit = n % 2 == 0
        revenue = budget * (8 if hit else 1) * math.exp(rng.gauss(0, 0.3))
        rows.append((n, f"M{n}", dt.date(1990 + n % 30, 1 + n % 12, 5), budget, None if n % 7 == 0 else revenue))
        if n % 11:
            traits.append((n, "Hit" if hit else "Flop", None, None, None))
    rows += [(5000, "Huge", dt.date(2000, 1, 1), 1e300, None)]
    attributes = attrs(spark, traits)
    table = spark.createDataFrame(rows, CLEAN_MOVIES)
    found = estimate_revenue(table, attributes)
    error = held_out_error(found).first()
    assert error.num_movies == sum(1 for r in rows if r[4] and r[0] % 5 == 0)
    assert error.mean_error < 0.5 < error.mean_error_of_budget
    estimates = {r.id: r.estimated_revenue for r in found.collect()}
    assert set(estimates) == {r[0] for r in rows if r[4] is None or r[0] % 5 == 0}
    assert all(0 < e < math.inf for e in estimates.values())
    changed = table.withColumn("revenue", F.when(F.col("id") % 5 == 0, F.col("revenue") * 1000).otherwise(F.col("revenue")))
    again = {r.id: r.estimated_revenue for r in estimate_revenue(changed, attributes).collect()}
    assert again == pytest.approx(estimates)


def test_estimates_without_known_revenue_are_the_budget(spark):
    table = spark.createDataFrame([(1, "A", dt.date(2000, 1, 1), 2e5, None), (5, "B", dt.date(2000, 1, 1), 3e5, 1e6)], CLEAN_MOVIES)
    found = estimate_revenue(table, attrs(spark, [])).collect()
    assert sorted((r.id, r.estimated_revenue) for r in found) == [(1, 2e5), (5, 3e5)]
