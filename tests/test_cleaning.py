"""Movie cleaning rules on small hand-made feeds (titles and figures are made up)."""

import datetime as dt

from pyspark.sql import Row

from marquee.operators.clean import keep_first
from marquee.operators.enrich import backfill_zeros, money_patch, resolve_release_dates
from marquee.plans.cleaning import clean_attributes, clean_movies, clean_ratings, movie_stages, quarantine
from marquee.schemas import DATE_HITS, MONEY_BATCHES, MOVIE_ATTRIBUTES, MOVIES_RAW, RATING_DOCS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def raw_line(file, line, id_, title, date, budget, revenue):
    return (id_, title, date, budget, revenue, file, line, T0, T0)


def feed(spark, rows):
    return spark.createDataFrame(rows, MOVIES_RAW)


def hits(spark, rows=()):
    return spark.createDataFrame(list(rows), DATE_HITS)


def money(spark, rows=()):
    return spark.createDataFrame(list(rows), MONEY_BATCHES)


def test_keep_first_uses_file_order_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [("b.csv", 2, None, "x"), ("a.csv", 9, None, "y"), ("a.csv", 3, "7", "z"), ("a.csv", 2, "7", "w")],
        "source_file string, line_no long, id string, title string")
    out = sorted(tuple(r) for r in keep_first(df, ["id"]).collect())
    assert sorted(out, key=str) == sorted([("a.csv", 9, None, "y"), ("a.csv", 2, "7", "w")], key=str)


def test_first_line_wins_even_when_invalid(spark):
    # Two ids with one title: the first line has zero money and no patch, so neither survives.
    f = feed(spark, [
        raw_line("f.csv", 2, "1", "Same Title", "2001-01-01", "0", "500000"),
        raw_line("f.csv", 3, "2", "Same Title", "2001-01-01", "500000", "500000"),
    ])
    assert clean_movies(f, hits(spark), money(spark)).count() == 0


def test_money_patch_fills_zero_columns_by_id(spark):
    f = feed(spark, [raw_line("f.csv", 2, "5", "Five", "2001-01-01", "0", "700000")])
    m = money(spark, [
        (5, "Five ", dt.date(2001, 1, 1), 900000.0, 1.0, 2, 7),
        (5, "Five", dt.date(2001, 1, 1), 500000.0, 9.0, 1, 40),
        (6, "Six", dt.date(2001, 1, 1), 1.0, 1.0, 1, 2),
    ])
    out = clean_movies(f, hits(spark), m).collect()
    assert [(r.id, r.budget, r.revenue) for r in out] == [(5, 500000.0, 700000.0)]


def test_backfill_zeros_keeps_row_count_with_repeated_patch_ids(spark):
    df = spark.createDataFrame([Row(id=1, budget=0.0, revenue=7.0)])
    patch = money_patch(money(spark, [(1, "a", None, 5.0, 9.0, 1, 2), (1, "a", None, 8.0, 8.0, 3, 2)]))
    out = backfill_zeros(df, patch).collect()
    assert [(r.budget, r.revenue) for r in out] == [(5.0, 7.0)]


def test_release_date_from_latest_answered_request(spark):
    t1, t2, t3 = (dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3))
    h = hits(spark, [
        ("A", t1, "ok", 1, "1990-05-05"),
        ("A", t2, "ok", 2, "1980-01-01"),
        ("A", t2, "ok", 1, "1991-06-06"),
        ("A", t3, "error", None, None),
        ("B", t1, "ok", 1, "1990-05-05"),
        ("B", t2, "empty", None, None),
        ("C", t1, "ok", 1, ""),
    ])
    titles = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("A",)], "title string")
    out = {r.title: r.release_date for r in resolve_release_dates(h, titles).collect()}
    assert out == {"A": dt.date(1991, 6, 6), "B": None, "C": None, "D": None}


def test_quarantine_accounts_for_every_line(spark):
    f = feed(spark, [
        raw_line("f.csv", 2, "1", "Kept", "2001-01-01", "200000", "300000"),
        raw_line("f.csv", 3, "1", "Again", "2001-01-01", "200000", "300000"),
        raw_line("f.csv", 4, "2", "Kept", "2001-01-01", "200000", "300000"),
        raw_line("f.csv", 5, "3.0", "Bad id", "2001-01-01", "200000", "300000"),
        raw_line("f.csv", 6, "4", None, "2001-01-01", "200000", "300000"),
        raw_line("f.csv", 7, "5", "Undated", "unknown", "200000", "300000"),
        raw_line("f.csv", 8, "6", "Zero", "2001-01-01", "0", "300000"),
        raw_line("f.csv", 9, "7", "Small", "2001-01-01", "99999", "300000"),
        raw_line("f.csv", 10, "08", "Leading zero", "2001-01-01", "200000", "300000"),
        raw_line("f.csv", 11, "8", "Same number", "2001-01-01", "200000", "300000"),
    ])
    h, m = hits(spark), money(spark)
    stages = movie_stages(f, h, m)
    q = {r.line_no: r.reason for r in quarantine(stages, f).collect()}
    assert q == {3: "duplicate_id", 4: "duplicate_title", 5: "invalid_id", 6: "missing_title",
                 7: "missing_date", 8: "zero_amount", 9: "below_minimum", 11: "duplicate_id"}
    kept = clean_movies(f, h, m).collect()
    assert sorted(r.id for r in kept) == [1, 8]
    assert len(q) + len(kept) == f.count()


def test_attributes_and_ratings_of_cleaned_movies(spark):
    ids = spark.createDataFrame([(1,), (2,)], "id long")
    attrs = spark.createDataFrame([
        ("1", "Drama", None, None, None, T0),
        ("1", "Drama", None, None, None, T0),
        ("2", None, None, "[ ]", "[]", T0),
        ("2", None, None, "junk", None, T0),
        ("3", "Drama", None, None, None, T0),
        (" 1", "Drama", None, None, None, T0),
    ], MOVIE_ATTRIBUTES)
    out = sorted((r.id, r.genres, r.production_countries) for r in clean_attributes(attrs, ids).collect())
    assert out == [(1, "Drama", None), (2, None, "junk")]
    docs = spark.createDataFrame([
        (1, (3.5, 2, float("nan")), 10),
        (1, (3.5, 2, float("nan")), 10),
        (1, None, 11),
        (9, (1.0, 1, None), 1),
    ], RATING_DOCS)
    rows = clean_ratings(docs, ids).collect()
    assert len(rows) == 2


def test_feed_without_money_columns_reads_them_as_unknown(spark):
    from marquee.operators.clean import parse_movie_lines
    f = feed(spark, [raw_line("f.csv", 2, "1", "A", "2001-01-01", "5", "6")]).drop("budget", "revenue")
    (row,) = parse_movie_lines(f).collect()
    assert (row.budget, row.revenue) == (0.0, 0.0)


def test_title_dedup_can_be_turned_off(spark):
    f = feed(spark, [
        raw_line("f.csv", 2, "1", "Remade", "1960-01-01", "500000", "500000"),
        raw_line("f.csv", 3, "2", "Remade", "2001-01-01", "500000", "500000"),
    ])
    st = movie_stages(f, hits(spark), money(spark), dedup_titles=False)
    assert sorted(r.id for r in st.kept.collect()) == [1, 2]


def test_views_for_ad_hoc_sql(spark):
    from marquee.sources.tables import register_views
    register_views({"tiny_view": spark.range(3)})
    assert spark.sql("SELECT count(*) AS n FROM tiny_view").first().n == 3


def test_hot_id_is_collapsed_map_side(spark):
    # Made-up feed: id 19 is re-sent on a third of all lines, across many files.
    rows = []
    for n in range(3000):
        f = f"movies_main_2024{1 + n % 12:02d}01_000.csv"
        if n % 3 == 0:
            rows.append(raw_line(f, 2 + n, "19", f"Hot {n}", "2001-01-01", "500000", str(500000 + n)))
        else:
            rows.append(raw_line(f, 2 + n, str(1000 + n), f"Movie {n}", "2001-01-01", "500000", "600000"))
    f = feed(spark, rows).repartition(8)
    out = clean_movies(f, hits(spark), money(spark))
    hot = out.where("id = 19").collect()
    # The first line of id 19 in file order: January's file, lowest line number.
    assert [(r.title, r.revenue) for r in hot] == [("Hot 0", 500000.0)]
    assert out.count() == 2001
    plan = movie_stages(f, hits(spark), money(spark)).first_per_id._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan, plan
