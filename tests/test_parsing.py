"""Parsing of delivered text: amounts, dates, ids, name lists and attribute lists."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import (
    COUNTRY_ITEMS,
    ascii_digit_id,
    is_empty_list,
    parse_amount,
    parse_list,
    parse_release_date,
    split_tokens,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amounts(spark):
    values = ["/x.jpg", None, "NaN", "inf", "12d", "1e5", " 250 ", "7.0", "-3", "1,500,000", "5.", "100000"]
    assert _one_col(spark, values, parse_amount) == [
        0.0, 0.0, 0.0, 0.0, 0.0, 100000.0, 250.0, 7.0, -3.0, 0.0, 5.0, 100000.0]


def test_release_dates(spark):
    values = ["3/4/1995", "03-04-1995", "1995-4-3", "02/30/1995", "1/2/95", "1995", "unknown", "", None,
              " 3/4/1995"]
    assert _one_col(spark, values, parse_release_date) == [
        dt.date(1995, 3, 4), dt.date(1995, 4, 3), dt.date(1995, 4, 3), None, None, None, None, None, None,
        None]


def test_ids(spark):
    values = ["12", "-1", "1.0", "1997-08-20", None, " 12", "tt0416654", "99999999999999999999", "٣"]
    assert _one_col(spark, values, ascii_digit_id) == [12, None, None, None, None, None, None, None, None]


def test_tokens_are_trimmed_and_blank_ones_dropped(spark):
    assert _one_col(spark, ["Drama, Comedy,,Drama", " ,", None], split_tokens) == [
        ["Drama", "Comedy", "Drama"], [], None]


def test_lists_with_quotes_and_bad_items(spark):
    values = [
        "[{'iso_3166_1': 'FR', 'name': 'France'}, {'iso_3166_1': 'CI', 'name': \"Côte d'Ivoire\"}]",
        "[{'iso_3166_1': 'US', 'name': None}]",
        "[]",
        "not a list",
    ]
    out = _one_col(spark, values, lambda c: parse_list(c, COUNTRY_ITEMS))
    assert [tuple(x) for x in out[0]] == [("FR", "France"), ("CI", "Côte d'Ivoire")]
    assert out[1] is None
    assert out[2] == []
    assert out[3] is None


def test_empty_lists(spark):
    assert _one_col(spark, ["[]", "[ ]", None, "[{}]", "junk"], is_empty_list) == [
        True, True, True, False, False]


def test_utc_date_ignores_session_time_zone(spark):
    from marquee.functions import utc_date
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        ts = dt.datetime(2024, 3, 1, 2, 30, tzinfo=dt.timezone.utc)
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
