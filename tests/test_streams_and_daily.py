"""Streaming jobs survive restarts; daily ingestion replays harmlessly (made-up feed lines)."""

import datetime as dt
from marquee.schemas import MONEY_BATCHES, MOVIES_RAW
from marquee.session import new_run_dir
from marquee.streaming import feeds

UTC = dt.timezone.utc


def line(file, n, id_, title, revenue, extracted_day, date="2001-01-01"):
    t = dt.datetime(2024, 1, extracted_day, tzinfo=UTC)
    return (id_, title, date, "500000", revenue, file, n, t, t)


def test_quarantine_stream_restart_neither_loses_nor_repeats(spark):
    root = new_run_dir(spark, "stream-test")
    first = [line("movies_main_20240101_000.csv", 2, "1", "A", "1", 1),
             line("movies_main_20240101_000.csv", 3, "x1", "B", "1", 1)]
    second = [line("movies_main_20240102_000.csv", 2, None, "C", "1", 2),
              line("movies_main_20240102_000.csv", 3, "2", None, "1", 2)]
    args = (f"{root}/landing", f"{root}/clean", f"{root}/quarantine", f"{root}/ckpt")
    spark.createDataFrame(first, MOVIES_RAW).write.mode("append").parquet(args[0])
    feeds.run_quarantine_stream(spark, *args)
    spark.createDataFrame(second, MOVIES_RAW).write.mode("append").parquet(args[0])
    feeds.run_quarantine_stream(spark, *args)
    feeds.run_quarantine_stream(spark, *args)
    q = sorted((r.line_no, r.source_file[-16:-8], r.reason) for r in spark.read.parquet(args[2]).collect())
    assert q == [(2, "20240102", "bad_id"), (3, "20240101", "bad_id"), (3, "20240102", "missing_title")]
    assert spark.read.parquet(args[1]).count() == 1


def test_latest_versions_ignore_late_and_repeated_lines(spark):
    root = new_run_dir(spark, "stream-test")
    newer = [line("movies_main_20240105_000.csv", 2, "7", "New", "900", 5)]
    late = [line("movies_main_20240106_000.csv", 2, "7", "Old", "100", 1),
            line("movies_main_20240105_000.csv", 2, "7", "New", "900", 5)]
    spark.createDataFrame(newer, MOVIES_RAW).write.mode("append").parquet(f"{root}/landing")
    feeds.run_latest_versions_stream(spark, f"{root}/landing", f"{root}/table", f"{root}/ckpt")
    spark.createDataFrame(late, MOVIES_RAW).write.mode("append").parquet(f"{root}/landing")
    feeds.run_latest_versions_stream(spark, f"{root}/landing", f"{root}/table", f"{root}/ckpt")
    (row,) = feeds.latest_versions(spark, f"{root}/table").collect()
    assert (row.id, row.title, row.revenue) == (7, "New", 900.0)


def test_money_patch_stream_keeps_earliest_answer(spark):
    root = new_run_dir(spark, "stream-test")
    d = dt.date(2001, 1, 1)
    spark.createDataFrame([(5, "Five ", d, 1.0, 2.0, 3, 2)], MONEY_BATCHES).write.mode("append").parquet(f"{root}/landing")
    feeds.run_money_patch_stream(spark, f"{root}/landing", f"{root}/patch", f"{root}/ckpt")
    spark.createDataFrame([(5, "Five", d, 0.0, 9.0, 1, 7)], MONEY_BATCHES).write.mode("append").parquet(f"{root}/landing")
    feeds.run_money_patch_stream(spark, f"{root}/landing", f"{root}/patch", f"{root}/ckpt")
    (row,) = feeds.money_patch_table(spark, f"{root}/patch").collect()
    assert (row.batch_no, row.budget, row.revenue) == (1, 0.0, 9.0)
