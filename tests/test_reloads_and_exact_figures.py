"""Second runs, late files and failed writes keep every row; percentages, counts and links are exact."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import percent
from marquee.operators import reports
from marquee.schemas import  STAR_SPECS
from marquee.session import new_run_dir
from marquee.sources.files import read_csv, read_money_batches_csv, write_csv
from marquee.sources.keyed import KeyedTable
from marquee.sources.versioned import read_current, version_path, write_version

UTC = dt.timezone.utc


def line(day, movie, title):
    at = dt.datetime(2024, 1, day, 5, tzinfo=UTC)
    return (movie, title, "2001-01-01", "200000", "300000", f"movies_main_202401{day:02d}_000.csv", 2 + int(movie), at, at)


def test_a_failed_write_does_not_block_the_next(spark):
    root, df = new_run_dir(spark, "failed"), spark.range(3)
    write_version(df, root)
    broken = df.select(F.raise_error(F.lit("stopped")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_version(broken, root)
    spark.range(5).write.parquet(f"{root}/unfinished")  # some other folder
    assert read_current(spark, root, df.schema).count() == 3
    write_version(spark.range(4), root)
    assert read_current(spark, root, df.schema).count() == 4


def test_compaction_after_a_stopped_one_keeps_every_batch(spark):
    schema = spark.createDataFrame([], "id bigint, at bigint").schema
    table = KeyedTable(new_run_dir(spark, "keyed"), schema, "id", ["at"], F.max)
    for batch in range(3):
        table.apply(spark.createDataFrame([(batch, batch), (99, batch)], schema), batch)
        if batch == 1:  # what a stopped compaction leaves: a version without its completion mark
            spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(version_path(f"{table.root}/base", 2))
        table.compact(spark)
        assert table.pending_changes(spark) == 0
    assert sorted(map(tuple, table.read(spark).collect())) == [(0, 0), (1, 1), (2, 2), (99, 2)]


def test_valid_files_may_hold_the_replacement_character(spark, tmp_path):
    (tmp_path / "batch_1.csv").write_text("id,title,release_date,budget,revenue\n1,odd � title,2001-01-01,5,6\n2,B,2001-01-01,5,6\n", "utf-8")
    (tmp_path / "batch_2.csv").write_bytes(b"id,title,release_date,budget,revenue\n3,\xff,2001-01-01,5,6\n")
    assert sorted(r.id for r in read_money_batches_csv(spark, str(tmp_path)).collect()) == [1, 2]


def test_text_with_line_breaks_survives_a_csv_export(spark, tmp_path):
    df = spark.createDataFrame([(1, 'two\nlines, "quoted"'), (2, None), (3, "")], "id bigint, title string")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema).collect())) == sorted(map(tuple, df.collect()))


def test_percentages_are_rounded_once(spark):
    df = spark.createDataFrame([(266681, 800003), (1, 3), (1, 8), (0, 0), (5, 5)], "part bigint, whole bigint")
    assert [r[0] for r in df.select(percent(F.col("part"), F.col("whole"))).collect()] == [33.33, 33.33, 12.5, None, 100.0]


def test_approximate_counts_of_small_companies(spark):
    star = {"br_movie_companies": spark.range(20_000).selectExpr("id * 7919 as movie_id", "cast(id % 2000 as int) as company_id"),
            "dim_production_company": spark.range(2000).selectExpr("cast(id as int) as company_id", "concat('c', id) as company_name")}
    assert {r.approx_movies for r in reports.approx_company_movie_counts(star).collect()} == {10}


def test_decade_ratings_and_country_shares(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, STAR_SPECS[name].schema)

    dates = spark.createDataFrame([(1, 1994), (2, 2001)], "date_id int, year int")
    for column in ("full_date", "quarter", "month", "month_name"):
        dates = dates.withColumn(column, F.lit(None).cast("string"))
    star = {"dim_date": dates,
            "fact_movies": spark.createDataFrame([(1, 1, 60.0), (2, 1, 40.0), (3, 2, 0.0)], "id bigint, date_id int, revenue double"),
            "dim_ratings": spark.createDataFrame([(1, 4.0, 10), (2, None, 5)], "id bigint, avg_rating double, total_ratings bigint"),
            "dim_genre": table("dim_genre", [(1, "Drama")]), "br_movie_genres": table("br_movie_genres", [(1, 1), (2, 1), (3, 1)]),
            "dim_production_countries": table("dim_production_countries", [("FR", "France"), ("FX", "France"), ("US", "USA")]),
            "br_movie_countries": table("br_movie_countries", [(1, "FR"), (1, "FX"), (1, "US"), (3, "US")])}
    assert list(map(tuple, reports.rating_by_decade_and_genre(star).collect())) == [(1990, "Drama", 4.0, 15)]
    assert sorted(map(tuple, reports.country_revenue_share(star).collect())) == [
        (1994, "France", 60.0, 60.0), (1994, "USA", 60.0, 60.0), (2001, "USA", 0.0, None)]
