"""Merging, versioned tables, warehouse loads and the JDBC merge."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from marquee.operators.load import KeyViolation, load_warehouse, upsert, upsert_latest
from marquee.schemas import STAR_SPECS
from marquee.session import new_run_dir
from marquee.sources.versioned import current_version, read_current, write_version


def test_upsert_takes_whole_update_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    updates = spark.createDataFrame([(2, None), (3, "c")], "id long, v string")
    once = upsert(target, updates, ["id"])
    twice = upsert(once, updates, ["id"])
    want = [(1, "a"), (2, None), (3, "c")]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(want, key=str)


def test_upsert_latest_ignores_older_replays(spark):
    target = spark.createDataFrame([(1, "new", dt.date(2024, 5, 1))], "id long, v string, d date")
    old = spark.createDataFrame([(1, "old", dt.date(2024, 4, 1)), (2, "x", dt.date(2024, 4, 1))],
                                "id long, v string, d date")
    out = {r.id: r.v for r in upsert_latest(target, old, ["id"], "d").collect()}
    assert out == {1: "new", 2: "x"}


def test_versions_become_current_only_when_complete(spark):
    root = new_run_dir(spark, "versions-test")
    schema = "id long"
    assert current_version(spark, root) == 0
    assert read_current(spark, root, spark.createDataFrame([], schema).schema).count() == 0
    write_version(spark.range(3), root)
    write_version(spark.range(5), root)
    assert current_version(spark, root) == 2
    assert read_current(spark, root, spark.range(1).schema).count() == 5


def _tiny_star(spark):
    from tests.test_model_and_reports import star_of
    return star_of(spark, [(1, "A", dt.date(2020, 1, 1), 1e6, 2e6), (2, "B", dt.date(2020, 2, 1), 1e6, 5e5)],
                   [(1, "Drama, Comedy", "North", "[{'iso_3166_1': 'FR', 'name': 'France'}]",
                     "[{'iso_639_1': 'en', 'name': 'English'}]")],
                   [(1, 3.0, 2, 0.5, 10)])


def test_warehouse_upsert_twice_equals_star(spark):
    star = _tiny_star(spark)
    root = new_run_dir(spark, "wh-test")
    load_warehouse(star, root)
    after = load_warehouse(star, root)
    for name, df in star.items():
        assert sorted(map(tuple, after[name].collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def _links(tables, bridge, dim, key, name):
    rows = tables[bridge].join(tables[dim], key).select("movie_id", name).collect()
    return sorted(map(tuple, rows))


def test_names_keep_their_ids_when_a_later_star_numbers_them_anew(spark):
    from tests.test_model_and_reports import star_of
    day = dt.date(2020, 1, 1)
    movies = [(i, f"M{i}", day, 1e6, 2e6) for i in (1, 2, 3)]
    root = new_run_dir(spark, "wh-test")
    first = load_warehouse(star_of(spark, movies[:1] + movies[2:], [
        (1, "Drama", "North", "[]", "[]"), (3, "Western, Drama", "West", "[]", "[]")], []), root)
    ids = {r.genre_name: r.genre_id for r in first["dim_genre"].collect()}
    # Action and East now come first in their star; movie 3 has lost Western and has no genre left.
    after = load_warehouse(star_of(spark, movies, [
        (1, "Drama", "North", "[]", "[]"), (2, "Action", "East", "[]", "[]"), (3, "", "West", "[]", "[]")], []), root)
    assert _links(after, "br_movie_genres", "dim_genre", "genre_id", "genre_name") == [(1, "Drama"), (2, "Action")]
    assert _links(after, "br_movie_companies", "dim_production_company", "company_id", "company_name") == [
        (1, "North"), (2, "East"), (3, "West")]
    assert {r.genre_name: r.genre_id for r in after["dim_genre"].collect()} == {**ids, "Action": 3}
    # A star of one movie leaves the links of the others alone.
    last = load_warehouse(star_of(spark, movies[1:2], [(2, "Western", "East", "[]", "[]")], []), root)
    assert _links(last, "br_movie_genres", "dim_genre", "genre_id", "genre_name") == [(1, "Drama"), (2, "Western")]


def test_replace_drops_rows_the_star_lacks(spark):
    star = _tiny_star(spark)
    root = new_run_dir(spark, "wh-test")
    extra = dict(star)
    extra["fact_movies"] = star["fact_movies"].unionByName(
        star["fact_movies"].withColumn("id", F.col("id") + 100))
    load_warehouse(extra, root)
    after = load_warehouse(star, root, mode="replace")
    assert after["fact_movies"].count() == star["fact_movies"].count()


def test_key_violation_raises_and_leaves_table(spark):
    star = _tiny_star(spark)
    root = new_run_dir(spark, "wh-test")
    bad = dict(star)
    bad["br_movie_genres"] = star["br_movie_genres"].unionByName(
        spark.createDataFrame([(42, 1)], "movie_id long, genre_id int"))
    with pytest.raises(KeyViolation):
        load_warehouse(bad, root)
    assert current_version(spark, f"{root}/dim_genre") == current_version(spark, f"{root}/br_movie_genres") == 0
    load_warehouse(star, root)
    with pytest.raises(KeyViolation):
        load_warehouse(bad, root, mode="replace")
    assert read_current(spark, f"{root}/fact_movies", star["fact_movies"].schema).count() == star["fact_movies"].count()


def test_csv_export_reads_back_exactly(spark):
    from marquee.sources.files import read_csv, write_csv
    star = _tiny_star(spark)
    star["fact_movies"] = star["fact_movies"].unionByName(spark.createDataFrame(
        [(3, ' "Quoted", spaced ', 20200101, 1.5, None), (4, "", None, 0.0, 2.0)],
        star["fact_movies"].schema))
    root = new_run_dir(spark, "csv-test")
    for name, df in star.items():
        write_csv(df, f"{root}/{name}")
        back = read_csv(spark, f"{root}/{name}", STAR_SPECS[name].schema)
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0, name


def test_line_numbers_across_many_splits(spark):
    import os
    import tempfile

    from marquee.sources.files import read_movie_csv
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up feed lines; the small split size makes each file span many splits.
    for f in range(2):
        lines = ["id,title,release_date,budget,revenue"] + [
            f'{i},"Title, number {i}",2001-01-0{1 + i % 9},{i * 1000},' for i in range(300)]
        with open(os.path.join(folder, f"movies_main_2024010{f + 1}_000.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        rows = read_movie_csv(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 600
    for r in rows:
        assert r.line_no == int(r.id) + 2 and r.title == f"Title, number {r.id}" and r.revenue is None


def test_ratings_as_array_or_json_lines(spark):
    import math
    import os
    import tempfile

    from marquee.sources.files import read_ratings_json
    docs = ['{"movie_id": 1, "ratings_summary": {"avg_rating": 3.5, "total_ratings": 2}, "last_rated": 10}',
            '{"movie_id": 2, "ratings_summary": {"avg_rating": NaN, "total_ratings": 1, "std_dev": NaN}, '
            '"last_rated": null}',
            '{"movie_id": 3, "ratings_summary": null, "last_rated": 5}']
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/array")
    os.makedirs(f"{folder}/lines")
    with open(f"{folder}/array/ratings.json", "w", encoding="utf-8") as fh:
        fh.write("[\n" + ",\n".join(docs) + "\n]\n")
    with open(f"{folder}/lines/ratings.json", "w", encoding="utf-8") as fh:
        fh.write("\n".join(docs) + "\n")
    for df in (read_ratings_json(spark, f"{folder}/array"), read_ratings_json(spark, f"{folder}/lines", lines=True)):
        rows = {r.movie_id: r for r in df.collect()}
        assert set(rows) == {1, 2, 3}
        assert rows[1].ratings_summary.std_dev is None and rows[1].ratings_summary.avg_rating == 3.5
        assert math.isnan(rows[2].ratings_summary.avg_rating) and rows[2].last_rated is None
        assert rows[3].ratings_summary is None


def test_several_tasks_share_an_array_whose_lines_hold_whole_documents(spark):
    import json
    import os
    import tempfile

    from marquee.sources.files import read_ratings_json
    docs = [{"movie_id": i, "ratings_summary": {"avg_rating": 3.5, "total_ratings": i}, "last_rated": None} for i in range(2000)]
    by_line = "[\n" + "\n,".join(map(json.dumps, docs)) + "\n]\n"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # The last one was cut off on purpose: it is no array, and reads as one row without values.
    for name, text in (("lines", by_line), ("indented", json.dumps(docs, indent=1)), ("cut", by_line[:-3])):
        os.makedirs(f"{folder}/{name}")
        with open(f"{folder}/{name}/ratings.json", "w", encoding="utf-8") as fh:
            fh.write(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines, indented, cut = [read_ratings_json(spark, f"{folder}/{name}") for name in ("lines", "indented", "cut")]
        assert lines.rdd.getNumPartitions() > 5
        assert sorted(lines.collect()) == sorted(indented.collect()) and lines.count() == 2000
        assert [r.movie_id for r in cut.collect()] == [None]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
