"""Landing of daily files, lookup logs and names that differ in case or accents (all rows here are made up)."""

import datetime as dt
import os

import pandas as pd
import pytest

from marquee.functions import parse_amount
from marquee.operators import reports
from marquee.operators.variants import master_names, merge_variants
from marquee.plans import landing
from marquee.session import new_run_dir


def write_file(folder, name, *lines):
    with open(folder / name, "w", encoding="utf-8") as file:
        file.write("\n".join(["id,title,release_date,budget,revenue", *lines]) + "\n")


def test_landing_turns_marks_into_nulls_and_skips_landed_files(spark, tmp_path, monkeypatch):
    folder, root = tmp_path / "feed", new_run_dir(spark, "test_landing")
    folder.mkdir()
    write_file(folder, "movies_main_20240101_000.csv", "1,NA,2001-01-01,5,7", "1,NA,2001-01-01,5,7", 'NaN,"",NULL," NA",n/a', '"",,None,na,-nan')
    write_file(folder, "movies_main_20240101_001.csv")
    first = [("movies_main_20240101_000.csv", dt.date(2024, 1, 1), 4, 2, 1, 2, 0, 2), ("movies_main_20240101_001.csv", dt.date(2024, 1, 1), 0, 0, 0, 0, 0, 0)]
    assert sorted(map(tuple, landing.land_movie_files(spark, str(folder), root).collect())) == first
    lines = sorted((r.source_file, r.line_no, r.id, r.title, r.release_date, r.budget, r.revenue) for r in landing.landed_lines(spark, root).collect())
    file = "movies_main_20240101_000.csv"
    assert lines == [(file, 2, "1", "NA", "2001-01-01", "5", "7"), (file, 3, "1", "NA", "2001-01-01", "5", "7"),
                     (file, 4, None, "", None, " NA", None), (file, 5, None, None, None, "na", None)]

    write_file(folder, "movies_main_20240102_000.csv", "2,Two,unknown,1,2")
    with monkeypatch.context() as patch:  # a run that stops before its manifest is written
        patch.setattr(landing, "write_version", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            landing.land_movie_files(spark, str(folder), root)
    assert landing.landed_lines(spark, root).count() == 4
    for _ in range(2):
        found = sorted(map(tuple, landing.land_movie_files(spark, str(folder), root, marks=["unknown"]).collect()))
        assert found == [*first, ("movies_main_20240102_000.csv", dt.date(2024, 1, 2), 1, 0, 0, 1, 0, 0)]
        assert landing.landed_lines(spark, root).count() == 5


def rows_in(path):
    return sum(len(pd.read_parquet(os.path.join(path, name))) for name in os.listdir(path) if name.endswith(".parquet"))


GENRES = {1: "Drama", 2: "drama", 3: "Drâma", 4: "TV Movie", 5: "TVMovie", 6: "Café", 7: "CAFÉ"}
LINKS = [(1, 1), (1, 2), (2, 2), (3, 2), (4, 3), (1, 4), (2, 5), (3, 6), (4, 7)]


@pytest.fixture
def small_star(spark):
    movies = [(i, f"Movie {i}", 20200101, 1.0, 10.0 * i) for i in range(1, 5)]
    return {
        "dim_genre": spark.createDataFrame(list(GENRES.items()), "genre_id int, genre_name string"),
        "br_movie_genres": spark.createDataFrame(LINKS, "movie_id bigint, genre_id int"),
        "dim_production_company": spark.createDataFrame([(1, "Ümlaut"), (2, "umlaut"), (3, "Umlaut!")], "company_id int, company_name string"),
        "br_movie_companies": spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "movie_id bigint, company_id int"),
        "fact_movies": spark.createDataFrame(movies, "id bigint, title string, date_id int, budget double, revenue double"),
        "dim_ratings": spark.createDataFrame([], "id bigint, avg_rating double, total_ratings bigint, std_dev double, last_rated bigint"),
    }


def test_variants_share_the_name_with_most_movies(small_star):
    found = {(r.kind, r.name): (r.master_name, r.num_movies) for r in master_names(small_star).collect()}
    assert found == {
        **{("genre", n): ("drama", 4) for n in ("Drama", "drama", "Drâma")}, ("genre", "TV Movie"): ("TV Movie", 1), ("genre", "TVMovie"): ("TVMovie", 1),
        **{("genre", n): ("CAFÉ", 2) for n in ("Café", "CAFÉ")}, ("company", "Ümlaut"): ("umlaut", 2), ("company", "umlaut"): ("umlaut", 2),
        ("company", "Umlaut!"): ("Umlaut!", 1)}


def test_reports_can_group_by_master_names(small_star):
    def revenue(star):
        return {r.genre_name: (r.num_movies, r.total_revenue) for r in reports.genre_performance(star).collect()}
    assert revenue(small_star)["Drama"] == (1, 10.0)
    assert revenue(merge_variants(small_star)) == {"drama": (4, 100.0), "TV Movie": (1, 10.0), "TVMovie": (1, 20.0), "CAFÉ": (2, 70.0)}


def test_amounts_too_large_for_a_number_are_unknown(spark):
    amounts = spark.createDataFrame([("1e999",), ("1e300",), ("-1e999",)], "t string").select(parse_amount("t").alias("a"))
    assert [r.a for r in amounts.collect()] == [0.0, 1e300, 0.0]
