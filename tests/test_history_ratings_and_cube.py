"""Record history, daily ratings and the dashboard cube on small cases made up for these tests."""

import datetime as dt
import itertools
import random

from marquee.operators.history import movie_history
from marquee.operators.reports import dashboard_cube, kpi_summary
from marquee.schemas import MOVIES_RAW
from tests.test_model_and_reports import star_of


def at(day):
    return dt.datetime(2024, 1, day, 5)


def test_history_matches_a_plain_walk_over_the_versions(spark):
    rng, lines = random.Random(5), []
    for n in range(600):
        movie = rng.choice(["1", "1", "1", "2", "02", "3", "x", None])
        lines.append((movie, rng.choice(["A", "A", "a", None]), rng.choice(["2001-01-01", None]), rng.choice(["5", "junk"]), "7",
                      f"file_{rng.randrange(3)}", n, at(1 + rng.randrange(28)), at(28)))
    versions = {}
    for movie, title, date, budget, _, file, n, extracted, _ in lines:
        if movie and movie.isdigit() and title is not None:
            record = (title, dt.date(2001, 1, 1) if date else None, 5.0 if budget == "5" else 0.0, 7.0)
            key = (int(movie), extracted)
            versions[key] = max(versions.get(key, ("", -1, None)), (file, n, record), key=lambda v: v[:2])
    want = []
    for movie, its in itertools.groupby(sorted(versions), key=lambda k: k[0]):
        periods = [(record, [k[1] for k in keys]) for record, keys in itertools.groupby(list(its), key=lambda k: versions[k][2])]
        ends = [times[0] for _, times in periods[1:]] + [None]
        want += [(movie, *record, times[0], end) for (record, times), end in zip(periods, ends, strict=True)]
    found = list(map(tuple, movie_history(spark.createDataFrame(lines, MOVIES_RAW)).collect()))
    assert len(want) > 20 and sorted(found, key=str) == sorted(want, key=str)


def test_history_of_an_empty_feed(spark):
    assert movie_history(spark.createDataFrame([], MOVIES_RAW)).count() == 0


def test_cube_counts_each_movie_once_in_every_choice(spark):
    day = dt.date(2020, 1, 1)
    star = star_of(spark, [(1, "A", day, 1e6, 2e6), (2, "B", day, 1e6, 5e5), (3, "C", dt.date(2021, 1, 1), 2e6, 1e6)],
                   [(1, "Drama, Comedy", "North", "[{'iso_3166_1': 'FR', 'name': 'France'}, {'iso_3166_1': 'DE', 'name': 'Germany'}]", "[]"),
                    (2, "Drama", "North", "[]", "[]")], [(1, 3.0, 2, 0.5, 10)])
    own = {1: (2020, {"Drama", "Comedy"}, {"France", "Germany"}, 2e6, 3.0), 2: (2020, {"Drama"}, set(), 5e5, None), 3: (2021, set(), set(), 1e6, None)}
    want = {}
    for year, genres, countries, revenue, rating in own.values():
        for choice in itertools.product([year, None], [*genres, None], [*countries, None]):
            n, total, rated = want.get(choice, (0, 0.0, None))
            want[choice] = (n + 1, total + revenue, rated if rating is None else rating)
    found = {(r.year, r.genre_name, r.country_name): (r.num_movies, r.total_revenue, r.avg_rating) for r in dashboard_cube(star).collect()}
    assert found == want
    assert found[None, None, None][0] == kpi_summary(star).first()[0] == 3
