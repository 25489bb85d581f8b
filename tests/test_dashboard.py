"""Dashboard metrics on a few movies made up for the test, with results worked out by hand."""

import datetime as dt
import math

import pytest

from reelhouse.plans import dashboard

T = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def landed(spark):
    rows = [  # id, day of the crawl, title, release date, popularity, rating, genres
        (1, 1, "old title", "2019-05-01", 99.0, 1.0, [2]),
        (1, 2, "A", "2020-05-01", 5.0, 8.0, [1, 1]),
        (2, 1, "B", "2020-05-20", 7.0, 6.0, [1, 2]),
        (3, 1, "C", "2020-06-01", 7.0, None, [1]),
        (4, 1, "D", "not a date", math.nan, math.nan, [1]),
        (5, 1, "E", "2021-01-31", None, 4.0, [9]),
    ]
    full = [("f", day, T + dt.timedelta(days=day), T + dt.timedelta(days=day), i, key, title, date, popularity, rating, genres)
            for i, (key, day, title, date, popularity, rating, genres) in enumerate(rows)]
    return spark.createDataFrame(full, "source_file string, batch_id long, crawled_at timestamp_ntz, landed_at timestamp_ntz, row_pos int, "
                                       "id long, title string, release_date string, popularity double, vote_average double, genre_ids array<long>")


@pytest.fixture(scope="module")
def genres(spark):
    body = '{"genres":[{"id":1,"name":"Drama"},{"id":2,"name":"Comedy"}]}'
    return spark.createDataFrame([(1, T, "en-US", 200, body)], "response_id long, fetched_at timestamp_ntz, language string, http_status int, body string")


def test_average_rating_counts_each_current_movie_once(landed, genres):
    got = {r.genre_name: (r.n_movies, r.n_rated, r.avg_rating) for r in dashboard.avg_rating_by_genre(landed, genres).collect()}
    assert got == {"Drama": (4, 2, 7.0), "Comedy": (1, 1, 6.0)}


def test_top_movies_rank_ties_by_id_and_unknown_popularity_last(landed, genres):
    got = dashboard.genre_top_movies(landed, genres).where("genre_id = 1").orderBy("rank").collect()
    assert [(r["rank"], r.title) for r in got] == [(1, "B"), (2, "C"), (3, "A"), (4, "D")]
    got = dashboard.top_movies_by_year(landed, k=2).orderBy("release_year", "rank").collect()
    assert [(r.release_year, r["rank"], r.title) for r in got] == [(2020, 1, "B"), (2020, 2, "C"), (2021, 1, "E")]


def test_production_trends_leave_out_undated_movies(landed):
    assert {r.release_year: r.n_movies for r in dashboard.production_trend_year(landed).collect()} == {2020: 3, 2021: 1}
    assert {r.month_start: r.n_movies for r in dashboard.production_trend_month(landed).collect()} == {
        dt.date(2020, 5, 1): 2, dt.date(2020, 6, 1): 1, dt.date(2021, 1, 1): 1}
