"""Paging rules on hand-built listing responses (bodies here are made up for the test)."""

import datetime as dt
import json

from reelhouse.plans import listing

T0 = dt.datetime(2024, 1, 1)


def page(n_movies, first_id):
    return json.dumps({"page": 1, "results": [{"id": first_id + i, "title": f"m{first_id + i}",
                                               "popularity": 1.5, "vote_count": 12.0, "vote_average": 7.0}
                                              for i in range(n_movies)]})


def build(spark):
    rows = []
    fid = [0]

    def add(genre, p, status, body, minutes=0):
        fid[0] += 1
        rows.append((fid[0], 1, genre, p, T0 + dt.timedelta(minutes=minutes + p), T0, status, body, None))

    for p in range(1, 8):
        add(1, p, 200, page(2, 100 * p))                       # all good: keeps 1..6
    add(2, 1, 200, page(2, 1)); add(2, 2, 200, '{"results":[]}'); add(2, 3, 200, page(2, 3))
    add(3, 1, 200, page(1, 1)); add(3, 2, 200, page(1, 2)); add(3, 3, 500, None); add(3, 4, 200, page(1, 4))
    add(4, 1, 200, "{}"); add(4, 2, 200, page(1, 2))
    add(5, 1, 200, page(1, 1)); add(5, 3, 200, page(1, 3))
    add(6, 1, 200, page(1, 1)); add(6, 2, 200, '{"results":[{"id":1'); add(6, 3, 200, page(1, 3))
    # a re-request of genre 7 page 1 that failed later replaces the earlier good response
    add(7, 1, 200, page(1, 1)); add(7, 1, 429, None, minutes=30)
    # a repeated log line (same fetch id) counts once
    rows.append(rows[-3])
    schema = ("fetch_id long, crawl_id long, genre_id long, page int, requested_at timestamp_ntz, "
              "received_at timestamp_ntz, http_status int, body string, error string")
    return spark.createDataFrame(rows, schema)


def test_kept_prefix_and_stop_reasons(spark):
    status = {r.genre_id: (r.pages_kept, r.stop_reason, r.status, r.movies)
              for r in listing.listing_page_status(build(spark)).collect()}
    assert status[1] == (6, "max_pages", "ok", 12)
    assert status[2] == (1, "empty", "ok", 2)
    assert status[3] == (2, "error", "ok", 2)
    assert status[4] == (0, "empty", "skipped", 0)
    assert status[5] == (1, "missing", "ok", 1)
    assert status[6] == (1, "error", "ok", 1)
    assert status[7] == (0, "error", "skipped", 0)


def test_kept_movie_rows_read_with_fixed_schema(spark):
    pages = listing.latest_pages(build(spark))
    rows = listing.kept_movie_rows(pages).collect()
    by_genre = {}
    for r in rows:
        by_genre.setdefault(r.genre_id, []).append(r)
    assert len(by_genre[1]) == 12 and {r.page for r in by_genre[1]} == set(range(1, 7))
    assert all(r.vote_count == 12 for r in rows)
    assert 4 not in by_genre and 7 not in by_genre


def test_quarantine_reasons(spark):
    got = {(r.genre_id, r.page): r.reason for r in listing.listing_page_quarantine(build(spark)).collect()}
    assert got[(2, 2)] == "empty_results"
    assert got[(3, 3)] == "http_error"
    assert got[(4, 1)] == "no_results"
    assert got[(6, 2)] == "malformed_json"
    assert (1, 1) not in got


def test_crawl_start_counts_every_request(spark):
    from reelhouse.plans.listing import crawl_completeness
    got = crawl_completeness(build(spark)).collect()
    # the earliest request of the crawl is genre 1 page 1 at T0 + 1 minute, whatever was re-requested
    assert len(got) == 1 and got[0].started_at == T0 + dt.timedelta(minutes=1)
    assert (got[0].genres, got[0].genres_full, got[0].genres_empty) == (7, 1, 2)
