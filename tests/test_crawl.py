"""A whole crawl against an in-process stand-in for the catalog service.

The service below is made up for the test: it answers from a dict, has no network behind it,
and plants an empty page, a failed page, a genre with no pages and a genre name with spaces.
"""

import json
import tempfile

from reelhouse.plans.crawl import CATALOG_PATH, fetch_catalog, run_crawl
from reelhouse.sources.rest import HttpTransport, page_outcome


class FakeService:
    def __init__(self):
        self.genres = [{"id": 10, "name": "Science Fiction"}, {"id": 20, "name": "Drama"}, {"id": 30, "name": "War"}]

    def __call__(self, path, params):
        if path == CATALOG_PATH:
            return 200, json.dumps({"genres": self.genres}), None
        genre, page = int(params["with_genres"]), int(params["page"])
        if genre == 10:
            if page == 3:
                return 200, '{"results":[]}', None
            movies = [{"id": genre * 1000 + page * 10 + i, "title": f"t{i}", "popularity": 1.0,
                       "vote_count": 5.0, "vote_average": 6.5} for i in range(2)]
            return 200, json.dumps({"page": page, "results": movies}), None
        if genre == 20:
            if page == 2:
                return 500, None, "HTTP 500"
            return 200, json.dumps({"page": page, "results": [{"id": 20000 + page}]}), None
        return 429, None, "HTTP 429"


def test_crawl_end_to_end(spark):
    root = tempfile.mkdtemp(prefix="rh-crawl-")
    service = FakeService()
    genre_lists = fetch_catalog(spark, service, response_id=1)
    report = {r.genre_slug: (r.rows, r.status, r.attempts) for r in
              run_crawl(spark, genre_lists, service, 7, f"{root}/log", f"{root}/files", partitions=3,
                        pause_seconds=0.0, retry_pause_seconds=0.0).collect()}
    assert report == {"science_fiction": (4, "ok", 1), "drama": (1, "ok", 1), "war": (0, "skipped", 0)}
    files = spark.read.parquet(f"{root}/files")
    assert sorted(r.id for r in files.where("genre_slug = 'science_fiction'").collect()) == [10010, 10011, 10020, 10021]
    log = spark.read.parquet(f"{root}/log")
    # nothing is asked for after a failed or an empty page
    assert sorted((r.genre_id, r.page, r.outcome, r.movies) for r in log.collect()) == [
        (10, 1, "ok", 2), (10, 2, "ok", 2), (10, 3, "empty", 0), (20, 1, "ok", 1), (20, 2, "error", 0), (30, 1, "error", 0)]
    assert sorted(log.columns) == sorted(["fetch_id", "crawl_id", "genre_id", "page", "requested_at", "received_at",
                                          "http_status", "body", "error", "outcome", "movies"])
    # a rerun of the same crawl replaces its log partition and files instead of adding to them
    run_crawl(spark, genre_lists, service, 7, f"{root}/log", f"{root}/files", partitions=2, pause_seconds=0.0,
              retry_pause_seconds=0.0).collect()
    assert spark.read.parquet(f"{root}/log").count() == 6
    assert spark.read.parquet(f"{root}/files").count() == 5


def test_page_outcomes():
    good = '{"results":[{"id":1},{"id":2}]}'
    assert page_outcome(200, good) == ("ok", 2)
    assert page_outcome(500, good) == page_outcome(None, good) == page_outcome(200, None) == page_outcome(200, good[:-3]) == ("error", 0)
    for body in ("{}", '{"results":[]}', '{"results":{"id":1}}', "[1]", "7"):
        assert page_outcome(200, body) == ("empty", 0)


def test_access_key_is_scrubbed_from_errors():
    key = "made-up-test-key"  # not a real credential
    transport = HttpTransport("http://catalog.invalid", api_key=key)
    assert key not in transport.scrub(f"URLError: cannot reach /discover/movie?api_key={key}")
