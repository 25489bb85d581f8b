"""Streaming upserts restarted between arrivals end equal to the batch result."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from reelhouse.plans import movies, reviews
from reelhouse.streaming import jobs as stream_jobs
from tests.conftest import rows_of
from tests.test_writes import landed


def test_movie_upsert_with_restarts_and_late_old_crawl(spark):
    root = tempfile.mkdtemp(prefix="rh-stream-")
    t = dt.datetime(2024, 1, 1)
    first = landed(spark, [("movies_a.parquet", 1, 0, 10), ("movies_a.parquet", 1, 1, 11)])
    newer = landed(spark, [("movies_b.parquet", 2, 0, 10)]).withColumn("title", F.lit("newer"))
    newer = newer.withColumn("crawled_at", F.lit(t + dt.timedelta(days=5)).cast("timestamp_ntz"))
    older_late = landed(spark, [("movies_c.parquet", 3, 0, 10)]).withColumn("title", F.lit("older"))
    arrivals = [first, newer, older_late, first]  # the first file lands twice
    for part in arrivals:
        part.write.mode("append").parquet(f"{root}/landing")
        q = stream_jobs.start_movie_upsert(spark, f"{root}/landing", first.schema, f"{root}/table", f"{root}/ckpt")
        q.awaitTermination()
    got = stream_jobs.movie_table(spark, f"{root}/table")
    union = first.unionByName(newer).unionByName(older_late).unionByName(first)
    want = movies.movie_current(union)
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())
    titles = {r.id: r.title for r in got.collect()}
    assert titles[10] == "newer"


def test_review_upsert_matches_batch(spark, odd):
    from reelhouse.sources.tables import read_table
    root = tempfile.mkdtemp(prefix="rh-rstream-")
    table = read_table(spark, odd, "movie_reviews")
    halves = table.randomSplit([0.5, 0.5], seed=3)
    for part in [halves[1], halves[0], halves[1]]:
        part.write.mode("append").parquet(f"{root}/landing")
        q = stream_jobs.start_review_upsert(spark, f"{root}/landing", table.schema, f"{root}/table", f"{root}/ckpt")
        q.awaitTermination()
    got = stream_jobs.review_table(spark, f"{root}/table")
    want = reviews.reviews_current(table)
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())


def test_failure_monitor_drops_rows_logged_too_late(spark):
    """Requests made up for the test: hour 10:00 closes at 13:00 (its end plus two hours)."""
    root = tempfile.mkdtemp(prefix="rh-monitor-")
    h = dt.datetime(2024, 5, 1, 10, 0)
    schema = ("fetch_id long, crawl_id long, genre_id long, page int, requested_at timestamp_ntz, "
              "received_at timestamp_ntz, http_status int, body string, error string")
    arrivals = [
        [(1, 1, 7, 1, h + dt.timedelta(minutes=5), h + dt.timedelta(minutes=6), 200, "{}", None),
         (2, 1, 7, 2, h + dt.timedelta(minutes=9), h + dt.timedelta(minutes=10), 500, None, "HTTP 500")],
        [(2, 1, 7, 2, h + dt.timedelta(minutes=9), h + dt.timedelta(minutes=10), 500, None, "HTTP 500"),  # repeated
         (3, 1, 7, 3, h + dt.timedelta(minutes=20), h + dt.timedelta(hours=2, minutes=59), None, None, "timeout")],
        [(4, 1, 7, 4, h + dt.timedelta(minutes=30), h + dt.timedelta(hours=3, minutes=1), 200, "{}", None),  # late
         (5, 2, 7, 1, h + dt.timedelta(hours=5), h + dt.timedelta(hours=5, minutes=1), 200, "{}", None)],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/landing")
        q = stream_jobs.start_failure_monitor(spark, f"{root}/landing", spark.read.parquet(f"{root}/landing").schema,
                                              f"{root}/out", f"{root}/ckpt")
        q.awaitTermination()
    emitted = {(r.window_start, r.genre_id): (r.requests, r.failures) for r in
               stream_jobs.monitor_output(spark, f"{root}/out").collect()}
    assert emitted == {(h, 7): (3, 2)}  # the 10:00 hour closed once 15:00 arrived; 15:00 is still open
    final = {(r.window_start, r.genre_id): (r.requests, r.failures) for r in
             stream_jobs.monitor_final(spark, f"{root}/out", spark.read.parquet(f"{root}/landing")).collect()}
    assert final == {(h, 7): (3, 2), (h + dt.timedelta(hours=5), 7): (1, 0)}


def test_failure_monitor_counts_slow_responses_of_open_hours(spark):
    """Requests made up for the test: one from 10:10 is logged at 12:55, after a request from 12:50."""
    root = tempfile.mkdtemp(prefix="rh-monitor-")
    day = dt.datetime(2024, 5, 1)
    at = lambda hour, minute: day + dt.timedelta(hours=hour, minutes=minute)
    schema = ("fetch_id long, crawl_id long, genre_id long, page int, requested_at timestamp_ntz, "
              "received_at timestamp_ntz, http_status int, body string, error string")
    for row in [(1, 1, 7, 1, at(10, 5), at(10, 6), 200, "{}", None), (2, 2, 7, 1, at(12, 50), at(12, 51), 200, "{}", None),
                (3, 1, 7, 2, at(10, 10), at(12, 55), None, None, "timeout"), (4, 3, 7, 1, at(20, 0), at(20, 1), 200, "{}", None)]:
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{root}/landing")
        stream_jobs.start_failure_monitor(spark, f"{root}/landing", spark.read.parquet(f"{root}/landing").schema,
                                          f"{root}/out", f"{root}/ckpt").awaitTermination()
    emitted = {r.window_start: (r.requests, r.failures) for r in stream_jobs.monitor_output(spark, f"{root}/out").collect()}
    assert emitted == {at(10, 0): (2, 1), at(12, 0): (1, 0)}


def test_upsert_snapshots_do_not_change_the_table(spark, odd):
    from reelhouse.sources.tables import read_table
    table = read_table(spark, odd, "landed_movies")
    parts = table.randomSplit([0.25, 0.25, 0.25, 0.25], seed=5)
    results = []
    for every in (1, 0):
        root = tempfile.mkdtemp(prefix="rh-snap-")
        for part in parts:
            part.write.mode("append").parquet(f"{root}/landing")
            q = stream_jobs.start_movie_upsert(spark, f"{root}/landing", table.schema, f"{root}/table",
                                               f"{root}/ckpt", compact_every=every)
            q.awaitTermination()
        results.append(rows_of(stream_jobs.movie_table(spark, f"{root}/table").collect()))
    assert results[0] == results[1]
    assert results[0] == rows_of(movies.movie_current(table).select(
        "id", *movies.MOVIE_COLUMNS, "last_seen", "n_observations").collect())
