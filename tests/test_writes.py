import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import listing, load, movies, reviews
from reelhouse.sinks.files import merge_by_key, overwrite_table, verified_partition_write, write_partitions


def test_partition_rewrite_replaces_only_written_genres(spark):
    path = tempfile.mkdtemp(prefix="rh-parts-") + "/out"
    write_partitions(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "genre string, v int"), path, ["genre"])
    write_partitions(spark.createDataFrame([("a", 9)], "genre string, v int"), path, ["genre"])
    write_partitions(spark.createDataFrame([], "genre string, v int"), path, ["genre"])
    got = sorted((r.genre, r.v) for r in spark.read.parquet(path).collect())
    assert got == [("a", 9), ("b", 3)]


class FlakyWriter:
    def __init__(self, failures):
        self.failures = failures
        self.calls = 0

    def __call__(self, df, path, cols):
        self.calls += 1
        if self.calls <= self.failures:
            raise OSError("storage unavailable")
        write_partitions(df, path, cols)


@pytest.mark.parametrize("failures,status,attempts", [(2, "ok", 3), (3, "failed", 3), (0, "ok", 1)])
def test_verified_write_retries(spark, failures, status, attempts):
    path = tempfile.mkdtemp(prefix="rh-verified-") + "/out"
    df = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "genre string, v int")
    report = verified_partition_write(df, path, "genre", attempts=3, pause_seconds=0.0,
                                      writer=FlakyWriter(failures)).collect()
    assert {r.genre: (r.status, r.attempts, r.expected_rows) for r in report} == {
        "a": (status, attempts, 1), "b": (status, attempts, 2)}


def test_failed_write_over_an_old_partition_is_failed(spark):
    path = tempfile.mkdtemp(prefix="rh-verified-") + "/out"
    df = spark.createDataFrame([("a", 1)], "genre string, v int")
    write_partitions(df, path, ["genre"])
    report = verified_partition_write(df, path, "genre", pause_seconds=0.0, writer=FlakyWriter(9)).first()
    assert (report.status, report.attempts, report.written_rows) == ("failed", 3, None)
    assert report.errors == ["storage unavailable"] * 3


def test_partition_that_looks_like_a_number(spark):
    path = tempfile.mkdtemp(prefix="rh-verified-") + "/out"
    report = verified_partition_write(spark.createDataFrame([("1984", 1)], "genre string, v int"), path, "genre").first()
    assert (report.genre, report.status, report.attempts) == ("1984", "ok", 1)


def test_ingest_run_reports_every_genre(spark):
    """Made-up responses: drama has two movies, comedy an empty page, and writes fail once."""
    t = dt.datetime(2024, 1, 1)
    genres = spark.createDataFrame([(1, t, "en-US", 200, '{"genres":[{"id":1,"name":"Drama"},{"id":2,"name":"Comedy"}]}')],
                                   "response_id long, fetched_at timestamp_ntz, language string, http_status int, body string")
    pages = spark.createDataFrame([(1, 1, 1, 1, t, t, 200, None, '{"results":[{"id":5,"title":"A"},{"id":6,"title":"B"}]}'),
                                   (2, 1, 2, 1, t, t, 200, None, '{"results":[]}')],
                                  "fetch_id long, crawl_id long, genre_id long, page int, requested_at timestamp_ntz, "
                                  "received_at timestamp_ntz, http_status int, error string, body string")
    run = lambda failures: {r.genre_slug: (r.expected_rows, r.written_rows, r.attempts, r.status) for r in listing.ingest_run(
        pages, genres, tempfile.mkdtemp(prefix="rh-run-") + "/g", pause_seconds=0.0, writer=FlakyWriter(failures)).collect()}
    assert run(1) == {"drama": (2, 2, 2, "ok"), "comedy": (0, 0, 0, "skipped")}
    assert run(3) == {"drama": (2, None, 3, "failed"), "comedy": (0, 0, 0, "skipped")}


def test_merge_by_key_replaces_matched_and_adds_new(spark):
    path = tempfile.mkdtemp(prefix="rh-merge-") + "/t"
    merge_by_key(spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string"), path, ["id"])
    got = merge_by_key(spark.createDataFrame([(2, "y2"), (3, "z")], "id long, v string"), path, ["id"])
    assert sorted((r.id, r.v) for r in got.collect()) == [(1, "x"), (2, "y2"), (3, "z")]


def landed(spark, rows):
    """Landed movie rows made up for the tests: (file, batch, row_pos, id) plus fixed values."""
    t = dt.datetime(2024, 1, 1)
    full = [(f, b, t, t + dt.timedelta(days=b), pos, i, f"m{i}", "en", None, "2020-01-01", 1.0, 10, 7.0, False, [1])
            for f, b, pos, i in rows]
    schema = ("source_file string, batch_id long, crawled_at timestamp_ntz, landed_at timestamp_ntz, row_pos int, "
              "id long, title string, original_language string, overview string, release_date string, "
              "popularity double, vote_count long, vote_average double, adult boolean, genre_ids array<long>")
    return spark.createDataFrame(full, schema)


def test_merge_keeps_the_bucket_count_of_the_table(spark):
    path = tempfile.mkdtemp(prefix="rh-merge-") + "/t"
    rows = spark.createDataFrame([(i, "a") for i in range(20)], "id long, v string")
    merge_by_key(rows, path, ["id"], buckets=4)
    assert merge_by_key(rows, path, ["id"], buckets=7).count() == 20


def test_older_landing_never_replaces_a_newer_movie(spark):
    path = tempfile.mkdtemp(prefix="rh-merge-") + "/t"
    old = landed(spark, [("f", 1, 0, 10), ("f", 1, 0, 10), ("f", 1, 1, 11)]).withColumn("title", F.lit("old"))
    new = landed(spark, [("f", 2, 0, 10)]).withColumn("title", F.lit("new"))
    for update in (new, old, old):  # the second landing is merged twice and still counts once
        table = merge_by_key(movies.movie_states(update), path, ["id"], resolve=movies.merge_movie_states)
    got = {r.id: (r.title, r.n_observations) for r in movies.movies_of_states(table).collect()}
    assert got == {10: ("new", 3), 11: ("old", 1)}


def test_files_of_one_batch_merged_one_by_one_all_count(spark):
    path = tempfile.mkdtemp(prefix="rh-merge-") + "/t"
    for name in ("a", "b", "b"):
        table = merge_by_key(movies.movie_states(landed(spark, [(name, 1, 0, 10)])), path, ["id"], resolve=movies.merge_movie_states)
    assert [r.n_observations for r in movies.movies_of_states(table).collect()] == [2]


def test_older_fetch_never_replaces_a_newer_review(spark):
    """Reviews made up for the test: one review, edited once."""
    path = tempfile.mkdtemp(prefix="rh-merge-") + "/t"
    schema = ("review_id string, movie_id long, language string, page int, position int, author string, rating double, "
              "content string, created_at timestamp_ntz, updated_at timestamp_ntz, fetched_at timestamp_ntz")
    version = lambda day, text: spark.createDataFrame(
        [("r", 1, "en-US", 1, 1, "a", 5.0, text, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, day), dt.datetime(2024, 1, day))], schema)
    for update in (version(9, "new"), version(2, "old"), version(2, "old")):
        table = merge_by_key(reviews.review_states(update), path, ["review_id"], resolve=reviews.merge_review_states)
    assert [(r.content, r.versions) for r in reviews.reviews_of_states(table).collect()] == [("new", 2)]


def test_manifest_load_reports_failures_and_keeps_going(spark):
    files = landed(spark, [("movies_a.parquet", 1, 0, 10),
                           ("movies_a.parquet", 2, 0, 11), ("movies_a.parquet", 2, 1, 12),
                           ("movies_a.parquet", 2, 1, 12), ("movies_b.parquet", 1, 0, 20)])
    manifest = spark.createDataFrame([(1, "movies_a.parquet", "t_a"), (2, "movies_missing.parquet", "t_m"),
                                      (3, "movies_b.parquet", "t_b"), (4, "movies_b.parquet", "t_a")],
                                     "entry_pos int, file_name string, table_name string")
    root = tempfile.mkdtemp(prefix="rh-load-")
    report = {r.entry_pos: (r.rows, r.status) for r in
              load.manifest_load(manifest, files, f"{root}/tables").collect()}
    assert report == {1: (2, "ok"), 2: (None, "failed"), 3: (1, "ok"), 4: (1, "ok")}
    assert [r.id for r in spark.table("t_a").collect()] == [20]
    loaded = load.loaded_genre_tables(manifest, files)
    assert sorted((r.table_name, r.id) for r in loaded.collect()) == [("t_a", 20), ("t_b", 20)]
    assert loaded.where(F.col("table_name") == "t_m").count() == 0


def test_failed_overwrite_leaves_the_table_as_it_was(spark):
    root = tempfile.mkdtemp(prefix="rh-table-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    assert overwrite_table(first, "kept_table", root) == 2
    broken = first.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("unreadable"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="unreadable"):
        overwrite_table(broken, "kept_table", root)
    assert sorted(map(tuple, spark.table("kept_table").collect())) == [(1, "a"), (2, "b")]
    with pytest.raises(LookupError):
        overwrite_table(first.where("id > 5"), "kept_table", root, allow_empty=False)
    assert spark.table("kept_table").count() == 2
    overwrite_table(first.where("id = 1"), "kept_table", root)
    assert [tuple(r) for r in spark.table("kept_table").collect()] == [(1, "a")]
    overwrite_table(spark.createDataFrame([(7.5,)], "other double"), "kept_table", root)
    assert [tuple(r) for r in spark.table("kept_table").collect()] == [(7.5,)]


def test_manifest_tables_with_any_name(spark):
    files = landed(spark, [("movies_a.parquet", 1, 0, 10), ("movies_b.parquet", 1, 0, 20), ("movies_b.parquet", 1, 1, 21)])
    manifest = spark.createDataFrame([(1, "movies_a.parquet", "movies_sci-fi"), (2, "movies_b.parquet", "movies_sci fi")],
                                     "entry_pos int, file_name string, table_name string")
    report = load.manifest_load(manifest, files, tempfile.mkdtemp(prefix="rh-load-")).collect()
    assert [(r.table_name, r.rows, r.status, spark.table(r.catalog_table).count()) for r in report] == [("movies_sci-fi", 1, "ok", 1), ("movies_sci fi", 2, "ok", 2)]


def test_merge_rewrites_only_touched_buckets(spark):
    import os

    from reelhouse.session import local_path
    path = tempfile.mkdtemp(prefix="rh-merge-buckets-") + "/t"
    merge_by_key(spark.createDataFrame([(i, "a") for i in range(200)], "id long, v string"), path, ["id"], buckets=16)
    root = local_path(path)
    before = {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("key_bucket=")}
    got = merge_by_key(spark.createDataFrame([(5, "b"), (500, "c")], "id long, v string"), path, ["id"], buckets=16)
    rows = {r.id: r.v for r in got.collect()}
    assert len(rows) == 201 and rows[5] == "b" and rows[500] == "c" and rows[6] == "a"
    after = {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("key_bucket=")}
    changed = [d for d in before if before[d] != after.get(d)]
    assert 1 <= len(changed) <= 2  # only the buckets of ids 5 and 500 were rewritten
