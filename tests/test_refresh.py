"""Runs that carry data through several stages and tables. All rows are made up for the tests."""

import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import archive, backtest, enriched, refresh, requests, training, warehouse
from reelhouse.sinks.files import overwrite_table

START = dt.datetime(2024, 1, 1)
GENRES = {1: "Crime", 2: "Drama", 3: "Sci-Fi & Space", 4: "Comedy", 5: "War"}


def listing_of(spark, movies):
    """One crawl's pages from {genre_id: [movie, ...]}, and the catalog of GENRES."""
    pages = [(g, 1, g, 1, START, START, 200, None, json.dumps({"results": own})) for g, own in movies.items()]
    catalog = json.dumps({"genres": [{"id": i, "name": n} for i, n in GENRES.items()]})
    return (spark.createDataFrame(pages, "fetch_id long, crawl_id long, genre_id long, page int, requested_at timestamp_ntz, "
                                         "received_at timestamp_ntz, http_status int, error string, body string"),
            spark.createDataFrame([(1, START, "en-US", 200, catalog)], "response_id long, fetched_at timestamp_ntz, language string, http_status int, body string"))


def movie(i, rating, **more):
    return {"id": i, "title": f"m{i}", "release_date": f"20{i % 20:02d}-0{i % 9 + 1}-11", "popularity": rating * 3 + i % 5, "vote_count": i * 7 % 100, "vote_average": rating} | more


def rated(n, seed):
    rng = random.Random(seed)
    return [movie(i, rng.choice([3.0, 5.5, 7.0, 8.5])) for i in range(n)]


def test_one_failed_genre_leaves_the_others_whole(spark):
    listing, genres = listing_of(spark, {1: rated(80, 1), 2: rated(60, 2), 3: rated(5, 3), 4: [movie(1, 7.0)]})
    root = tempfile.mkdtemp(prefix="rh-refresh-")

    def write(df, name, tables_dir):
        if name == "logistic_regression_predictions_drama":
            raise OSError("disk full")
        return overwrite_table(df, name, tables_dir)

    report = {r.genre_slug: r for r in refresh.catalog_refresh(listing, genres, f"{root}/files", f"{root}/tables", f"{root}/models", write).collect()}
    assert {s: (r.table_rows, r.training_rows, r.prediction_rows, r.status) for s, r in report.items()} == {
        "crime": (80, 80, 80, "ok"), "drama": (60, None, None, "failed"), "sci-fi_&_space": (5, None, None, "ok"), "comedy": (1, 1, None, "ok"), "war": (0, None, None, "skipped")}
    assert "disk full" in report["drama"].error and report["crime"].error is None
    assert report["crime"].positives == sum(m["vote_average"] >= 6.5 for m in rated(80, 1))
    assert spark.table("logistic_regression_predictions_crime").count() == 80 and spark.table("movies_drama").count() == 60
    assert training.load_results(spark, f"{root}/models/crime")["crime"].model is not None


def landing(spark, batch, movies):
    rows = [("movies_crime.parquet", batch, START + dt.timedelta(days=batch), pos, m["id"], m["title"], m["release_date"], m["popularity"], m["vote_count"], m["vote_average"])
            for pos, m in enumerate(movies)]
    return spark.createDataFrame(rows, "source_file string, batch_id long, landed_at timestamp_ntz, row_pos int, id long, title string, release_date string, "
                                       "popularity double, vote_count long, vote_average double")


def test_backtest_scores_later_rows_with_what_was_saved(spark, monkeypatch):
    old, new = rated(90, 4), rated(120, 5)
    landed = landing(spark, 1, rated(10, 6)).unionByName(landing(spark, 2, old)).unionByName(landing(spark, 3, new)).unionByName(landing(spark, 3, new))
    rows = backtest.last_landings(landed)
    assert {r.age: r["count"] for r in rows.groupBy("age").count().collect()} == {0: 120, 1: 90}
    root = tempfile.mkdtemp(prefix="rh-backtest-")
    training.saved_results(rows.where("age = 1"), root)
    monkeypatch.setattr(training, "tune_rows", lambda *_: pytest.fail("fitted again"))
    monkeypatch.setattr(training, "feature_stats", lambda *_: pytest.fail("scaled anew"))
    results = training.saved_results(rows.where("age = 1"), root)
    report = {r.seen: r for r in backtest.judge(rows.where("age = 0"), rows.where("age = 1"), results).collect()}
    assert {seen: r.n_rows for seen, r in report.items()} == {True: 90, False: 30}
    # The same by hand: weights and scaling of the first listing, applied to the second.
    model, scaling = results["crime"].model, results["crime"].scaling
    year = lambda m: int(m["release_date"][:4])
    values = lambda m: [m["popularity"], m["vote_count"], year(m), int(m["release_date"][5:7])]
    margin = lambda m: model.intercept + sum(w * (x - scaling[f"mean_{f}"]) / scaling[f"sd_{f}"] for w, x, f in zip(model.coefficients, values(m), training.FEATURES, strict=True))
    for seen, r in report.items():
        own = [(margin(m), m["vote_average"] >= 6.5) for m in new if (m["id"] < 90) == seen]
        good, bad = [s for s, high in own if high], [s for s, high in own if not high]
        wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
        assert r.positives == len(good) and abs(r.auc - wins / len(good) / len(bad)) < 1e-9
        assert abs(r.accuracy - sum((s > 0) == high for s, high in own) / len(own)) < 1e-12


def test_backtest_without_a_model(spark):
    one_class = [movie(i, 8.0) for i in range(9)]
    rows = backtest.last_landings(landing(spark, 1, one_class).unionByName(landing(spark, 2, one_class[:4] + [movie(50, 2.0)])))
    results = training.saved_results(rows.where("age = 1"), tempfile.mkdtemp(prefix="rh-backtest-"))
    got = sorted(map(tuple, backtest.judge(rows.where("age = 0"), rows.where("age = 1"), results).collect()))
    assert got == [("crime", False, 1, 0, None, None), ("crime", True, 4, 4, None, None)]


def test_a_later_crawl_brings_a_new_field(spark):
    root, table = tempfile.mkdtemp(prefix="rh-archive-"), "archive_test"
    first, genres = listing_of(spark, {1: [movie(1, 7.0, budget=5, Title="capital")], 2: [movie(2, 7.0)]})
    second, _ = listing_of(spark, {1: [movie(3, 7.0, budget="unknown", page={"n": [1, 2]}, extra=None), movie(4, 7.0)]})
    second = second.withColumn("crawl_id", F.lit(2).cast("long"))
    archive.archive_listings(first, genres, table, root)
    got = archive.archive_listings(second, genres, table, root)
    rows = {r.id: r for r in got.select("id", "more_fields", F.to_json(F.struct("budget")).alias("budget"), *[F.col(c).cast("string").alias("nested") for c in got.columns if c.startswith("page_")]).collect()}
    assert {i: r.more_fields for i, r in rows.items()} == {1: ["Title", "budget"], 2: [], 3: ["budget", "page"], 4: []}
    assert [rows[i].budget for i in (1, 2, 3)] == ['{"budget":5}', "{}", '{"budget":"unknown"}'] and json.loads(rows[3].nested) == {"n": [1, 2]}
    both = archive.archive_listings(first.unionByName(second), genres, f"{table}_whole", f"{root}-whole")
    same = ["crawl_id", "genre_id", "page", "pos", "id", "title", "more_fields"]
    assert sorted(map(tuple, both.select(same).collect())) == sorted(map(tuple, got.select(same).collect()))
    archive.archive_listings(second, genres, table, root)
    assert spark.table(table).count() == 4


def test_new_answers_leave_fewer_requests(spark):
    landed = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    log = "movie_id long, http_status int, payload string"
    reviews = spark.createDataFrame([(1, "en-US", 1), (2, "en-us", 1)], "movie_id long, language string, page int")
    credits = spark.createDataFrame([(1, 200, '{"cast":[]}'), (2, 404, '{"cast":[]}')], log)
    details = [(1, 200, '{"id":1}'), (1, 500, None)]
    plan = lambda rows: requests.open_requests(requests.movie_request_plan(landed, spark.createDataFrame(rows, log), credits, reviews))
    open_ = lambda rows: sorted(r.endpoint for r in plan(rows).collect())
    assert open_(details) == ["movie/2", "movie/2/credits", "movie/2/reviews"]
    assert open_([*details, (2, 200, '{"id":2}')]) == ["movie/2/credits", "movie/2/reviews"]


def test_a_failed_table_keeps_its_rows_and_the_others_are_built(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS build_test")
    root = tempfile.mkdtemp(prefix="rh-warehouse-")
    frame = lambda rows, schema: lambda: spark.createDataFrame(rows, schema)
    tables = {
        "movies": frame([(1,), (2,)], "id long"), "genres": frame([(7,)], "genre_id long"), "movie_genres": frame([(1, 7), (1, 8), (2, 8)], "movie_id long, genre_id long"),
        "details": frame([(1,)], "movie_id long"), "cast_members": frame([(1, 5), (3, 5), (3, 6)], "movie_id long, person_id long"),
        "crew_members": frame([], "movie_id long, person_id long"), "reviews": frame([("a", 2), ("b", 9)], "review_id string, movie_id long")}
    build = lambda made: {r.table_name: (r.n_rows, r.orphans, r.status) for r in warehouse.build(made, "build_test", root).collect()}
    want = {"movies": (2, None, "ok"), "genres": (1, None, "ok"), "movie_genres": (3, 2, "ok"), "details": (1, 0, "ok"), "cast_members": (3, 2, "ok"), "crew_members": (0, 0, "ok"), "reviews": (2, 1, "ok")}
    assert build(tables) == want
    broken = lambda: spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("id")).alias("movie_id"))
    assert build(tables | {"reviews": broken}) == want | {"reviews": (None, None, "failed")}
    assert sorted(r.review_id for r in spark.table("build_test.reviews").collect()) == ["a", "b"]


def test_further_features_that_tell_the_label_help(spark):
    """Ratings follow the budget alone, which half of the movies lack."""
    rng = random.Random(11)
    rows = [("crime", i, rng.random(), i % 50, 2000 + i % 20, i % 12 + 1, label, float(100 * label + i % 7) if i % 2 else None, i % 2 == 1)
            for i, label in ((i, rng.randrange(2)) for i in range(300))]
    frame = spark.createDataFrame(rows, "genre string, id long, popularity double, vote_count long, release_year int, release_month int, label int, budget double, detailed boolean")
    for f in ("runtime", "revenue", "cast_size", "n_reviews", "avg_review_rating"):
        frame = frame.withColumn(f, F.lit(None).cast("double"))
    path = tempfile.mkdtemp(prefix="rh-enriched-") + "/run"
    report = {r.genre: r for r in enriched.compare_classifiers(frame, path, ["crime", "drama"]).collect()}
    crime, drama = report["crime"], report["drama"]
    assert (crime.n_rows, crime.n_detailed) == (300, 150) and crime.gain > 0.15 and abs(crime.enriched_auc - crime.base_auc - crime.gain) < 1e-12
    assert (drama.n_rows, drama.base_auc, drama.enriched_auc, drama.gain) == (0, None, None, None)
    assert len(training.load_results(spark, f"{path}/models")["crime"].scaling) == 20
