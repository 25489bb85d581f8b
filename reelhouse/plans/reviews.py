"""Reviews: current version per review, edits, per-movie and per-author statistics, text stats.

``movie_reviews`` keeps every fetch of every review: edited reviews come back with a later
``updated_at``, and rows fetched twice appear twice whole. The current version of a review is its
row with the latest ``updated_at`` (ties: later ``fetched_at``). One movie holds a large share of
all reviews, so per-movie work either aggregates with map-side combining or, for the ordered
first reviews, limits each task to the first rows per movie before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.latest import pick_one, sort_key, utc
from reelhouse.operators.topk import top_k

REVIEW_COLUMNS = ["review_id", "movie_id", "language", "page", "position", "author", "rating", "content",
                  "created_at", "updated_at", "fetched_at"]
VERSION_ORDER = [("updated_at", "desc"), ("fetched_at", "desc")]
ENGLISH = "en-US"
REVIEW_TEXT_LIMIT = 50
TOP_WORDS = 100
HEAVY_HITTERS = 20
WORD_PATTERN = r"\p{L}+"


def review_versions(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current version of each review_id with ``columns`` (default: all)."""
    columns = columns if columns is not None else [c for c in REVIEW_COLUMNS if c != "review_id"]
    needed = sorted({"review_id", "updated_at", "fetched_at", *columns})
    return pick_one(reviews.select(*needed), ["review_id"], VERSION_ORDER,
                    [c for c in columns if c != "review_id"])


def _ts(name: str):
    return utc(F.col(name)).alias(name)


def review_states(reviews: DataFrame) -> DataFrame:
    """One row per review as the review table keeps it: the current version and all update times seen."""
    return pick_one(reviews.select(*REVIEW_COLUMNS), ["review_id"], VERSION_ORDER,
                    extra_aggs=[F.collect_set("updated_at").alias("update_times")])


def merge_review_states(states: DataFrame) -> DataFrame:
    """One state per review out of several: the newest version, and the update times of all."""
    times = F.array_distinct(F.flatten(F.collect_list("update_times")))
    return pick_one(states, ["review_id"], VERSION_ORDER, REVIEW_COLUMNS[1:], [times.alias("update_times")])


def reviews_of_states(states: DataFrame) -> DataFrame:
    return states.select("review_id", "movie_id", "language", "page", "position", "author", "rating", "content",
                         _ts("created_at"), _ts("updated_at"), _ts("fetched_at"), F.size("update_times").alias("versions"))


def reviews_current(reviews: DataFrame) -> DataFrame:
    """Current version of every review with the number of distinct ``updated_at`` values seen."""
    return reviews_of_states(review_states(reviews))


def review_edit_log(reviews: DataFrame) -> DataFrame:
    distinct_versions = pick_one(reviews.select("review_id", "movie_id", "updated_at", "fetched_at", "rating",
                                                "content"),
                                 ["review_id", "updated_at"], [("fetched_at", "desc")])
    value = F.struct("rating", "content")
    first_key, _ = sort_key(distinct_versions, [("updated_at", "asc")])
    last_key, _ = sort_key(distinct_versions, [("updated_at", "desc")])
    per_review = (distinct_versions.groupBy("review_id")
                  .agg(F.max_by("movie_id", last_key).alias("movie_id"),
                       F.count(F.lit(1)).cast("int").alias("versions"),
                       F.min("updated_at").alias("first_updated"), F.max("updated_at").alias("last_updated"),
                       F.min_by(value, first_key).alias("first"), F.max_by(value, last_key).alias("last")))
    return (per_review.where(F.col("versions") >= 2)
            .select("review_id", "movie_id", "versions", _ts("first_updated"), _ts("last_updated"),
                    (~F.col("first.rating").eqNullSafe(F.col("last.rating"))).alias("rating_changed"),
                    (~F.col("first.content").eqNullSafe(F.col("last.content"))).alias("content_changed")))


def review_stats_by_movie(reviews: DataFrame) -> DataFrame:
    v = review_versions(reviews, ["movie_id", "rating", "created_at"])
    return (v.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.count("rating").alias("n_rated"),
                 F.avg("rating").alias("avg_rating"),
                 utc(F.min("created_at")).alias("first_created"),
                 utc(F.max("created_at")).alias("last_created")))


def review_language_mix(reviews: DataFrame) -> DataFrame:
    v = review_versions(reviews, ["language"])
    counts = v.groupBy("language").agg(F.count(F.lit(1)).alias("n_reviews"))
    # One row per language tag after the aggregation, so the grand total is a tiny window.
    return counts.withColumn("share", F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy()))


def review_monthly_volume(reviews: DataFrame) -> DataFrame:
    v = review_versions(reviews, ["movie_id", "language", "created_at"])
    return (v.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month_start"), "language")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("movie_id").alias("distinct_movies")))


def review_author_activity(reviews: DataFrame) -> DataFrame:
    v = review_versions(reviews, ["author", "movie_id", "rating"]).where(F.col("author").isNotNull())
    return (v.groupBy("author")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("movie_id").alias("distinct_movies"),
                 F.avg("rating").alias("avg_rating")))


def review_word_frequency(reviews: DataFrame, k: int = TOP_WORDS, language: str = ENGLISH) -> DataFrame:
    """Most frequent words of current reviews in one language, with document counts.

    Words are counted per review first, so a very common word reaches the final aggregation as
    one partial count per task rather than one row per occurrence.
    """
    v = review_versions(reviews, ["language", "content"]).where(F.col("language") == language)
    words = v.select("review_id", F.explode(F.regexp_extract_all("content", F.lit(WORD_PATTERN), 0)).alias("w"))
    per_doc = words.groupBy(F.lower("w").alias("word"), "review_id").agg(F.count(F.lit(1)).alias("c"))
    totals = per_doc.groupBy("word").agg(F.sum("c").alias("count"), F.count(F.lit(1)).alias("docs"))
    top = totals.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
                      .cast("int").alias("rank"), "word", "count", "docs")


def review_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate review-length percentiles per language (rank error about 1/accuracy of n)."""
    v = review_versions(reviews, ["language", "content"]).where(F.col("content").isNotNull())
    q = F.percentile_approx(F.char_length("content"), [0.5, 0.9, 0.99], accuracy)
    return (v.groupBy("language").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("language", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def review_heavy_hitters(reviews: DataFrame, k: int = HEAVY_HITTERS) -> DataFrame:
    """The movies with the most current reviews.

    Per-movie counts are exact (one aggregation with map-side combining, which absorbs the
    hot movie), which meets any error bound an estimate would have to.
    """
    v = review_versions(reviews, ["movie_id"])
    counts = v.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("movie_id").asc()).limit(k)


def movie_review_texts(landed: DataFrame, reviews: DataFrame, limit: int = REVIEW_TEXT_LIMIT,
                       language: str = ENGLISH, page: int = 1) -> DataFrame:
    """Every landed movie with the texts of its first ``limit`` reviews in one language and page.

    ``row_number() <= limit`` per movie is planned as a partial limit before the shuffle, so the
    hot movie ships at most ``limit`` reviews per task; only those are collected and ordered.
    """
    v = (review_versions(reviews, ["movie_id", "language", "page", "position", "content"])
         .where((F.col("language") == language) & (F.col("page") == page)))
    first = top_k(v, ["movie_id"], [F.col("position").asc_nulls_last(), F.col("review_id").asc()], limit, "rn")
    texts = (first.groupBy("movie_id")
             .agg(F.array_sort(F.collect_list(F.struct("rn", "content"))).alias("r"))
             .select(F.col("movie_id").alias("id"), F.transform("r", lambda x: x["content"]).alias("reviews")))
    ids = landed.select("id").distinct()
    return (ids.join(texts, "id", "left")
            .select("id", F.coalesce("reviews", F.array().cast("array<string>")).alias("reviews"))
            .withColumn("n_reviews", F.size("reviews").cast("int")))
