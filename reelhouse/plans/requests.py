"""Requests for details, credits and reviews of every movie, and which of them still lack an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import json as J
from reelhouse.plans.credits import has_people
from reelhouse.plans.details import has_id
from reelhouse.plans.reviews import ENGLISH

LOOKUPS = {"details": "", "credits": "/credits", "reviews": "/reviews"}
REVIEW_PAGE = 1


def movie_request_plan(landed: DataFrame, details: DataFrame, credits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Three requests per landed movie, with ``answered`` where the logs already hold a good answer.

    Every log is reduced to the ids it answers before anything is shuffled. No request carries an access key.
    """
    payload = J.parse("payload")
    good = F.col("http_status") == 200
    answers = {
        "details": details.where(good & has_id(payload)).select(F.col("movie_id").alias("id")),
        "credits": credits.where(good & has_people(payload)).select(F.col("movie_id").alias("id")),
        "reviews": reviews.where((F.col("language") == ENGLISH) & (F.col("page") == REVIEW_PAGE)).select(F.col("movie_id").alias("id")),
    }
    marked = landed.select("id", F.lit("landed").alias("what"))
    for lookup, ids in answers.items():
        marked = marked.unionByName(ids.withColumn("what", F.lit(lookup)))
    per_movie = marked.groupBy("id").agg(*[F.bool_or(F.col("what") == w).alias(w) for w in ("landed", *LOOKUPS)]).where("landed")
    review = lambda lookup, value, kind: F.lit(value if lookup == "reviews" else None).cast(kind)
    requests = F.array(*[F.struct(
        F.lit(lookup).alias("lookup"), F.concat(F.lit("movie/"), F.col("id").cast("string"), F.lit(suffix)).alias("endpoint"),
        review(lookup, ENGLISH, "string").alias("language"), review(lookup, REVIEW_PAGE, "int").alias("page"),
        F.col(lookup).alias("answered")) for lookup, suffix in LOOKUPS.items()])
    return per_movie.select("id", F.inline(requests))


def open_requests(plan: DataFrame) -> DataFrame:
    """The planned requests that still have to be sent."""
    return plan.where(~F.col("answered")).drop("answered")
