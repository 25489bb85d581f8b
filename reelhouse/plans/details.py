"""Detail responses: latest good details per movie, quarantine and money/country trends.

A detail response is one JSON object per movie (``id``, ``imdb_id``, ``runtime``, ``budget``,
``revenue``, ``status``, ``tagline``, ``release_date``, ``genres``, ``production_countries`` ...).
Good details are the newest 200 response (ties: larger payload text) whose payload is an object
with an ``id`` field. Budgets and revenues of 0 mean unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import json as J
from reelhouse.functions.dates import strict_date
from reelhouse.operators.latest import utc
from reelhouse.plans.credits import good_payloads

DETAIL_FIELDS = [("imdb_id", "string"), ("runtime", "int"), ("budget", "bigint"), ("revenue", "bigint"),
                 ("status", "string"), ("tagline", "string"), ("release_date", "string")]


def has_id(v):
    return J.is_object(v) & J.has_field(v, "$.id")


def good_details(details: DataFrame) -> DataFrame:
    """Latest good details per movie_id with typed fields, ``countries`` and ``genre_names``."""
    best = good_payloads(details, has_id)
    v = J.parse("payload")
    return best.select(
        "movie_id", "fetched_at",
        *[J.get(v, f"$.{n}", t).alias(n) for n, t in DETAIL_FIELDS],
        J.get(v, "$.production_countries", "array<struct<iso_3166_1: string>>").alias("_countries"),
        J.get(v, "$.genres", "array<struct<name: string>>").alias("_genres"),
    ).select("*", F.transform("_countries", lambda c: c["iso_3166_1"]).alias("countries"),
             F.transform("_genres", lambda g: g["name"]).alias("genre_names")).drop("_countries", "_genres")


def movie_details_latest(landed: DataFrame, details: DataFrame) -> DataFrame:
    ids = landed.select("id").distinct()
    good = good_details(details).withColumnRenamed("movie_id", "id")
    return ids.join(good, "id", "left").select(
        "id", "imdb_id", "runtime", "budget", "revenue", "status", "tagline", "countries", "genre_names",
        utc(F.col("fetched_at")).alias("fetched_at"))


QUARANTINE_REASONS = ["http_error", "no_payload", "malformed_json", "error_object"]


def classify_details(details: DataFrame) -> DataFrame:
    """Every detail response with the first reason it is unusable (null when usable)."""
    v = J.parse("payload")
    reason = (F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), "http_error")
              .when(F.col("payload").isNull() | (F.col("payload") == ""), "no_payload")
              .when(v.isNull(), "malformed_json")
              .when(~has_id(v), "error_object"))
    return details.withColumn("reason", reason)


def details_quarantine(details: DataFrame) -> DataFrame:
    return (classify_details(details).where(F.col("reason").isNotNull())
            .select("movie_id", utc(F.col("fetched_at")).alias("fetched_at"), "http_status", "reason"))


def budget_revenue_by_year(details: DataFrame) -> DataFrame:
    g = good_details(details)
    rows = g.select(F.year(strict_date("release_date")).alias("release_year"), "budget", "revenue").where(
        F.col("release_year").isNotNull() & (F.col("budget") > 0) & (F.col("revenue") > 0))
    return (rows.groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("budget").alias("total_budget"),
                 F.sum("revenue").alias("total_revenue"))
            .withColumn("ratio", F.col("total_revenue") / F.col("total_budget")))


def country_production_trend(details: DataFrame) -> DataFrame:
    g = good_details(details)
    rows = (g.select("movie_id", F.year(strict_date("release_date")).alias("release_year"),
                     F.explode(F.array_distinct("countries")).alias("country"))
            .where(F.col("release_year").isNotNull() & F.col("country").isNotNull()))
    return rows.groupBy("country", "release_year").agg(F.count_distinct("movie_id").alias("n_movies"))
