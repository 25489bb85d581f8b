"""Per-movie enrichment: credits summary and the wide warehouse row of each current movie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import strict_date
from reelhouse.plans.credits import good_credits
from reelhouse.plans.details import good_details
from reelhouse.plans.movies import current_movies
from reelhouse.plans.reviews import review_versions


def array_size(name: str):
    """Length of an array column, 0 when the array is missing."""
    return F.when(F.col(name).isNull(), F.lit(0)).otherwise(F.size(name)).cast("int")


def credits_summary(credits: DataFrame) -> DataFrame:
    """Per movie with good credits: cast and crew sizes, lead actor and directors.

    The lead is the cast entry with the smallest ``order`` (ties: earlier in the array; entries
    without an order come last). Directors are crew entries whose job is exactly 'Director'.
    """
    g = good_credits(credits)
    indexed = F.transform("cast", lambda c, i: F.struct(c["order"].isNull().alias("no_order"),
                                                        c["order"].alias("order"), i.alias("i"),
                                                        c["id"].alias("id")))
    return g.select(
        F.col("movie_id").alias("id"),
        array_size("cast").alias("cast_size"),
        array_size("crew").alias("crew_size"),
        F.array_min(indexed)["id"].alias("lead_person_id"),
        F.coalesce(F.transform(F.filter("crew", lambda c: c["job"] == "Director"), lambda c: c["name"]),
                   F.array().cast("array<string>")).alias("directors"),
    )


def movie_credits_latest(landed: DataFrame, credits: DataFrame) -> DataFrame:
    ids = landed.select("id").distinct()
    return ids.join(credits_summary(credits), "id", "left").select(
        "id", "cast_size", "crew_size", "lead_person_id", "directors")


def movie_enriched(landed: DataFrame, details: DataFrame, credits: DataFrame, reviews: DataFrame) -> DataFrame:
    """One wide row per current movie: listing values, details, cast size and review summary.

    Every side is reduced to one row per movie before the joins, so the joins are one-to-one on
    the movie id; the review side is an aggregation that combines the hot movie map-side.
    """
    cur = current_movies(landed, ["title", "release_date", "popularity", "vote_average"])
    det = good_details(details).select(F.col("movie_id").alias("id"), "runtime", "budget", "revenue")
    cast = good_credits(credits).select(F.col("movie_id").alias("id"), array_size("cast").alias("cast_size"))
    rev = (review_versions(reviews, ["movie_id", "rating"]).groupBy(F.col("movie_id").alias("id"))
           .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_review_rating")))
    return (cur.join(det, "id", "left").join(cast, "id", "left").join(rev, "id", "left")
            .select("id", "title", strict_date("release_date").alias("release_date"), "popularity", "vote_average",
                    "runtime", "budget", "revenue", "cast_size",
                    F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"), "avg_review_rating"))
