"""Dashboard metrics over current movies: ratings by genre, top movies, production trends.

A movie counts once per genre however often it landed: metrics start from the current row of
each movie (see ``movies.current_movies``) and a genre's movies are those whose current
``genre_ids`` hold the genre id. The catalog side is one response's handful of genres, so it is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import release_parts
from reelhouse.functions.ratings import number_or_null
from reelhouse.operators.latest import sort_key
from reelhouse.operators.topk import desc_nulls_nan_last, top_k
from reelhouse.plans.catalog import SELECTED_GENRES, current_catalog
from reelhouse.plans.movies import CURRENT_ORDER, current_movies
from reelhouse.plans.reviews import review_versions

GENRE_TOP_K = 120
YEAR_TOP_K = 10


def genre_memberships(movies: DataFrame) -> DataFrame:
    """(id, genre_id) for each distinct, non-null genre id of each movie, with its other columns."""
    others = [c for c in movies.columns if c != "genre_ids"]
    return (movies.select(*others, F.explode(F.array_distinct("genre_ids")).alias("genre_id"))
            .where(F.col("genre_id").isNotNull()))


def movies_in_catalog(landed: DataFrame, genre_lists: DataFrame, columns: list[str],
                      selected_only: bool = False) -> DataFrame:
    """Current movies joined to the current catalog genres they belong to."""
    cat = current_catalog(genre_lists)
    if selected_only:
        cat = cat.where(F.col("genre_pos") < SELECTED_GENRES)
    cur = current_movies(landed, columns + ["genre_ids"])
    return genre_memberships(cur).join(F.broadcast(cat), "genre_id")


def avg_rating_by_genre(landed: DataFrame, genre_lists: DataFrame) -> DataFrame:
    rows = movies_in_catalog(landed, genre_lists, ["vote_average"])
    rating = number_or_null("vote_average")
    return (rows.groupBy("genre_id", "genre_name")
            .agg(F.count(F.lit(1)).alias("n_movies"), F.count(rating).alias("n_rated"),
                 F.avg(rating).alias("avg_rating")))


def genre_top_movies(landed: DataFrame, genre_lists: DataFrame, k: int = GENRE_TOP_K) -> DataFrame:
    rows = movies_in_catalog(landed, genre_lists, ["title", "popularity", "vote_average"], selected_only=True)
    ranked = top_k(rows, ["genre_id"], [desc_nulls_nan_last("popularity"), F.col("id").asc()], k)
    return ranked.select("genre_id", "genre_name", F.col("rank").cast("int").alias("rank"), "id", "title",
                         "popularity", "vote_average")


def genre_top120_avg_rating(landed: DataFrame, genre_lists: DataFrame, k: int = GENRE_TOP_K) -> DataFrame:
    top = genre_top_movies(landed, genre_lists, k)
    rating = number_or_null("vote_average")
    return top.groupBy("genre_name").agg(F.count(F.lit(1)).alias("n_movies"), F.avg(rating).alias("avg_rating"))


def dated_current_movies(landed: DataFrame, columns: list[str]) -> DataFrame:
    """Current movies with a strictly parsed release date, year and month; undated ones dropped."""
    cur = current_movies(landed, columns + ["release_date"])
    return (cur.select("id", *columns, *release_parts("release_date"))
            .where(F.col("release_date").isNotNull()))


def top_movies_by_year(landed: DataFrame, k: int = YEAR_TOP_K) -> DataFrame:
    rows = dated_current_movies(landed, ["title", "popularity"])
    ranked = top_k(rows, ["release_year"], [desc_nulls_nan_last("popularity"), F.col("id").asc()], k)
    return ranked.select("release_year", F.col("rank").cast("int").alias("rank"), "id", "title", "popularity")


def production_trend_year(landed: DataFrame) -> DataFrame:
    rows = dated_current_movies(landed, [])
    return rows.groupBy("release_year").agg(F.count_distinct("id").alias("n_movies"))


def production_trend_month(landed: DataFrame) -> DataFrame:
    rows = dated_current_movies(landed, [])
    return (rows.groupBy(F.trunc("release_date", "month").alias("month_start"))
            .agg(F.count_distinct("id").alias("n_movies")))


def language_share_by_genre(landed: DataFrame, genre_lists: DataFrame) -> DataFrame:
    rows = movies_in_catalog(landed, genre_lists, ["original_language"])
    counts = rows.groupBy("genre_id", "original_language").agg(F.count(F.lit(1)).alias("n_movies"))
    # One row per (genre, language) after the aggregation, so the per-genre total is a small window.
    total = F.sum("n_movies").over(Window.partitionBy("genre_id"))
    return counts.select("genre_id", "original_language", "n_movies", (F.col("n_movies") / total).alias("share"))


def genre_cooccurrence(landed: DataFrame) -> DataFrame:
    """Pairs of genres listed on the same current movie, with counts and Jaccard similarity.

    Pairs come from within each movie's own genre list, a few ids long, so the expansion is
    per row and bounded; the pair counts are then an ordinary aggregation.
    """
    cur = current_movies(landed, ["genre_ids"])
    genres = cur.select("id", F.array_sort(F.array_compact(F.array_distinct("genre_ids"))).alias("g"))
    per_genre = (genres.select(F.explode("g").alias("genre_id"))
                 .groupBy("genre_id").agg(F.count(F.lit(1)).alias("n")))
    pairs = (genres.select("id", F.posexplode("g").alias("i", "genre_a"), "g")
             .select("genre_a", F.explode(F.slice("g", F.col("i") + 2, F.size("g"))).alias("genre_b")))
    both = pairs.groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("both"))
    na = per_genre.select(F.col("genre_id").alias("genre_a"), F.col("n").alias("n_a"))
    nb = per_genre.select(F.col("genre_id").alias("genre_b"), F.col("n").alias("n_b"))
    return (both.join(na, "genre_a").join(nb, "genre_b")
            .select("genre_a", "genre_b", "both",
                    (F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both"))).alias("jaccard")))


def review_sentiment_by_genre(reviews: DataFrame, landed: DataFrame, genre_lists: DataFrame) -> DataFrame:
    """Per catalog genre: current reviews of its current movies, rated ones, and the mean rating.

    Reviews are summed up by movie first, so a movie with very many of them sends one row on. Ratings are added as
    decimals, which gives the same mean in any order.
    """
    rating = number_or_null("rating").cast("decimal(20,6)")
    per_movie = (review_versions(reviews, ["movie_id", "rating"]).groupBy(F.col("movie_id").alias("id"))
                 .agg(F.count("*").alias("n"), F.count(rating).alias("rated"), F.sum(rating).alias("total")))
    return (movies_in_catalog(landed, genre_lists, []).join(per_movie, "id").groupBy("genre_id", "genre_name")
            .agg(F.sum("n").alias("n_reviews"), F.sum("rated").alias("n_rated"),
                 (F.sum("total").cast("double") / F.when(F.sum("rated") > 0, F.sum("rated"))).alias("avg_rating")))


def genre_rating_trend(landed: DataFrame, genre_lists: DataFrame) -> DataFrame:
    """Average rating of each catalog genre's movies at the end of every month, by what had landed until then.

    A movie's newest row so far changes only in months in which it landed. Each such state joins its genres in its
    first month and leaves them when the next one begins, and running sums over these few changes give every month, so
    movies aren't repeated for each month. Ratings are summed as decimals, so leaving takes away exactly what joining added.
    """
    month = F.trunc(F.col("landed_at").cast("date"), "month")
    key, _ = sort_key(landed, CURRENT_ORDER)
    best = landed.withColumn("month", month).groupBy("id", "month").agg(F.min(F.struct(key.alias("key"), "genre_ids", "vote_average")).alias("row"))
    in_time = Window.partitionBy("id").orderBy("month")
    states = best.select("id", "month", F.min("row").over(in_time).alias("row"), F.lead("month").over(in_time).alias("until"))
    rating = number_or_null("row.vote_average").cast("decimal(20,6)")
    change = lambda at, sign: F.struct(F.col(at).alias("month"), F.lit(sign).alias("movies"), (F.lit(sign) * rating.isNotNull().cast("int")).alias("rated"),
                                       (F.lit(sign) * F.coalesce(rating, F.lit(0))).cast("decimal(20,6)").alias("total"))
    changes = (states.select(F.array_distinct("row.genre_ids").alias("genres"), F.array(change("month", 1), change("until", -1)).alias("both"))
               .select(F.explode("genres").alias("genre_id"), "both").select("genre_id", F.inline("both")).where("month is not null")
               .groupBy("genre_id", "month").agg(*[F.sum(c).alias(c) for c in ("movies", "rated", "total")]))
    span = landed.agg(F.min(month).alias("first"), F.max(month).alias("last"))
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    # A few genres and months: the grid is small whatever the number of movies.
    grid = current_catalog(genre_lists).select("genre_id", "genre_name").join(F.broadcast(months))
    so_far = Window.partitionBy("genre_id").orderBy("month")
    sums = grid.join(changes, ["genre_id", "month"], "left").select(
        "month", "genre_id", "genre_name", *[F.sum(c).over(so_far).alias(c) for c in ("movies", "rated", "total")])
    return sums.where("movies > 0").select(
        F.col("month").alias("month_start"), "genre_id", "genre_name", F.col("movies").cast("long").alias("n_movies"),
        F.col("rated").cast("long").alias("n_rated"), (F.col("total").cast("double") / F.when(F.col("rated") > 0, F.col("rated"))).alias("avg_rating"))
