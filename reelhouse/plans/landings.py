"""Landing-over-landing analytics of genre files: daily popularity, rank changes, risers, sketches.

A landing is one (source_file, batch_id): one arrival of a genre file. Landings of a file are
ordered by crawl time (ties: batch id). Whole-file copies count once. Comparisons between a
landing and the previous landing of the same file are equi-joins on (file, previous batch, id),
with the previous batch found by a window over the landings themselves (one row per landing,
not per movie row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.ratings import number_or_null
from reelhouse.operators.latest import utc
from reelhouse.operators.topk import top_k
from reelhouse.plans.movies import distinct_copies

RISING_TOP_K = 10


def genre_daily_popularity(landed: DataFrame) -> DataFrame:
    rows = distinct_copies(landed.select("source_file", "batch_id", "row_pos", "crawled_at", "id", "popularity"))
    pop = number_or_null("popularity")
    return (rows.groupBy("source_file", F.to_date("crawled_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("distinct_movies"),
                 F.avg(pop).alias("avg_popularity"), F.max(pop).alias("max_popularity")))


def landings(landed: DataFrame) -> DataFrame:
    """One row per landing with its crawl time and the previous landing's batch id."""
    per = landed.groupBy("source_file", "batch_id").agg(F.min("crawled_at").alias("crawled_at"))
    w = Window.partitionBy("source_file").orderBy("crawled_at", "batch_id")
    return per.withColumn("prev_batch", F.lag("batch_id").over(w))


def landing_positions(landed: DataFrame) -> DataFrame:
    """Per (landing, movie): rank (1 + smallest row_pos) and the popularity at that position."""
    return (landed.groupBy("source_file", "batch_id", "id")
            .agg(F.min("row_pos").alias("pos"), F.min_by("popularity", "row_pos").alias("popularity"))
            .withColumn("rank", (F.col("pos") + 1).cast("int")))


def _with_previous(landed: DataFrame) -> DataFrame:
    pos = landing_positions(landed.select("source_file", "batch_id", "row_pos", "id", "popularity"))
    # One row per landing: broadcast, so a large landing's rows are not gathered into one task.
    prev_batches = landings(landed.select("source_file", "batch_id", "crawled_at"))
    cur = pos.join(prev_batches, ["source_file", "batch_id"])
    prev = pos.select("source_file", F.col("batch_id").alias("prev_batch"), "id",
                      F.col("rank").alias("prev_rank"), F.col("popularity").alias("prev_popularity"))
    return cur.join(prev, ["source_file", "prev_batch", "id"], "left")


def popularity_rank_changes(landed: DataFrame) -> DataFrame:
    rows = _with_previous(landed)
    return rows.select("source_file", "batch_id", "id", "rank", "prev_rank",
                       (F.col("prev_rank") - F.col("rank")).cast("int").alias("change"))


def rising_movies(landed: DataFrame, k: int = RISING_TOP_K) -> DataFrame:
    rows = _with_previous(landed).where(F.col("prev_rank").isNotNull())
    gain = number_or_null("popularity") - number_or_null("prev_popularity")
    scored = rows.withColumn("gain", gain).where(F.col("gain").isNotNull())
    ranked = top_k(scored.drop("rank"), ["source_file", "batch_id"], [F.col("gain").desc(), F.col("id").asc()], k)
    return ranked.select("source_file", "batch_id", F.col("rank").cast("int").alias("rank"), "id", "gain")


def distinct_movies_per_file_approx(landed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row counts and HyperLogLog++ distinct-id estimates per file (relative error ~rsd)."""
    return (landed.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", rsd).alias("est_distinct")))


def popularity_quantiles_approx(landed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate popularity percentiles per file (rank error about 1/accuracy of n)."""
    rows = landed.select("source_file", "popularity").where(
        F.col("popularity").isNotNull() & ~F.isnan("popularity"))
    q = F.percentile_approx("popularity", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("source_file", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def listing_runs(landed: DataFrame) -> DataFrame:
    """Unbroken series of a file's landings that list a movie, numbered per file and movie.

    Landings are numbered in time order. Within a run that number grows as fast as the count of the movie's landings,
    so their difference names the run. A window holds one row for each landing of one file that lists the movie.
    """
    per_landing = landed.groupBy("source_file", "batch_id").agg(F.max("crawled_at").alias("at"))
    by_file = Window.partitionBy("source_file")
    numbered = per_landing.select("source_file", "batch_id", "at", F.row_number().over(by_file.orderBy("at", "batch_id")).alias("n"),
                                  F.count("*").over(by_file).alias("newest"))
    listed = landed.groupBy("source_file", "batch_id", "id").agg(F.min("row_pos").alias("pos")).join(numbered, ["source_file", "batch_id"])
    in_order = Window.partitionBy("source_file", "id").orderBy("n")
    runs = (listed.withColumn("series", F.col("n") - F.row_number().over(in_order))
            .groupBy("source_file", "id", "series")
            .agg(F.min_by("at", "n").alias("first_listed"), F.max_by("at", "n").alias("last_listed"), F.count("*").alias("landings"),
                 F.min("pos").alias("best"), (F.max("n") == F.first("newest")).alias("ongoing")))
    number = F.row_number().over(Window.partitionBy("source_file", "id").orderBy("series"))
    return runs.select("source_file", "id", number.cast("int").alias("run"), utc(F.col("first_listed")).alias("first_listed"),
                       utc(F.col("last_listed")).alias("last_listed"), "landings", (F.col("best") + 1).cast("int").alias("best_rank"), "ongoing")
