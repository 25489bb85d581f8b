"""Landed movie rows: current state per movie, history, genre links, file contents and checks.

``landed_movies`` holds every row of every per-genre listing file as it landed, across landing
batches. A movie appears in many files and batches with changing values, and about 2% of files
landed twice whole (copies share source_file, batch_id and row_pos).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.dates import release_parts, strict_date
from reelhouse.functions.ratings import is_number
from reelhouse.operators.latest import micros, pick_one, utc

MOVIE_COLUMNS = ["title", "original_language", "release_date", "popularity", "vote_count",
                 "vote_average", "adult", "genre_ids"]

# Preference among observations of one movie: newest crawl, then newest landing, newest batch,
# then the first file name and row position.
CURRENT_ORDER = [("crawled_at", "desc"), ("landed_at", "desc"), ("batch_id", "desc"),
                 ("source_file", "asc"), ("row_pos", "asc")]

COPY_KEY = ["source_file", "batch_id", "row_pos"]


def current_movies(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per movie id: its preferred landed observation.

    ``columns`` limits the carried values (column pruning reaches the scan).
    """
    columns = list(columns if columns is not None else MOVIE_COLUMNS)
    needed = sorted({"id", *columns, *(c for c, _ in CURRENT_ORDER)})
    return pick_one(landed.select(*needed), ["id"], CURRENT_ORDER, columns)


STATE_COLUMNS = [*MOVIE_COLUMNS, *(c for c, _ in CURRENT_ORDER)]


def movie_states(landed: DataFrame) -> DataFrame:
    """One row per movie as the movie table keeps it.

    Beside the current observation it holds what that was chosen by, and the movie's number of rows in each landed
    file, so files can be merged one by one, in any order and more than once.
    """
    landing = ["id", "batch_id", "source_file"]
    per_file = pick_one(landed.select("id", *STATE_COLUMNS), landing, CURRENT_ORDER,
                        [c for c in STATE_COLUMNS if c not in landing], [F.count(F.lit(1)).alias("n")])
    by_file = F.map_from_entries(F.collect_list(F.struct(F.concat_ws("/", "batch_id", "source_file"), "n")))
    return pick_one(per_file, ["id"], CURRENT_ORDER, STATE_COLUMNS, [by_file.alias("rows_by_file")])


def merge_movie_states(states: DataFrame) -> DataFrame:
    """One state per movie out of several: the newest observation, and the most rows seen of each file."""
    seen = F.collect_list("rows_by_file")
    most = F.reduce(seen, seen[0], lambda a, b: F.map_zip_with(a, b, lambda _, x, y: F.greatest(x, y)))
    return pick_one(states, ["id"], CURRENT_ORDER, STATE_COLUMNS, [most.alias("rows_by_file")])


def movies_of_states(states: DataFrame) -> DataFrame:
    n = F.reduce(F.map_values("rows_by_file"), F.lit(0).cast("long"), lambda a, b: a + b)
    return states.select("id", *MOVIE_COLUMNS, utc(F.col("crawled_at")).alias("last_seen"), n.alias("n_observations"))


def movie_current(landed: DataFrame) -> DataFrame:
    return movies_of_states(movie_states(landed))


def distinct_copies(landed: DataFrame) -> DataFrame:
    """Landed rows with whole-file re-landings collapsed: one row per (file, batch, row_pos)."""
    return landed.dropDuplicates(COPY_KEY)


def file_contents(landed: DataFrame) -> DataFrame:
    """Each file's content as it stands: rows of its newest landing batch, copies once.

    The newest batch per file is a small aggregation (one row per file) that Spark broadcasts into
    a semi-join while it is small; the rows are shuffled by the copy key to collapse copies.
    """
    batches = (landed.select("source_file", "batch_id", "landed_at")
               .groupBy("source_file")
               .agg(F.max_by("batch_id", F.struct("landed_at", "batch_id")).alias("batch_id")))
    return distinct_copies(landed.join(batches, ["source_file", "batch_id"], "left_semi"))


def movie_genre_bridge(landed: DataFrame) -> DataFrame:
    pairs = landed.select("id", "crawled_at", F.explode("genre_ids").alias("genre_id")).where(
        F.col("genre_id").isNotNull())
    return (pairs.groupBy("id", "genre_id").agg(F.min("crawled_at").alias("first_seen"))
            .select("id", "genre_id", utc(F.col("first_seen")).alias("first_seen")))


HISTORY_ORDER = ["crawled_at", "landed_at", "batch_id", "source_file", "row_pos"]


def movie_history(landed: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Versions of each movie's (title, vote_average), one row per change across landings.

    A movie's observations are ordered by crawl time (then landing, batch, file, position). To
    keep a much-listed movie from becoming one task, its observations are split into buckets of
    crawl time (a day by default): changes are found inside each (id, bucket) window, and the
    bucket boundaries are stitched with a small per-(id, bucket) summary (last value of the
    previous bucket, version offset, first change of a later bucket) joined back to the rows.
    """
    rows = (landed.select("id", "title", "vote_average", *HISTORY_ORDER)
            .withColumn("bucket", F.floor(micros(F.col("crawled_at")) / (bucket_seconds * 1_000_000))))
    order = [F.col(c).asc() for c in HISTORY_ORDER]
    w = Window.partitionBy("id", "bucket").orderBy(*order)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = (F.col("title").eqNullSafe(F.lag("title").over(w))
            & F.col("vote_average").eqNullSafe(F.lag("vote_average").over(w)))
    marked = rows.select(
        "*", F.row_number().over(w).alias("n"),
        F.when(F.row_number().over(w) > 1, ~same).otherwise(F.lit(False)).alias("inner_start"),
        F.last("title").over(w_all).alias("last_title"), F.last("vote_average").over(w_all).alias("last_vote"))
    # One row per (id, bucket): its first values, last values and the changes inside it.
    buckets = marked.groupBy("id", "bucket").agg(
        F.min_by(F.struct("title", "vote_average", "crawled_at"), "n").alias("first"),
        F.max_by(F.struct(F.col("last_title").alias("title"), F.col("last_vote").alias("vote_average")), "n")
        .alias("last"),
        F.count(F.when(F.col("inner_start"), 1)).alias("inner_starts"),
        F.min(F.when(F.col("inner_start"), F.col("crawled_at"))).alias("first_inner_start"))
    wb = Window.partitionBy("id").orderBy("bucket")
    prev_last = F.lag("last").over(wb)
    first_is_start = (prev_last.isNull()
                      | ~(F.col("first.title").eqNullSafe(prev_last["title"])
                          & F.col("first.vote_average").eqNullSafe(prev_last["vote_average"])))
    buckets = buckets.withColumn("first_is_start", first_is_start)
    starts_here = F.col("inner_starts") + F.col("first_is_start").cast("long")
    first_start_at = F.when(F.col("first_is_start"), F.col("first.crawled_at")).otherwise(F.col("first_inner_start"))
    summary = buckets.select(
        "id", "bucket", "first_is_start",
        F.coalesce(F.sum(starts_here).over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.min(first_start_at).over(wb.rowsBetween(1, Window.unboundedFollowing)).alias("next_bucket_start"))
    starts = (marked.join(summary, ["id", "bucket"])
              .where(F.col("inner_start") | ((F.col("n") == 1) & F.col("first_is_start"))))
    ws = Window.partitionBy("id", "bucket").orderBy(*order)
    valid_to = F.coalesce(F.lead("crawled_at").over(ws), F.col("next_bucket_start"))
    versions = starts.select("id", (F.col("offset") + F.row_number().over(ws)).cast("int").alias("version"),
                             "title", "vote_average", F.col("crawled_at").alias("valid_from"),
                             valid_to.alias("valid_to"))
    return versions.select("id", "version", "title", "vote_average",
                           utc(F.col("valid_from")).alias("valid_from"),
                           utc(F.col("valid_to")).alias("valid_to"),
                           F.col("valid_to").isNull().alias("is_current"))


def release_date_parse(landed: DataFrame) -> DataFrame:
    counts = (landed.select("release_date").where(F.col("release_date").isNotNull())
              .groupBy("release_date").agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.select(F.col("release_date").alias("release_date_raw"), *release_parts("release_date"),
                         "n_rows")


def landed_batch_counts(landed: DataFrame) -> DataFrame:
    return (landed.groupBy("source_file", "batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("row_pos").alias("distinct_rows"),
                 F.count_distinct("id").alias("distinct_ids"),
                 F.max("landed_at").alias("landed_at"))
            .select("source_file", "batch_id", "rows", "distinct_rows",
                    F.floor(F.col("rows") / F.col("distinct_rows")).cast("int").alias("copies"),
                    "distinct_ids", utc(F.col("landed_at")).alias("landed_at")))


QUARANTINE_REASONS = ["bad_date", "null_popularity", "null_vote_count", "null_vote_average", "null_title"]


def landed_row_checks(landed: DataFrame) -> DataFrame:
    """Distinct landed rows with the list of reasons that keep each one out of training."""
    rows = distinct_copies(landed)
    reasons = F.array_compact(F.array(
        F.when(strict_date("release_date").isNull(), F.lit("bad_date")),
        F.when(~is_number("popularity"), F.lit("null_popularity")),
        F.when(F.col("vote_count").isNull(), F.lit("null_vote_count")),
        F.when(~is_number("vote_average"), F.lit("null_vote_average")),
        F.when(F.col("title").isNull(), F.lit("null_title")),
    ))
    return rows.withColumn("reasons", reasons)


def landed_row_quarantine(landed: DataFrame) -> DataFrame:
    checked = landed_row_checks(landed.select("source_file", "batch_id", "row_pos", "id", "release_date",
                                              "popularity", "vote_count", "vote_average", "title"))
    return checked.where(F.size("reasons") > 0).select("source_file", "batch_id", "row_pos", "id", "reasons")
