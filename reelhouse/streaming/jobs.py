"""Structured Streaming jobs over arriving raw files.

Each job reads a folder of Parquet files as they land (``readStream``), keeps its progress and
state in a checkpoint folder, and can be stopped and restarted at any point without losing or
double counting rows:

* ``start_movie_upsert`` and ``start_review_upsert`` keep one current row per key with a
  streaming aggregation (``min_by``/``max_by`` in the state store), so an older observation that
  lands late never replaces a newer one; each micro-batch's changed keys are merged into an
  epoch-keyed upsert table that is folded into a snapshot every ``compact_every`` epochs.
* ``start_listing_ingest`` lands raw listing responses and, per micro-batch, re-derives the kept
  movie rows of every (crawl, genre) the batch touched, so a page arriving after later pages of
  its crawl still counts.
* ``start_failure_monitor`` counts requests and failures per genre and hour of request, using an
  event-time watermark to close each hour two hours after it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelhouse.operators.latest import sort_key, utc
from reelhouse.plans import listing, movies, reviews
from reelhouse.streaming import upsert_log


def _reader(spark: SparkSession, source_dir: str, schema: StructType, max_files: int | None):
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source_dir)


COMPACT_EVERY = 10


def _upsert_sink(spark: SparkSession, root: str, keys: list[str], compact_every: int):
    """foreachBatch writer: the batch's changed keys to the log, a snapshot every few epochs."""
    def sink(batch: DataFrame, epoch: int) -> None:
        upsert_log.write_epoch(batch, root, epoch)
        if compact_every and epoch > 0 and epoch % compact_every == 0:
            upsert_log.compact(spark, root, keys, epoch)
    return sink


def _start(df: DataFrame, checkpoint: str, mode: str, sink, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.foreachBatch(sink) if callable(sink) else w.format("parquet").option("path", sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# Current movie table --------------------------------------------------------------------------

def movie_current_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: current observation and observation count per movie id."""
    key, _ = sort_key(stream, movies.CURRENT_ORDER)
    value = F.struct(*[F.col(c) for c in movies.MOVIE_COLUMNS], F.col("crawled_at").alias("last_seen"))
    agg = stream.groupBy("id").agg(F.min_by(value, key).alias("cur"), F.count(F.lit(1)).alias("n_observations"))
    return agg.select("id", *[F.col(f"cur.{c}").alias(c) for c in movies.MOVIE_COLUMNS],
                      F.col("cur.last_seen").alias("last_seen"), "n_observations")


def start_movie_upsert(spark: SparkSession, source_dir: str, schema: StructType, table_root: str,
                       checkpoint: str, available_now: bool = True, max_files: int | None = None,
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    updates = movie_current_updates(_reader(spark, source_dir, schema, max_files))
    return _start(updates, checkpoint, "update", _upsert_sink(spark, table_root, ["id"], compact_every),
                  available_now)


def movie_table(spark: SparkSession, table_root: str) -> DataFrame:
    cur = upsert_log.read_current(spark, table_root, ["id"])
    return cur.select("id", *movies.MOVIE_COLUMNS, utc(F.col("last_seen")).alias("last_seen"),
                      "n_observations")


# Current review table -------------------------------------------------------------------------

def review_current_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: newest version per review and the set of update times seen."""
    cols = [c for c in reviews.REVIEW_COLUMNS if c != "review_id"]
    key, _ = sort_key(stream, reviews.VERSION_ORDER)
    agg = stream.groupBy("review_id").agg(F.max_by(F.struct(*cols), key).alias("cur"),
                                          F.collect_set("updated_at").alias("_seen"))
    return agg.select("review_id", *[F.col(f"cur.{c}").alias(c) for c in cols],
                      F.size("_seen").cast("int").alias("versions"))


def start_review_upsert(spark: SparkSession, source_dir: str, schema: StructType, table_root: str,
                        checkpoint: str, available_now: bool = True, max_files: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    updates = review_current_updates(_reader(spark, source_dir, schema, max_files))
    return _start(updates, checkpoint, "update", _upsert_sink(spark, table_root, ["review_id"], compact_every),
                  available_now)


def review_table(spark: SparkSession, table_root: str) -> DataFrame:
    cur = upsert_log.read_current(spark, table_root, ["review_id"])
    ts = [utc(F.col(c)).alias(c) for c in ("created_at", "updated_at", "fetched_at")]
    return cur.select("review_id", "movie_id", "language", "page", "position", "author", "rating", "content",
                      *ts, "versions")


# Listing ingest --------------------------------------------------------------------------------

_KEY = ["crawl_id", "genre_id"]


def start_listing_ingest(spark: SparkSession, source_dir: str, schema: StructType, genre_lists: DataFrame,
                         raw_root: str, rows_root: str, checkpoint: str, available_now: bool = True,
                         max_files: int | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Land listing responses and keep the ingested movie rows of each (crawl, genre) current.

    Per micro-batch: the batch's responses are written to the raw log (epoch folder), then every
    (crawl, genre) the batch touched is re-derived from all its logged pages and written to the
    row table's epoch, with one marker row per key so that a key whose rows vanished is also
    replaced on read.
    """
    catalog_rows = genre_lists.select(*genre_lists.columns)

    def sink(batch: DataFrame, epoch: int) -> None:
        # The raw log is partitioned by crawl, so the join with the touched keys prunes the
        # scan to the crawls this batch touched.
        upsert_log.write_epoch(batch, raw_root, epoch, ["crawl_id"])
        touched = batch.select(*_KEY).distinct()
        logged = spark.read.parquet(f"{raw_root}/log").drop(upsert_log.EPOCH)
        pages = logged.join(touched, _KEY, "left_semi")
        rows = listing.genre_listing_ingest(pages, catalog_rows)
        markers = touched.select(*_KEY, F.lit(True).alias("_marker"))
        out = (rows.withColumn("_marker", F.lit(False))
               .unionByName(markers, allowMissingColumns=True))
        upsert_log.write_epoch(out, rows_root, epoch)
        if compact_every and epoch > 0 and epoch % compact_every == 0:
            upsert_log.compact(spark, rows_root, _KEY, epoch)

    return _start(_reader(spark, source_dir, schema, max_files), checkpoint, "append", sink, available_now)


def listing_rows(spark: SparkSession, rows_root: str) -> DataFrame:
    cur = upsert_log.read_current(spark, rows_root, _KEY)
    return cur.where(~F.col("_marker")).select(*listing.INGEST_COLUMNS)


# Failure monitor -------------------------------------------------------------------------------

def _hourly(rows: DataFrame, grace_hours: int) -> DataFrame:
    """Rows with an hourly window of request time, kept when received by window end + grace."""
    ts = rows.withColumn("requested_ts", utc(F.col("requested_at"))).withColumn(
        "received_ts", utc(F.col("received_at")))
    end = F.date_trunc("hour", F.col("requested_ts")) + F.expr("INTERVAL 1 HOUR")
    return ts.where(F.col("received_ts") <= end + F.expr(f"INTERVAL {grace_hours} HOURS"))


def _rates(grouped) -> DataFrame:
    return grouped.agg(F.count(F.lit(1)).alias("requests"),
                       F.count(F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), 1))
                       .alias("failures"))


def failure_rates(listing_pages: DataFrame, grace_hours: int = 2) -> DataFrame:
    """Batch form of the monitor over a whole log: the same filter, deduplication and counts."""
    rows = _hourly(listing.distinct_fetches(listing_pages), grace_hours)
    out = _rates(rows.groupBy(F.date_trunc("hour", "requested_ts").alias("window_start"), "genre_id"))
    return out.withColumn("failure_rate", F.col("failures") / F.col("requests"))


def start_failure_monitor(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, checkpoint: str,
                          grace_hours: int = 2, available_now: bool = True,
                          max_files: int | None = None) -> StreamingQuery:
    """Hourly request and failure counts per genre, each hour emitted once it closes.

    The watermark trails the newest request time by the grace period (plus one second, so a
    row received exactly at the limit is never dropped by the watermark), and each row must
    also have been received by its hour's end plus the grace period. Repeated log lines are
    grouped by fetch_id within their hour, so a slow response counts until its hour closes.
    """
    stream = _hourly(_reader(spark, source_dir, schema, max_files), grace_hours)
    fetches = (stream.withWatermark("requested_ts", f"{grace_hours * 3600 + 1} seconds")
                     .groupBy(F.window("requested_ts", "1 hour"), "genre_id", "fetch_id").agg(F.first("http_status").alias("http_status")))
    counts = _rates(fetches.groupBy(F.window(F.window_time("window"), "1 hour"), "genre_id"))
    out = counts.select(F.col("window.start").alias("window_start"), "genre_id", "requests", "failures",
                        (F.col("failures") / F.col("requests")).alias("failure_rate"))
    return _start(out, checkpoint, "append", out_dir, available_now)


def monitor_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("window_start", "genre_id", "requests", "failures", "failure_rate")


def monitor_final(spark: SparkSession, out_dir: str, logged: DataFrame, grace_hours: int = 2) -> DataFrame:
    """Closed hours as the monitor emitted them, plus hours still open when the input ended.

    The open hours are counted in batch from the logged responses with the same rules.
    """
    emitted = monitor_output(spark, out_dir)
    rest = failure_rates(logged, grace_hours).join(emitted.select("window_start", "genre_id"),
                                                   ["window_start", "genre_id"], "left_anti")
    return emitted.unionByName(rest.select(*emitted.columns))
