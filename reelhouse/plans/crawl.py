"""One crawl end to end: fetch the catalog and listing pages, log them, ingest, write, report.

The crawl fetches the genre catalog, asks for pages 1..6 of each of the first ten genres from executors
(``sources.rest``), and logs every response under the crawl's id before
anything parses them, so a recomputed partition never sends a request twice into the results.
The logged responses then go through the same ingest as logged history (``plans.listing``):
kept page prefix, movie rows, a partition-replacing write per genre verified by read-back, and
one report row per selected genre: ok, skipped (no kept page, older files untouched) or failed.

Genres are crawled side by side, the pages of one genre in order. Its first failed or empty page is its last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import catalog, listing
from reelhouse.sinks.files import read_back, verified_partition_write, write_partitions
from reelhouse.sources.rest import Transport, fetch_pages, fetch_responses

CATALOG_PATH = "genre/movie/list"
LISTING_PATH = "discover/movie"
LISTING_LOG_COLUMNS = ["fetch_id", "crawl_id", "genre_id", "page", "requested_at", "received_at", "http_status",
                       "body", "error"]


def fetch_catalog(spark: SparkSession, transport: Transport, response_id: int, language: str = "en-US") -> DataFrame:
    """One catalog response as a ``genre_lists`` row."""
    request = spark.createDataFrame([(response_id, CATALOG_PATH, language)],
                                    "response_id long, path string, language string")
    got = fetch_responses(request, transport, "path", ["language"], partitions=1, pause_seconds=0.0)
    return got.select("response_id", F.col("received_at").alias("fetched_at"), "language", "http_status", "body")


def crawl_genres(genre_lists: DataFrame, transport: Transport, log_dir: str, crawl_id: int, max_pages: int = catalog.MAX_PAGES,
                 partitions: int = 5, pause_seconds: float = 0.25) -> DataFrame:
    """Crawl the listings of the selected genres and log every answer with its outcome; returns the log of this crawl.

    A fetch id is a hash of crawl, genre and page, so that a repeated crawl replaces its own log.
    """
    spark = genre_lists.sparkSession
    listings = catalog.selected_genres(genre_lists).select("genre_id", F.lit(LISTING_PATH).alias("path"), F.col("genre_id").alias("with_genres"),
                                                           F.lit(catalog.SORT_BY).alias("sort_by"))
    answers = fetch_pages(listings, transport, "path", ["with_genres", "sort_by"], max_pages, partitions, pause_seconds)
    logged = answers.select(F.xxhash64(F.lit(crawl_id), "genre_id", "page").alias("fetch_id"), F.lit(crawl_id).cast("long").alias("crawl_id"),
                            *LISTING_LOG_COLUMNS[2:], "outcome", "movies")
    write_partitions(logged, log_dir, ["crawl_id"])
    return read_back(spark, log_dir, logged).where(F.col("crawl_id") == crawl_id)


def run_crawl(spark: SparkSession, genre_lists: DataFrame, transport: Transport, crawl_id: int, log_dir: str,
              files_dir: str, partitions: int = 5, pause_seconds: float = 0.25, attempts: int = 3,
              retry_pause_seconds: float = 3.0) -> DataFrame:
    """Fetch, log, ingest and write one crawl; returns the per-genre report."""
    logged = crawl_genres(genre_lists, transport, log_dir, crawl_id, partitions=partitions, pause_seconds=pause_seconds)
    rows = listing.genre_listing_ingest(logged, genre_lists)
    written = verified_partition_write(rows, files_dir, "genre_slug", attempts, retry_pause_seconds)
    genres = catalog.selected_genres(genre_lists).select("genre_id", "genre_slug", "genre_pos")
    return (genres.join(written, "genre_slug", "left")
            .select("genre_id", "genre_slug", "genre_pos",
                    F.coalesce("expected_rows", F.lit(0)).alias("rows"),
                    F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.coalesce("status", F.lit("skipped")).alias("status")))
