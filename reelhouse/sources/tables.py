"""Readers for the raw tables of the catalog service.

Each raw table is one Parquet dataset named ``<table>.parquet`` under a base folder. Readers
select only the columns a job needs, so the scan's ReadSchema stays narrow and filters on the
result reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw tables and their columns, in storage order.
RAW_TABLES = {
    "genre_lists": ["response_id", "fetched_at", "language", "http_status", "body"],
    "load_manifest": ["entry_pos", "file_name", "table_name"],
    "listing_pages": ["fetch_id", "crawl_id", "genre_id", "page", "requested_at", "received_at",
                      "http_status", "body", "error"],
    "landed_movies": ["source_file", "batch_id", "crawled_at", "landed_at", "row_pos", "id", "title",
                      "original_language", "overview", "release_date", "popularity", "vote_count",
                      "vote_average", "adult", "genre_ids"],
    "movie_reviews": ["review_id", "movie_id", "language", "page", "position", "author", "rating",
                      "content", "created_at", "updated_at", "fetched_at"],
    "movie_details": ["movie_id", "fetched_at", "http_status", "payload"],
    "movie_credits": ["movie_id", "fetched_at", "http_status", "payload"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one raw table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy access to the raw tables under one folder: ``Tables(spark, d).landed_movies``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def read(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name, list(columns) or None)


def read_named_table(spark: SparkSession, name: str, fmt: str | None = None,
                     options: dict | None = None) -> DataFrame:
    """A warehouse table by qualified name: the session catalog, or any reader format with options."""
    if fmt is None:
        return spark.table(name)
    return spark.read.format(fmt).options(**(options or {})).option("table", name).load()
