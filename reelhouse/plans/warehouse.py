"""The warehouse's linked tables, built in one run, with a report on their rows and broken references."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.latest import utc
from reelhouse.plans import catalog, credits, details, movies, reviews
from reelhouse.plans.dashboard import genre_memberships
from reelhouse.sinks.files import overwrite_table
from reelhouse.sources.tables import Tables

# Which column of a table refers to which table, and to what there.
REFERENCES = {
    "movies": None, "genres": None, "movie_genres": ("genre_id", "genres", "genre_id"), "details": ("movie_id", "movies", "id"),
    "cast_members": ("movie_id", "movies", "id"), "crew_members": ("movie_id", "movies", "id"), "reviews": ("movie_id", "movies", "id"),
}
REPORT = "table_name string, n_rows bigint, orphans bigint, status string, error string"


def linked_tables(raw: Tables) -> dict[str, Callable[[], DataFrame]]:
    """What makes each table from the raw ones."""
    return {
        "movies": lambda: movies.movie_current(raw.landed_movies),
        "genres": lambda: catalog.genre_catalog(raw.genre_lists),
        "movie_genres": lambda: genre_memberships(movies.current_movies(raw.landed_movies, ["genre_ids"])).select(F.col("id").alias("movie_id"), "genre_id"),
        "details": lambda: details.good_details(raw.movie_details).withColumn("fetched_at", utc(F.col("fetched_at"))),
        "cast_members": lambda: credits.cast_members(raw.movie_credits),
        "crew_members": lambda: credits.crew_members(raw.movie_credits),
        "reviews": lambda: reviews.reviews_current(raw.movie_reviews),
    }


def orphans(rows: DataFrame, column: str, referred: DataFrame, key: str) -> int:
    """Rows whose ``column`` isn't among the values of ``key``. Rows are counted by value first, so a frequent one weighs nothing."""
    counts = rows.groupBy(F.col(column).alias("_value")).agg(F.count("*").alias("n"))
    known = referred.select(F.col(key).alias("_value"))
    return counts.join(known, "_value", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def build(tables: dict[str, Callable[[], DataFrame]], database: str, tables_dir: str,
          write_table: Callable[[DataFrame, str, str], int] = overwrite_table) -> DataFrame:
    """Write every table and report rows, orphans, status and error text for each.

    A table that fails keeps its former rows, and the others are built all the same. Orphans stay in their tables.
    """
    spark, report = None, {}
    for name, make in tables.items():
        try:
            rows = make()
            spark = spark or rows.sparkSession
            report[name] = (write_table(rows, f"{database}.{name}", tables_dir), None)
        except Exception as err:  # reported for this table; the others are built
            report[name] = (None, str(err) or type(err).__name__)
    found = []
    for name, (n, error) in report.items():
        lost = None
        if error is None and REFERENCES[name]:
            column, referred, key = REFERENCES[name]
            try:
                lost = orphans(spark.table(f"{database}.{name}"), column, spark.table(f"{database}.{referred}"), key)
            except Exception as err:
                n, error = None, f"references to {referred}: {err}"
        found.append((name, n, lost, "failed" if error else "ok", error))
    return spark.createDataFrame(found, REPORT)
