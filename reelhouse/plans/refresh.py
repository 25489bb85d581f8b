"""The whole project in one run: ingest the genre listings, load them into tables, train, score and report.

Each stage reads what the one before it stored: genre files are read back into tables, classifiers train on these
tables, and predictions are written beside them. Genres go through the stages independently, a few at a time. What goes
wrong for one is carried into its row of the report, and the others go on.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.names import PREDICTION_PREFIX, catalog_name
from reelhouse.plans import training
from reelhouse.plans.catalog import selected_genres
from reelhouse.plans.listing import genre_files_latest
from reelhouse.sinks.files import overwrite_table, verified_partition_write
from reelhouse.sources.tables import read_named_table

TABLE_PREFIX = "movies_"
GENRES_AT_ONCE = 5
REPORT = ("genre_id bigint, genre_slug string, table_rows bigint, training_rows bigint, positives bigint, "
          "prediction_rows bigint, status string, error string")

TableWriter = Callable[[DataFrame, str, str], int]


def train_from_table(rows: DataFrame, slug: str, models_dir: str, tables_dir: str, write_table: TableWriter) -> dict:
    """Tune a genre's classifier on its table, save it, and write its predictions for all prepared rows."""
    prepared = training.complete(training.with_features(rows.withColumn("genre", F.lit(slug))))
    result = training.tune_rows(prepared, [slug])[slug]
    if result.status == "failed":
        raise RuntimeError(result.reason)
    counts = {"training_rows": result.n_rows, "positives": result.positives}
    if result.model is None:  # too few rows or classes
        return counts
    path = f"{models_dir}/{catalog_name(slug)}"
    training.save_results(rows.sparkSession, {slug: result}, path)
    scored = training.score_prepared(prepared, training.load_results(rows.sparkSession, path))
    predictions = scored.select("id", "title", "vote_average", "p_high", "prediction")
    return counts | {"prediction_rows": write_table(predictions, catalog_name(f"{PREDICTION_PREFIX}{slug}"), tables_dir)}


def catalog_refresh(listing: DataFrame, genre_lists: DataFrame, files_dir: str, tables_dir: str, models_dir: str,
                    write_table: TableWriter = overwrite_table) -> DataFrame:
    """Run all stages for the selected genres; one report row each, with the error text of failed ones.

    ``table_rows`` is 0 for a genre without listed movies, whose older table stays. Numbers that a failed genre didn't
    reach are null, as are those of training for genres without a classifier.
    """
    spark = listing.sparkSession
    rows = genre_files_latest(listing, genre_lists)
    files = {r["genre_slug"]: r for r in verified_partition_write(rows, files_dir, "genre_slug").collect()}

    def refresh(genre) -> tuple:
        slug, found, error = genre["genre_slug"], {}, None
        trained = slug in training.TRAINING_GENRES
        try:
            if slug not in files:
                found = {"table_rows": 0} | ({"training_rows": 0, "positives": 0} if trained else {})
            elif files[slug]["status"] == "failed":
                raise OSError(f"genre file: {files[slug]['errors'][-1]}")
            else:
                name = catalog_name(f"{TABLE_PREFIX}{slug}")
                content = spark.read.schema(rows.schema).parquet(files_dir).where(F.col("genre_slug") == slug)
                found["table_rows"] = write_table(content, name, tables_dir)
                if trained:
                    found |= train_from_table(read_named_table(spark, name), slug, models_dir, tables_dir, write_table)
        except Exception as err:  # reported for this genre; the others go on
            error = str(err) or type(err).__name__
        status = "failed" if error else "ok" if found["table_rows"] else "skipped"
        numbers = [found.get(c) for c in ("table_rows", "training_rows", "positives", "prediction_rows")]
        return (genre["genre_id"], slug, *numbers, status, error)

    genres = selected_genres(genre_lists).select("genre_id", "genre_slug").collect()
    with ThreadPoolExecutor(GENRES_AT_ONCE) as pool:
        return spark.createDataFrame(list(pool.map(refresh, genres)), REPORT)
