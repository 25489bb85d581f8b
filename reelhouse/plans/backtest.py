"""Judge saved rating classifiers on the listing that landed after the one they were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.names import FILE_PREFIX, FILE_SUFFIX, slug_of_file
from reelhouse.operators.auc import exact_auc
from reelhouse.plans.movies import distinct_copies
from reelhouse.plans.training import TRAINING_GENRES, GenreResult, complete, score_prepared, with_features


def last_landings(landed: DataFrame, genres: list[str] = TRAINING_GENRES) -> DataFrame:
    """Prepared rows of each genre's last two landings; ``age`` is 0 for the newest and 1 for the one before.

    Genres that landed only once are left out.
    """
    own = landed.where(F.col("source_file").isin([f"{FILE_PREFIX}{g}{FILE_SUFFIX}" for g in genres]))
    batches = own.groupBy("source_file", "batch_id").agg(F.max("landed_at").alias("at"))
    newest_first = Window.partitionBy("source_file").orderBy(F.desc("at"), F.desc("batch_id"))  # one row per landing
    recent = (batches.select("source_file", "batch_id", (F.row_number().over(newest_first) - 1).alias("age"),
                             F.count("*").over(Window.partitionBy("source_file")).alias("landings"))
              .where("age < 2 and landings > 1").drop("landings"))
    rows = distinct_copies(own.join(recent, ["source_file", "batch_id"]))
    return complete(with_features(rows.withColumn("genre", slug_of_file("source_file"))))


def judge(later: DataFrame, trained_on: DataFrame, results: dict[str, GenreResult]) -> DataFrame:
    """Per genre, and for movies it trained on and others: rows, positives, AUC and accuracy of its classifier.

    ``later`` and ``trained_on`` are prepared rows. AUC and accuracy are null for a genre without a model, and AUC
    also where all rows have one label.
    """
    known = trained_on.select("genre", "id").distinct().withColumn("seen", F.lit(True))
    rows = later.join(known, ["genre", "id"], "left").withColumn("seen", F.coalesce("seen", F.lit(False)))
    key = ["genre", "seen"]
    counts = rows.groupBy(*key).agg(F.count("*").alias("n_rows"), F.count_if(F.col("label") == 1).alias("positives"))
    scored = score_prepared(rows, results)
    accuracy = scored.groupBy(*key).agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    return (counts.join(exact_auc(scored, key, "p_high", "label"), key, "left").join(accuracy, key, "left")
            .select(*key, "n_rows", "positives", "auc", "accuracy"))
