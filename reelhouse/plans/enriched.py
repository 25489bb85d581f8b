"""Rating classifiers with details, credits and reviews as further features, against those of the listing alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans.details import good_details
from reelhouse.plans.enrich import movie_enriched
from reelhouse.plans.training import FEATURES, TRAINING_GENRES, prepared_rows, save_results, tune_rows

# Further features, and whether 0 means that the value isn't known.
FURTHER = {"runtime": True, "budget": True, "revenue": True, "cast_size": False, "n_reviews": False, "avg_review_rating": False}


def enriched_rows(landed: DataFrame, details: DataFrame, credits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Prepared training rows with the further features of their movies (null if unknown) and ``detailed``."""
    wide = movie_enriched(landed, details, credits, reviews)
    known = [F.when(F.col(f) != 0, F.col(f)).cast("double").alias(f) if zero else F.col(f).cast("double").alias(f) for f, zero in FURTHER.items()]
    detailed = good_details(details).select(F.col("movie_id").alias("id"), F.lit(True).alias("detailed"))
    return prepared_rows(landed).join(wide.select("id", *known), "id", "left").join(detailed, "id", "left")


def compare_classifiers(rows: DataFrame, path: str, genres: list[str] = TRAINING_GENRES) -> DataFrame:
    """Tune each genre's classifier on the listing features and on all; report both scores and the gain.

    Both use the same rows and folds. Unknown values count as the genre's mean. The enriched models are saved
    under ``path``. Scores are null for a genre that has too few rows or classes to train.
    """
    spark = rows.sparkSession
    features = [*FEATURES, *FURTHER]
    rows.write.parquet(f"{path}/rows")  # the joins behind it are made once
    rows = spark.read.parquet(f"{path}/rows")
    base, enriched = tune_rows(rows, genres), tune_rows(rows, genres, features)
    save_results(spark, enriched, f"{path}/models", features)
    detailed = {r["genre"]: r["n"] for r in rows.where("detailed").groupBy("genre").agg(F.count("*").alias("n")).collect()}
    report = []
    for g in genres:
        scores = (base[g].cv_auc, enriched[g].cv_auc)
        gain = scores[1] - scores[0] if None not in scores else None
        report.append((g, base[g].n_rows, base[g].positives, detailed.get(g, 0), *(scores if gain is not None else (None, None)), gain))
    return spark.createDataFrame(report, "genre string, n_rows bigint, positives bigint, n_detailed bigint, base_auc double, enriched_auc double, gain double")
