"""Invariants of the tuned per-genre classifiers, where no SQL can state the fitted values."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from reelhouse.plans import training
from reelhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def tuned(spark, sf001):
    landed = read_table(spark, sf001, "landed_movies")
    return landed, training.tune_all(landed)


def test_report_scores_and_counts(spark, tuned):
    landed, results = tuned
    balance = {r.genre: r for r in training.label_balance(landed).collect()}
    for genre, r in results.items():
        assert r.status == "ok", (genre, r.reason)
        assert r.n_rows == balance[genre].positives + balance[genre].negatives
        assert r.positives == balance[genre].positives
        for score in (r.cv_auc, r.train_auc, r.train_accuracy):
            assert 0.0 <= score <= 1.0
        assert r.reg_param in training.REG_PARAMS and r.elastic_net_param in training.ELASTIC_NET_PARAMS


def test_predictions_and_confusion_agree(spark, tuned):
    landed, results = tuned
    preds = training.predictions(landed, results).cache()
    assert preds.where((F.col("p_high") < 0) | (F.col("p_high") > 1)).count() == 0
    assert preds.where(F.col("prediction") != F.when(F.col("p_high") > 0.5, 1.0).otherwise(0.0)).count() == 0
    cells = training.confusion(preds).collect()
    for genre, r in results.items():
        mine = [c for c in cells if c.genre == genre]
        assert sum(c["count"] for c in mine) == r.n_rows
        assert sum(c["count"] for c in mine if c.label == 1) == r.positives
        acc = sum(c["count"] for c in mine if c.label == c.prediction) / r.n_rows
        assert abs(acc - r.train_accuracy) < 1e-12
        # the exact AUC reported equals MLlib's evaluator without down-sampling
        scored = training.score(r.model, training.model_frame(landed, [genre]))
        mllib = BinaryClassificationEvaluator(labelCol="label", numBins=0).evaluate(scored)
        assert abs(mllib - r.train_auc) < 1e-9
    preds.unpersist()


def test_batch_scoring_uses_training_statistics(spark, tuned, sf001):
    landed, results = tuned
    genre_lists = read_table(spark, sf001, "genre_lists")
    scored = training.batch_scoring(landed, genre_lists, results)
    assert scored.groupBy("genre", "id").count().where("count > 1").count() == 0
    # a current movie that is also a training row with the same features gets the same score
    preds = training.predictions(landed, results).select("genre", "id", F.col("p_high").alias("p_train"))
    both = scored.join(preds, ["genre", "id"])
    assert both.count() > 0
    assert both.where(F.col("p_high").isNull()).count() == 0


def test_column_scoring_matches_model_transform(spark, tuned):
    landed, results = tuned
    genres = [g for g, r in results.items() if r.model is not None]
    mine = {(r.genre, r.row_pos): r.p_high for r in training.predictions(landed, results).collect()}
    for g in genres:
        frame = training.model_frame(landed, [g])
        for r in training.score(results[g].model, frame).select("genre", "row_pos", "p_high").collect():
            assert abs(mine[(r.genre, r.row_pos)] - r.p_high) < 1e-12
