"""Exact area under the ROC curve per group.

AUC is the probability that a random positive scores above a random negative, ties counting
one half: the sum over positives of (negatives scoring lower + half the negatives scoring the
same), divided by positives x negatives.

Rows are first reduced to (group, score) with positive and negative counts, an aggregation with
map-side combining. The running count of lower-scoring negatives must then follow score order.
So that a group with very many distinct scores is not ranked in one task, its distinct scores
are cut into ranges at approximate quantiles: each (group, range) is ranked in its own window,
and the negatives of all lower ranges come from a small per-range summary. There are as many ranges
as it takes to keep a window small. They only split the work; the result is exact whatever the cut points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


RANGE_SCORES = 200_000


def exact_auc(df: DataFrame, groups: list[str], score: str, label: str, out: str = "auc",
              range_scores: int = RANGE_SCORES) -> DataFrame:
    """``groups`` + ``out``: exact AUC of ``score`` for binary ``label`` (1 positive), null if a class is absent.

    About ``range_scores`` distinct scores are ranked in one window.
    """
    counts = (df.groupBy(*groups, F.col(score).alias("_s"))
              .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"),
                   F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("_neg")))
    most = counts.groupBy(*groups).agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    ranges = -(-most // range_scores)
    if ranges > 1:
        cuts = counts.groupBy(*groups).agg(
            F.percentile_approx("_s", [i / ranges for i in range(1, ranges)], 100 * ranges).alias("_cuts"))
        ranged = counts.join(cuts, groups).withColumn(
            "_r", F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col("_s"))), F.lit(0))).drop("_cuts")
    else:
        ranged = counts.withColumn("_r", F.lit(0))
    per_range = ranged.groupBy(*groups, "_r").agg(F.sum("_neg").alias("_range_neg"))
    lower = Window.partitionBy(*groups).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(*groups, "_r", F.coalesce(F.sum("_range_neg").over(lower), F.lit(0)).alias("_off"))
    w = Window.partitionBy(*groups, "_r").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_off") + F.coalesce(F.sum("_neg").over(w), F.lit(0))
    wins = ranged.join(offsets, [*groups, "_r"]).withColumn("_wins", F.col("_pos") * (below + F.col("_neg") / 2.0))
    sums = wins.groupBy(*groups).agg(F.sum("_wins").alias("_w"), F.sum("_pos").alias("_p"),
                                     F.sum("_neg").alias("_n"))
    return sums.select(*groups, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                       F.col("_w") / (F.col("_p") * F.col("_n"))).alias(out))
