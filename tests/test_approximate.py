"""Approximate jobs stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from reelhouse.plans import landings, reviews
from reelhouse.sources.tables import read_table


def within_rank(values, target_rank, v, tolerance):
    """True when v's rank range among sorted values comes within tolerance of target_rank."""
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tolerance <= target_rank <= hi + tolerance


def test_distinct_estimates(spark, sf001, odd):
    for base in (sf001, odd):
        landed = read_table(spark, base, "landed_movies")
        exact = {r.source_file: r.n for r in landed.groupBy("source_file").agg(F.count_distinct("id").alias("n"))
                 .collect()}
        for r in landings.distinct_movies_per_file_approx(landed).collect():
            assert abs(r.est_distinct - exact[r.source_file]) <= 0.05 * exact[r.source_file]


def test_popularity_quantiles(spark, sf001):
    landed = read_table(spark, sf001, "landed_movies")
    values = {}
    for r in landed.where(F.col("popularity").isNotNull() & ~F.isnan("popularity")).collect():
        values.setdefault(r.source_file, []).append(r.popularity)
    for r in landings.popularity_quantiles_approx(landed).collect():
        vals = sorted(values[r.source_file])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank(vals, q * r.n, v, 0.01 * r.n + 1), (r.source_file, q)


def test_review_length_quantiles(spark, sf001):
    table = read_table(spark, sf001, "movie_reviews")
    versions = reviews.review_versions(table, ["language", "content"]).where(F.col("content").isNotNull())
    lengths = {}
    for r in versions.select("language", F.char_length("content").alias("n")).collect():
        lengths.setdefault(r.language, []).append(r.n)
    for r in reviews.review_length_quantiles(table).collect():
        vals = sorted(lengths[r.language])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank(vals, q * r.n, v, 0.01 * r.n + 1), (r.language, q)
