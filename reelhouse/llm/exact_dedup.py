"""Exact deduplication by a tree of merged digest runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import new_run_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)


def merge_runs(runs: DataFrame, keep: str = "smallest", fan_bits: int = 3) -> DataFrame:
    """Merge per-run rows (run, digest, check, keep_id, group_size) to one row per digest.

    Each round merges runs whose numbers differ in their lowest ``fan_bits`` bits. A digest that a
    third of all rows share thus never sends more than one row of each run into a merge.
    """
    best = F.min if keep == "smallest" else F.max
    count = 1 << 3 * fan_bits
    merged = runs.withColumn("run", F.pmod("run", F.lit(count)))
    while True:
        merged = merged.groupBy("digest", "check", "run").agg(
            best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        if count == 1:
            return merged.drop("run")
        count >>= fan_bits
        merged = merged.withColumn("run", F.shiftright("run", fan_bits))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when they are identical after lower-casing A-Z only. Returns ``id_col``,
    ``keep_id`` (the smallest or largest id of the group), ``group_size``, ``kept`` and
    ``text_sha256``. Null texts count as empty texts and form one group with them. Null ids are
    kept only in groups that have no other id. Rows repeated whole count one by one, and all rows
    with the kept id are kept. Equal digests are trusted only where a second hash agrees.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "text_digests")
    text = normalised(F.col(text_col))
    (docs.select(F.col(id_col).alias("id"), text.alias("text"))
         .select("id", F.unhex(F.sha2("text", 256)).alias("digest"), F.xxhash64("text").alias("check"))
         .write.parquet(path))
    digests = spark.read.parquet(path)
    runs = digests.select("digest", "check", F.spark_partition_id().alias("run"),
                          F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return digests.join(merge_runs(runs, keep), ["digest", "check"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def one_per_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row with the largest id of each group of equal texts, as ``exact_duplicates`` groups them.

    Exactly one row stays, also where ids are null or rows are repeated whole. Survivors are chosen from digests and
    ids alone. Whole rows are then fetched by both, so that a text shared by many rows doesn't gather them in one task.
    """
    text = normalised(docs[text_col])
    digest, check = F.sha2(text, 256), F.xxhash64(text)
    path = new_run_dir(docs.sparkSession, "text_survivors")
    (docs.select(digest.alias("digest"), check.alias("check"), docs[id_col].alias("id")).groupBy("digest", "check", "id").agg(F.count("*").alias("n"))
         .groupBy("digest", "check").agg(F.max(F.struct("id", "n")).alias("best")).select("digest", "check", "best.*").write.parquet(path))
    best = docs.sparkSession.read.parquet(path)

    def fetched(chosen: DataFrame) -> DataFrame:
        same = (digest == chosen["digest"]) & (check == chosen["check"]) & docs[id_col].eqNullSafe(chosen["id"])
        # Hashing the chosen keys saves sorting the whole texts.
        return docs.join(chosen.hint("shuffle_hash"), same, "left_semi")

    # Rows that share text and id are rare: one of each group stays.
    tied = fetched(best.where("n > 1")).groupBy(digest, check).agg(F.max(F.struct(*docs.columns)).alias("row")).select("row.*")
    return fetched(best.where("n = 1")).unionByName(tied)
