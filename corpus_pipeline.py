"""Prepare the documents table for training: filter, deduplicate, mix and tokenize it.

Each stage takes (spark, docs, base_dir), works on all that its predecessor kept and returns a
DataFrame that is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import bpe, exact_dedup, mixing, ngram_join, quality
from reelhouse.llm.queries import read, tokenizer_file, trusted_documents
from reelhouse.session import new_run_dir


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; null and empty texts are among them."""
    return quality.accepted_documents(docs, trusted_documents(spark, base_dir))


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.one_per_text(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts.

    Documents are told apart by id and text, so ids may be null (these come last) or repeated. Null and blank texts are similar to
    nothing and stay. Rows repeated whole stay together; the stage before leaves one of each.
    """
    own_id = F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    name = "own_id"
    while name in docs.columns:
        name += "_"
    own = docs.withColumn(name, own_id)
    groups = ngram_join.similar_groups(own, id_col=name)
    dropped = groups.where(F.col("component_id") != F.col(name)).select(name)
    return own.join(dropped, name, "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Store the documents in an order that follows the sources' target weights.

    No document is dropped or repeated. Files and the rows in them come in the order of the mix.
    """
    rows = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    order = mixing.mix_sources(rows, mixing.tempered_weights(docs), carry=["row"])
    return order.repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def tokenized(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, in the stored order. A null text has none."""
    return bpe.encode_texts(docs, tokenizer_file()).select(
        "doc_id", "source", "lang", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before it wrote."""
    path = new_run_dir(spark, "corpus")
    docs = read(spark, base_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
