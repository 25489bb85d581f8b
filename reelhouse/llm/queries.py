"""Corpus jobs: each takes a session and the folder of the raw tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (bpe, exact_dedup, host_rules, license_scan, lm_scoring, mixing, ngram_join, private_data, quality, vector_codes, warc,
                           whitening)
from reelhouse.session import new_run_dir


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as a WARC record and read the archive back."""
    path = new_run_dir(spark, "warc")
    warc.write_archive(read(spark, base_dir, "pages"), path, "page_id", "url", "html")
    return warc.read_index(spark, path).withColumnRenamed("record_id", "page_id")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    return exact_dedup.exact_duplicates(read(spark, base_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order all documents so that sources follow square-root weights, which favour small sources."""
    docs = read(spark, base_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices and expressions in every document."""
    return license_scan.scan_licences(read(spark, base_dir, "documents").select("doc_id", "text")).drop("text")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose sets of five-word n-grams are similar."""
    return ngram_join.similar_groups(read(spark, base_dir, "documents"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document with a public tokenizer."""
    return bpe.round_trip(read(spark, base_dir, "documents"), tokenizer_file())


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents labelled good and not toxic, on which the quality classifier is trained."""
    good = read(spark, base_dir, "labels").where("quality = 1 and toxic = 0")
    return quality.sample(read(spark, base_dir, "documents"), good)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document and whether it is good enough for its language."""
    return quality.classify(read(spark, base_dir, "documents"), trusted_documents(spark, base_dir)).drop("text_hash")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is under the n-gram counts of the whole corpus."""
    return lm_scoring.score_documents(read(spark, base_dir, "documents"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal identifiers and revealing terms in every document."""
    found = private_data.find_private_data(read(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans")


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """A short code for every embedding, and how far it is from it."""
    return vector_codes.compress(read(spark, base_dir, "embeddings")).select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on its 32 principal components, scaled to variance one."""
    return whitening.whiten(read(spark, base_dir, "embeddings"))


def host_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures of every document, and whether it and its source are good enough to keep it."""
    found = host_rules.apply_rules(read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                        "n_lines", "failed_rules", "host", "host_rate")
