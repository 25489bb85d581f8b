"""Pipeline stages on odd rows: nulls in any column, repeated rows and ids, no rows, and further columns."""

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def test_mixing_keeps_each_row_once(spark):
    rows = [(None, "no id", "a"), (None, "none either", "b"), (1, "same", "a"), (1, "same", "a"), (1, "other text", None), (2, None, "b")]
    out = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert Counter(map(tuple, out.collect())) == Counter(rows)


def test_one_row_of_each_text_stays(spark):
    rows = [(None, "x", "a"), (None, "X", "a"), (1, "same", "a"), (1, "same", "a"), (3, "Two", "a"), (4, "two", "b"), (3, "other text", "a"), (None, "two", "a")]
    out = corpus_pipeline.without_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in out.collect()) == [(0, "x"), (1, "same"), (3, "other text"), (4, "two")]


def test_near_copies_with_null_and_repeated_ids(spark):
    # Made-up texts: near copies of one long text, and others that are like nothing.
    near = [" ".join(f"w{i}" for i in range(80)) + end for end in ("", " x", " y", " z")]
    rows = [(None, near[0], "a"), (7, near[1], "a"), (7, "alone", "b"), (3, near[2], None), (None, near[3], "a"), (None, None, "a"), (3, "also alone", "a")]
    out = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert Counter(map(tuple, out.collect())) == Counter([(3, near[2], None), (7, "alone", "b"), (None, None, "a"), (3, "also alone", "a")])


@pytest.fixture(scope="module")
def odd_docs(spark, sf001):
    """The documents of a small table, some of them without id, language or source, some twice, with columns named like those of the stages."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr(
        "if(doc_id % 50 = 3, null, doc_id) doc_id", "text", "if(doc_id % 7 = 3, null, lang) lang", "if(doc_id % 9 = 3, null, source) source", "n_chars",
        "1 median", "2 perplexity", "3 accepted", "4 threshold", "5 own_id", "6 slot", "7 digest")
    return docs.unionByName(docs.where("n_chars % 10 = 0"))


def test_good_documents_keep_all_their_columns(spark, odd_docs, sf001):
    out = corpus_pipeline.good_quality(spark, odd_docs, sf001)
    rows, kept = Counter(map(tuple, odd_docs.collect())), Counter(map(tuple, out.collect()))
    assert out.columns == odd_docs.columns and 0.7 < kept.total() / rows.total() < 0.95
    assert all(rows[r] == n for r, n in kept.items())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_no_rows(spark, odd_docs, sf001, stage):
    assert 0 < stage(spark, odd_docs, sf001).count() <= odd_docs.count()
    assert stage(spark, odd_docs.where("false"), sf001).count() == 0
