"""JSON payloads to rows, and warehouse tables by name (payloads are made up for the test)."""

from reelhouse.operators.records import json_records
from reelhouse.sinks.files import overwrite_table
from reelhouse.sources.tables import read_named_table


def test_objects_lists_and_rejects(spark):
    df = spark.createDataFrame([(1, '{"id":1}'), (2, '[{"id":1},{"id":2,"z":1}]'), (3, "[]"), (4, "{bad"), (5, None)],
                               "k int, payload string")
    rows, rejects = json_records(df, "payload", ["k"])
    got = sorted((r.k, r.id, r.z) for r in rows.collect())
    assert got == [(1, 1, None), (2, 1, None), (2, 2, 1)]
    assert sorted(r.k for r in rejects.collect()) == [4, 5]


def test_pinned_schema_casts_each_field(spark):
    df = spark.createDataFrame([(1, '[{"id":1,"vote_count":12.0},{"id":"x","vote_count":3}]')], "k int, payload string")
    rows, _ = json_records(df, "payload", ["k"], "struct<id: bigint, vote_count: bigint>")
    assert sorted(((r.id, r.vote_count) for r in rows.collect()), key=repr) == [(1, 12), (None, 3)]


def test_table_overwrite_and_read_by_name(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS records_test")
    overwrite_table(spark.createDataFrame([(1,), (2,)], "v int"), "records_test.t")
    overwrite_table(spark.createDataFrame([(3,)], "v int"), "records_test.t")
    assert [r.v for r in read_named_table(spark, "records_test.t").collect()] == [3]
