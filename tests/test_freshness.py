"""Jobs see what has landed since they last ran, whatever the session's time zone."""

import shutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.functions import json as J

ADD_FILE = """
import sys, pyarrow.parquet as pq, pyarrow as pa, pyarrow.compute as pc
rows = pq.read_table(sys.argv[1])
one = rows.filter(pc.equal(rows["source_file"], "movies_drama.parquet")).slice(0, 3)
late = pa.scalar(__import__("datetime").datetime(2030, 1, 1), one["landed_at"].type)
for name, value in (("batch_id", pa.scalar(10**9, one["batch_id"].type)), ("landed_at", late), ("crawled_at", late)):
    one = one.set_column(one.schema.get_field_index(name), name, pa.array([value.as_py()] * 3, value.type))
pq.write_table(one, sys.argv[2])
"""


def test_files_that_land_during_a_session_are_seen(spark, sf001, tmp_path):
    landed = tmp_path / "landed_movies.parquet"
    landed.mkdir()
    shutil.copy(f"{sf001}/landed_movies.parquet", landed / "a.parquet")
    count = lambda: {r["genre"]: r["raw_rows"] for r in jobs.label_balance(spark, str(tmp_path)).withColumnRenamed(RAW, "raw_rows").collect()}
    RAW = jobs.label_balance(spark, str(tmp_path)).columns[1]
    before = count()
    subprocess.run([sys.executable, "-c", ADD_FILE, str(landed / "a.parquet"), str(landed / "b.parquet")], check=True)
    after = count()
    assert before["drama"] != 3 and after["drama"] == 3
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_are_utc_in_every_time_zone(spark, sf001, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        out = jobs.landed_batch_counts(spark, sf001).agg(F.min(F.unix_micros("landed_at"))).first()[0]
        raw = spark.read.parquet(f"{sf001}/landed_movies.parquet").agg(F.min("landed_at")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    import datetime as dt
    assert out == (raw - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("text,kind", [
    ('{"a":1} xx', None), ('{"a":1}', "integer"), ('{"a":12345678901234567890}', "integer"), ('{"a":12.0}', "float"), ('{"a":1e3}', "float"),
    ('{"a":null}', "null"), ("", None), (None, None), ('{"a":1', None), ('{"a":1},2', None)])
def test_json_must_be_valid_to_its_end(spark, text, kind):
    df = spark.createDataFrame([(text,)], "body string").withColumn("v", J.parse("body"))
    assert df.select(J.value_kind(F.variant_get("v", "$.a", "variant"))).first()[0] == kind
