import math

from pyspark.sql import functions as F

from reelhouse.functions import json as J
from reelhouse.functions.dates import release_parts
from reelhouse.functions.names import genre_slug, slug_of_file
from reelhouse.functions.ratings import rating_label


def test_strict_release_dates(spark):
    cases = ["2020-02-29", "", None, "2021-02-30", "2020", "2020-01-05 10:00:00", "2020-1-5", "1999-12-31"]
    df = spark.createDataFrame([(c,) for c in cases], "raw string")
    got = {r.raw: (r.release_date, r.release_year, r.release_month)
           for r in df.select("raw", *release_parts("raw")).collect()}
    assert str(got["2020-02-29"][0]) == "2020-02-29" and got["2020-02-29"][1:] == (2020, 2)
    assert str(got["1999-12-31"][0]) == "1999-12-31"
    for bad in ["", None, "2021-02-30", "2020", "2020-01-05 10:00:00", "2020-1-5"]:
        assert got[bad] == (None, None, None), bad


def test_rating_label(spark):
    df = spark.createDataFrame([(0.0,), (6.4,), (6.5,), (None,), (float("nan"),)], "v double")
    got = [(r.v, r.label) for r in df.select("v", rating_label("v").alias("label")).collect()]
    labels = [lab for _, lab in got]
    assert labels == [0, 0, 1, 1, 1]


def test_genre_slug_and_file_slug(spark):
    df = spark.createDataFrame([("Science Fiction",), ("Kids & Teens",), (" Drama",)], "name string")
    got = [r[0] for r in df.select(genre_slug("name")).collect()]
    assert got == ["science_fiction", "kids_&_teens", "_drama"]
    files = spark.createDataFrame([("movies_kids_&_teens.parquet",), ("other.csv",)], "f string")
    assert [r[0] for r in files.select(slug_of_file("f")).collect()] == ["kids_&_teens", ""]


def test_json_kinds(spark):
    # a made-up response body with one field of each JSON kind
    body = '{"a":12.0,"b":12,"c":null,"d":"s","e":[1],"f":{"x":1},"g":true,"h":1e5}'
    df = spark.createDataFrame([(body,)], "body string").select(J.parse("body").alias("v"))
    kinds = df.select(*[F.coalesce(J.value_kind(F.variant_get("v", f"$.{k}", "variant")), F.lit("missing")).alias(k)
                        for k in "abcdefghz"]).first().asDict()
    assert kinds == {"a": "float", "b": "integer", "c": "null", "d": "string", "e": "array", "f": "object",
                     "g": "boolean", "h": "float", "z": "missing"}


def test_json_validity_and_field_casts(spark):
    rows = [('{"results":[{"id":1,"vote_count":12.0}]}',), ('{"results":[{"id":1,"vo',), ("",), (None,), ("[]",)]
    df = spark.createDataFrame(rows, "body string").select(J.parse("body").alias("v"))
    got = df.select(F.col("v").isNotNull().alias("valid"), J.is_object("v").alias("obj"),
                    J.get("v", "$.results", "array<struct<id: bigint, vote_count: bigint>>").alias("r")).collect()
    assert [r.valid for r in got] == [True, False, False, False, True]
    assert got[0].r[0].vote_count == 12 and got[0].obj
    assert got[4].obj is False or got[4].obj is None
    assert not math.isnan(got[0].r[0].id)


def test_command_line_lists_every_table_job():
    from reelhouse.__main__ import job_names
    names = job_names()
    assert "genre_top120_avg_rating" in names and "tuned_models" not in names
    assert len(names) >= 60
