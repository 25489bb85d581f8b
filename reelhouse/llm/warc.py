"""Content-addressed archive of WARC records.

Payload bytes are stored once, under their SHA-256 digest. Record headers are stored apart, byte
for byte as a WARC file has them. A join of the two on the digest gives the records back.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"


def base32_sha1(data: Column) -> Column:
    """Bare upper-case base32 SHA-1 digest, as WARC headers write it.

    Five hex digits are 20 bits, which are four base32 digits.
    """
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_urn(record_id: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws(" ", F.coalesce(record_id.cast("string"), F.lit("null")), digest))
    groups = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _header(date: str) -> Column:
    """The exact bytes before the payload: WARC header, blank line and HTTP header."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF),
                    line("Content-Length", F.col("payload_bytes").cast("string")), F.lit(CRLF))
    body = F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    # A line break inside a URL would end its header line, so it is percent-encoded.
    uri = F.replace(F.replace(F.coalesce("uri", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit("WARC/1.1" + CRLF),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", _record_urn(F.col("record_id"), F.col("digest"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", _record_urn(F.col("refers_to"), F.col("digest"))))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + body).cast("string")),
        F.lit(CRLF), http,
    ).cast("binary")


def write_archive(pages: DataFrame, path: str, record_id: str, uri: str, payload: str,
                  least_revisit_bytes: int = 0, date: str | None = None) -> None:
    """Write one WARC record per row to ``path``/payloads and ``path``/records.

    Of the rows whose payloads are equal and have ``least_revisit_bytes`` or more, the one with
    the smallest ``record_id`` is a response and the others are revisits of it. Shorter payloads
    are always responses. A null payload is an empty one. A null id counts as larger than any
    other id. Rows with the same id and payload are records of the same type. Two different
    payloads under one digest stop the job.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(record_id).alias("record_id"), F.col(uri).cast("string").alias("uri"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    same = (F.min("check") == F.max("check")) & (F.min("size") == F.max("size"))
    (rows.withColumns({"check": F.xxhash64("payload"), "size": F.octet_length("payload")})
         .groupBy("digest")
         .agg(F.min("record_id").alias("first_id"), F.any_value("payload").alias("payload"), same.alias("same"))
         .select("digest", "first_id",
                 F.when(F.col("same"), F.col("payload"))
                  .otherwise(F.raise_error(F.concat(F.lit("different payloads share digest "), "digest")).cast("binary"))
                  .alias("payload"))
         .withColumns({"payload_bytes": F.octet_length("payload").cast("long"),
                       "payload_digest": base32_sha1(F.col("payload"))})
         .write.mode("overwrite").parquet(f"{path}/payloads"))
    stored = pages.sparkSession.read.parquet(f"{path}/payloads").drop("payload")
    first = F.col("record_id").eqNullSafe(F.col("first_id")) | (F.col("payload_bytes") < least_revisit_bytes)
    (rows.drop("payload").join(stored, "digest")
         .withColumn("record_type", F.when(first, "response").otherwise("revisit"))
         .withColumn("refers_to", F.when(~first, F.col("first_id")))
         .select("record_id", "uri", "digest", "record_type", "refers_to", _header(date).alias("header"))
         .write.mode("overwrite").parquet(f"{path}/records"))


def _verified_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Stored payloads whose bytes still have the digest they are filed under; else the job stops."""
    broken = F.raise_error(F.concat(F.lit("payload doesn't match its digest "), F.col("digest"))).cast("binary")
    return spark.read.parquet(f"{path}/payloads").select(
        "digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(broken).alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records with their original bytes in ``record``.

    Only responses carry their payload, so a payload that many pages share is joined once.
    """
    records = spark.read.parquet(f"{path}/records")
    end = F.lit((CRLF + CRLF).encode())
    responses = (records.where("record_type = 'response'").join(_verified_payloads(spark, path), "digest")
                        .withColumn("record", F.concat("header", "payload", end)).drop("payload"))
    revisits = records.where("record_type = 'revisit'").withColumn("record", F.concat("header", end))
    return responses.unionByName(revisits)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, with the size and digest of its full payload as measured on the stored bytes."""
    measured = _verified_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    header = F.decode("header", "UTF-8")
    return spark.read.parquet(f"{path}/records").join(measured, "digest").select(
        "record_id", "payload_bytes", "payload_digest",
        F.regexp_extract(header, r"\r\nWARC-Type: (\w+)", 1).alias("record_type"), "refers_to", "uri",
        F.regexp_extract(header, r"\r\nWARC-Record-ID: (\S+)", 1).alias("warc_record_id"))
