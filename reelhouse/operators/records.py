"""JSON payloads to rows: an object gives one row, an array one row per element.

Columns are a given schema, or the union of the keys seen, inferred with one aggregation
(``schema_of_variant_agg``) whose result is a type string. Payloads that are not valid JSON are
returned apart as rejects instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import json as J


def _elements(df: DataFrame, payload: str, keep: list[str]) -> DataFrame:
    v = J.parse(payload)
    as_list = F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array(v))
    return df.select(*keep, F.explode(as_list).alias("_e")).where(F.col("_e").isNotNull())


def inferred_schema(elements: DataFrame) -> str:
    """Struct type string covering every key of every element (nested objects become structs)."""
    found = elements.agg(F.schema_of_variant_agg("_e")).first()[0]
    return found.replace("OBJECT<", "STRUCT<")


def json_records(df: DataFrame, payload: str, keep: list[str] | None = None,
                 schema: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): one row per JSON object in ``payload`` with ``keep`` columns carried.

    ``schema`` pins field types (``struct<...>``); without it the union of keys is inferred.
    Fields that do not cast to their type become null; rows that are not valid JSON are rejects.
    """
    keep = keep or []
    elements = _elements(df, payload, keep)
    schema = schema or inferred_schema(elements)
    rows = elements.select(*keep, F.try_variant_get("_e", "$", schema).alias("_r")).where(F.col("_r").isNotNull())
    rows = rows.select(*keep, "_r.*")
    rejects = df.where(J.parse(payload).isNull())
    return rows, rejects
