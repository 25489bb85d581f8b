"""Strict release-date parsing.

A release date is accepted only as exactly four digits, '-', two digits, '-', two digits that
name a real calendar day. Anything else (empty, a bare year, ``2020-1-5``, an impossible day such
as ``2021-02-30``, or a value with a time part) becomes null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(raw: Column | str) -> Column:
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(raw.rlike(STRICT_DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))


def release_parts(raw: Column | str, prefix: str = "release") -> list[Column]:
    """Parsed date, year and month columns named ``<prefix>_date``, ``_year``, ``_month``."""
    day = strict_date(raw)
    return [day.alias(f"{prefix}_date"), F.year(day).alias(f"{prefix}_year"),
            F.month(day).alias(f"{prefix}_month")]
