"""Rating label and numeric guards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_RATING = 6.5


def rating_label(vote_average: Column | str, threshold: float = HIGH_RATING) -> Column:
    """0 below the threshold, else 1. A null or NaN rating compares as not below, so it gives 1."""
    v = F.col(vote_average) if isinstance(vote_average, str) else vote_average
    return F.when(v < F.lit(threshold), F.lit(0)).otherwise(F.lit(1)).cast("int")


def is_number(value: Column | str) -> Column:
    """True for a non-null, non-NaN value."""
    v = F.col(value) if isinstance(value, str) else value
    return v.isNotNull() & ~F.isnan(v)


def number_or_null(value: Column | str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.when(is_number(v), v)
