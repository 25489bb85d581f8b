"""Pick one row per key by a preference order.

Most raw tables hold several observations per key (re-fetches, re-landings, edits, repeated log
lines), and nearly every job starts by choosing one of them. A ``row_number()`` window would put
all rows of a key into one task, so a hot key (one movie with a large share of all reviews) would
become one straggler. Instead the choice is an aggregation, ``max_by``/``min_by`` over a struct
sort key, which Spark evaluates partially on the map side: each task reduces its rows to one per
key before the shuffle, so a hot key costs one row per task on the wire.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPOCH = _dt.date(1970, 1, 1)


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a wall-clock (``timestamp_ntz``) value, free of time zones."""
    # Built from its parts: other functions would read a wall-clock value in the session's time zone.
    days = F.date_diff(ts, F.lit(_EPOCH)).cast("long")
    minutes = (days * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def utc(ts: Column) -> Column:
    """The timestamp of a wall-clock value in UTC, whatever the session's time zone."""
    return F.timestamp_micros(micros(ts))


def _negated(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType.typeName()
    c = F.col(name)
    if dtype in ("timestamp_ntz", "timestamp", "date"):
        return -micros(c.cast("timestamp_ntz"))
    if dtype in ("long", "integer", "short", "byte", "double", "float", "decimal"):
        return -c
    raise TypeError(f"cannot order {name} ({dtype}) descending among ascending keys")


def sort_key(df: DataFrame, order: list[tuple[str, str]]) -> tuple[Column, str]:
    """A struct key and the aggregate ('max' or 'min') that picks the preferred row.

    ``order`` lists (column, 'desc' | 'asc') from most to least significant.
    """
    directions = {d for _, d in order}
    if directions == {"desc"}:
        return F.struct(*[F.col(c) for c, _ in order]), "max"
    if directions == {"asc"}:
        return F.struct(*[F.col(c) for c, _ in order]), "min"
    parts = [(_negated(df, c) if d == "desc" else F.col(c)).alias(f"k{i}") for i, (c, d) in enumerate(order)]
    return F.struct(*parts), "min"


def pick_one(df: DataFrame, keys: list[str], order: list[tuple[str, str]],
             columns: list[str] | None = None, extra_aggs: list[Column] | None = None) -> DataFrame:
    """One row per ``keys``: the row first in ``order``, with ``columns`` (default: all others).

    ``extra_aggs`` are computed over all rows of the key in the same aggregation.
    """
    columns = columns if columns is not None else [c for c in df.columns if c not in keys]
    key, how = sort_key(df, order)
    value = F.struct(*[F.col(c) for c in columns])
    chosen = (F.max_by if how == "max" else F.min_by)(value, key).alias("_chosen")
    grouped = df.groupBy(*keys).agg(chosen, *(extra_aggs or []))
    extra_names = [c for c in grouped.columns if c not in keys and c != "_chosen"]
    return grouped.select(*keys, *[F.col("_chosen")[c].alias(c) for c in columns], *extra_names)

