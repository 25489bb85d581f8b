"""Names derived from genre names: slugs, file names and table names."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_PREFIX = "movies_"
FILE_SUFFIX = ".parquet"
PREDICTION_PREFIX = "logistic_regression_predictions_"


def genre_slug(name: Column | str) -> Column:
    """Lower-case name with each space turned into '_'; nothing trimmed, punctuation kept."""
    name = F.col(name) if isinstance(name, str) else name
    return F.replace(F.lower(name), F.lit(" "), F.lit("_"))


def file_name(slug: Column) -> Column:
    return F.concat(F.lit(FILE_PREFIX), slug, F.lit(FILE_SUFFIX))


def table_name(slug: Column) -> Column:
    return F.concat(F.lit(FILE_PREFIX), slug)


def prediction_table(slug: Column) -> Column:
    return F.concat(F.lit(PREDICTION_PREFIX), slug)


def slug_of_file(source_file: Column | str) -> Column:
    """Genre slug of a listing file name: the text between 'movies_' and '.parquet'."""
    source_file = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(source_file, r"^movies_(.*)\.parquet$", 1)


def strip_trailing_slash(path: Column) -> Column:
    return F.regexp_replace(path, "/+$", "")


def catalog_name(table: str) -> str:
    """The name under which the session catalog holds a table.

    Catalogs take only letters, digits and '_'. In other names each further character becomes '_', and a digest of the
    whole name follows, so that no two tables meet.
    """
    if re.fullmatch(r"[A-Za-z0-9_]+", table):
        return table
    return f"{re.sub(r'[^A-Za-z0-9_]', '_', table)}_{hashlib.md5(table.encode()).hexdigest()[:12]}"


def field_column(field: str, taken: list[str]) -> str:
    """Column name for a JSON field. Columns ignore case, so a name that could meet another gets a digest of its own."""
    if re.fullmatch(r"[a-z0-9_]+", field) and field not in taken:
        return field
    return f"{re.sub(r'[^a-z0-9_]', '_', field.lower())}_{hashlib.md5(field.encode()).hexdigest()[:12]}"
