"""JSON payload helpers built on Spark's VARIANT type.

Responses are parsed once with ``try_parse_json``: a null result means the text is not valid
JSON (null, empty or truncated). Fields are then read with ``try_variant_get``, which casts each
field on its own, so one odd value (``12.0`` for a count, a string for a number) does not void
the rest of the record the way a whole-record schema mismatch would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Movie fields of a listing response, with the types the ingest pins them to.
MOVIE_FIELDS = [
    ("id", "bigint"),
    ("title", "string"),
    ("original_language", "string"),
    ("release_date", "string"),
    ("popularity", "double"),
    ("vote_count", "bigint"),
    ("vote_average", "double"),
    ("adult", "boolean"),
    ("genre_ids", "array<bigint>"),
]

# Every field that listed movies usually carry, by name.
LISTED_FIELDS = sorted([*MOVIE_FIELDS, ("overview", "string"), ("video", "boolean")])
MOVIE_REPORT_FIELDS = [name for name, _ in LISTED_FIELDS]


def parse(text: Column | str) -> Column:
    """VARIANT value of a JSON text, or null when the text is null, empty or not valid JSON."""
    body = text if isinstance(text, Column) else F.col(text)
    # The parser ignores what follows a value. Inside an array such text is an error.
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end"]')))
    parts = F.try_variant_get(both, "$", "array<variant>")
    # Inside the function the parts are a value, so the text is parsed once although they are used twice.
    return F.transform(F.array(parts), lambda p: F.when(F.size(p) == 2, p[0]))[0]


def get(variant: Column, path: str, type_name: str) -> Column:
    """Field at ``path`` cast to ``type_name``; null when absent, JSON null or not castable."""
    return F.try_variant_get(variant, path, type_name)


def array_of(variant: Column, path: str) -> Column:
    """The JSON array at ``path`` as ``array<variant>``, null when absent or not an array."""
    return F.try_variant_get(variant, path, "array<variant>")


def has_field(variant: Column, path: str) -> Column:
    """True when the object holds the key at ``path`` (its value may be JSON null)."""
    return F.variant_get(variant, path, "variant").isNotNull()


def is_object(variant: Column) -> Column:
    """True when the value is a JSON object."""
    return F.try_variant_get(variant, "$", "map<string,variant>").isNotNull()


def struct_schema(fields: list[tuple[str, str]]) -> str:
    return "struct<" + ", ".join(f"`{n}`: {t}" for n, t in fields) + ">"


def value_kind(value: Column) -> Column:
    """JSON kind of one variant value: null, boolean, string, array, object, integer or float.

    A number is an integer when written without fraction or exponent; ``12.0`` is a float.
    The variant parser stores such numbers as integers or, beyond 64 bits, as decimals of 19 or more digits without
    a fraction, so the stored type tells the two apart. A null input gives null.
    """
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None))
            .when(kind == "VOID", "null")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind == "STRING", "string")
            .when(kind.startswith("ARRAY"), "array")
            .when(kind.startswith("OBJECT"), "object")
            .when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23]\d), ?0\)$"), "integer")
            .otherwise("float"))
