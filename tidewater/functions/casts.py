"""Strict conversions from extracted text to typed columns.

Casts run with ANSI semantics: a value that does not parse as its type fails
the job rather than turning silently into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.json import reparse

DECIMAL = "decimal(38,9)"

# Elements of database array text such as {a,"b,c",NULL,"NULL",""}: each one
# follows the start or a comma and is either double-quoted (with backslash
# escapes) or a bare run of characters up to the next comma.
_ARRAY_ELEMENT = r'(?:^|,)("(?:[^"\\]|\\.)*"|[^,]*)'


def text_array(text: Column) -> Column:
    """Database array text to ``array<string>``.

    Elements split on commas outside double quotes; quotes are removed and
    backslash escapes resolved; a bare ``NULL`` (any case) is null, while a
    quoted ``"NULL"`` or ``""`` stays text; ``{}`` is the empty array. Nested
    arrays are rejected.
    """
    inner = F.substring(text, F.lit(2), F.length(text) - F.lit(2))
    tokens = F.regexp_extract_all(inner, F.lit(_ARRAY_ELEMENT), F.lit(1))

    def element(tok: Column) -> Column:
        quoted = F.startswith(tok, F.lit('"'))
        unquoted = F.regexp_replace(
            F.substring(tok, F.lit(2), F.length(tok) - F.lit(2)), r"\\(.)", "$1"
        )
        return F.when(quoted, unquoted).when(F.upper(tok) != F.lit("NULL"), tok)

    well_formed = F.startswith(text, F.lit("{")) & F.endswith(text, F.lit("}"))
    nested = F.startswith(inner, F.lit("{"))
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(
            ~well_formed | nested,
            F.raise_error(F.concat(F.lit("malformed array text: "), text)).cast("array<string>"),
        )
        .when(inner == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.transform(tokens, element))
    )


def int_array(text: Column) -> Column:
    """Database array text to ``array<int>``, elements cast strictly; spaces around them don't matter."""
    return F.transform(text_array(text), lambda e: F.when(F.upper(F.trim(e)) != "NULL", e.cast("int")))


def json_int_array(doc_value: Column) -> Column:
    """A variant holding a JSON array of integers as ``array<int>``, else NULL."""
    return F.try_variant_get(doc_value, "$", "array<int>")


def to_type(text: Column, kind: str) -> Column:
    """Convert cleaned text to ``kind``.

    ``kind`` is a Spark SQL type name, or one of ``text_array`` / ``int_array``
    (database array text) and ``json`` (JSON text, re-rendered canonically).
    """
    if kind == "string":
        return text
    if kind == "decimal":
        return text.cast(DECIMAL)
    if kind == "text_array":
        return text_array(F.trim(text))
    if kind == "int_array":
        return int_array(F.trim(text))
    if kind == "json":
        return reparse(text)
    return text.cast(kind)


def round_to_int(value: Column) -> Column:
    """A JSON number rounded half away from zero to an integer."""
    return F.round(value.cast(DECIMAL), 0).cast("int")
