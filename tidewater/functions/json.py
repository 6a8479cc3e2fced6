"""Column functions over JSON documents.

Documents are parsed once into Spark's ``VARIANT`` type; every read below is a
native expression over that variant, so it stays inside whole-stage code
generation and never calls Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_KEY = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def json_path(*steps: str | int) -> str:
    """Build a variant path from keys and array positions.

    ``json_path("parent", "database_id")`` gives ``$.parent.database_id``;
    keys that are not plain identifiers are quoted, ``json_path("a b", 0)``
    gives ``$["a b"][0]``.
    """
    out = "$"
    for step in steps:
        if isinstance(step, int):
            out += f"[{step}]"
        elif _PLAIN_KEY.match(step):
            out += f".{step}"
        else:
            escaped = step.replace("\\", "\\\\").replace('"', '\\"')
            out += f'["{escaped}"]'
    return out


def _path(path: str | tuple) -> str:
    if isinstance(path, tuple):
        return json_path(*path)
    return path if path.startswith("$") else json_path(path)


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; malformed text fails the job."""
    return F.parse_json(text)


# Closes the array that :func:`document` wraps around a text; no JSON document ends in it.
_END_OF_TEXT = "\\u0001end of text"


def document(text: Column) -> Column:
    """The JSON document that makes up the whole of ``text``, else NULL.

    A plain parse stops after the first document and accepts whatever follows.
    Wrapped in an array before a closing mark, text behind the document either
    breaks the array or keeps the mark from being its second element.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_OF_TEXT}"]')))
    whole = F.try_variant_get(wrapped, "$[1]", "string") == "\x01end of text"
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def whole(text: Column) -> Column:
    """Parse text that is one JSON document and nothing else; any other text fails the job."""
    broken = F.raise_error(F.concat(F.lit("not one JSON document: "), F.left(text, F.lit(200)))).cast("variant")
    return F.coalesce(document(text), F.when(text.isNotNull(), broken))


def try_parse(text: Column) -> Column:
    """Parse JSON text into a variant; malformed text or NULL gives NULL."""
    return F.try_parse_json(text)


def json_text(doc: Column, path: str | tuple) -> Column:
    """Value at ``path`` as text.

    Strings give their value, numbers and booleans their JSON spelling,
    objects and arrays their JSON text. A missing key, a wrong shape or a JSON
    null gives NULL.
    """
    return F.try_variant_get(doc, _path(path), "string")


def json_subtree(doc: Column, path: str | tuple) -> Column:
    """Value at ``path`` as a variant. A JSON null stays a (variant) null."""
    return F.try_variant_get(doc, _path(path), "variant")


def json_array(doc: Column, path: str | tuple) -> Column:
    """Elements at ``path`` when it holds an array, else an empty array."""
    return F.coalesce(
        F.try_variant_get(doc, _path(path), "array<variant>"),
        F.array().cast("array<variant>"),
    )


def json_array_or_null(doc: Column, path: str | tuple) -> Column:
    """Elements at ``path`` when it holds an array, else NULL."""
    return F.try_variant_get(doc, _path(path), "array<variant>")


def json_object(doc: Column, path: str | tuple = "$") -> Column:
    """Members at ``path`` as ``map<string, variant>`` when it is an object."""
    return F.try_variant_get(doc, _path(path), "map<string,variant>")


def pluck(elements: Column, path: str | tuple, kind: str = "string") -> Column:
    """One field of every element of an array column, in array order."""
    p = _path(path)
    return F.transform(elements, lambda e: F.try_variant_get(e, p, kind))


def pluck_or_empty(doc: Column, path: str | tuple, field: str | tuple) -> Column:
    """Field of each element of the array at ``path``; ``[]`` if not an array."""
    return pluck(json_array(doc, path), field)


def pluck_or_null(doc: Column, path: str | tuple, field: str | tuple) -> Column:
    """Field of each element of the array at ``path``; NULL if missing or empty."""
    arr = json_array_or_null(doc, path)
    return F.when(F.size(arr) > 0, pluck(arr, field))


def to_json_text(value: Column) -> Column:
    """Render a variant as compact JSON text (NULL stays NULL)."""
    return F.to_json(value)


def is_object(value: Column) -> Column:
    """True when a variant holds a JSON object, false otherwise (NULL included).

    Casting to an empty struct succeeds exactly for objects and reads no
    member, so the test costs no rendering of the value.
    """
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def reparse(text: Column) -> Column:
    """Parse extracted text as JSON and render it back in canonical form."""
    return F.to_json(whole(text))


def repair_python_json(text: Column) -> Column:
    """Parse text written either as JSON or as a Python-style literal.

    The whole value ``None`` or ``''`` is NULL; valid JSON is taken as it is;
    otherwise every single quote becomes a double quote before parsing, and a
    value that still is not one whole document fails the job.
    """
    usable = F.when(~text.isin("None", ""), text)
    return F.coalesce(document(usable), whole(F.replace(usable, F.lit("'"), F.lit('"'))))


def is_numeric_zero(value: Column) -> Column:
    """True when a variant holds the JSON number zero (not the string "0")."""
    return F.coalesce(F.to_json(value).rlike(r"^-?0+(\.0+)?([eE][-+]?[0-9]+)?$"), F.lit(False))
