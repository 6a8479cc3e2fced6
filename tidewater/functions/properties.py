"""Workspace page properties.

A page's ``properties`` object maps a display name to
``{id, type, <type>: value}``. Display names change over time, so properties
are addressed by their inner ``id`` (kept as written, percent-encoded).
The ids of all properties of a row are computed once; each lookup is then an
``array_position`` over that array instead of a scan per property.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.casts import DECIMAL, round_to_int
from tidewater.functions.json import json_object, pluck


@dataclass(frozen=True)
class PropertyIndex:
    """Property values of one page, with their inner ids at the same positions."""

    values: Column
    ids: Column

    @classmethod
    def of(cls, page: Column) -> "PropertyIndex":
        members = json_object(page, "$.properties")
        values = F.map_values(members)
        ids = F.transform(values, lambda p: F.try_variant_get(p, "$.id", "string"))
        return cls(values, ids)

    def get(self, property_id: str) -> Column:
        """First property whose id equals ``property_id``, else NULL."""
        pos = (F.array_position(self.ids, F.lit(property_id)) - F.lit(1)).cast("int")
        return F.get(self.values, pos)


def _v(prop: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(prop, path, kind)


def _list(prop: Column, path: str, field: str) -> Column:
    arr = F.coalesce(_v(prop, path, "array<variant>"), F.array().cast("array<variant>"))
    return pluck(arr, field)


def _instant(prop: Column, path: str) -> Column:
    return _v(prop, path, "string").cast("timestamp")


# How a property of each kind becomes a column: a function of the property's
# variant value. List kinds give [] when the property is missing.
DECODERS = {
    "title": lambda p: _v(p, "$.title[0].text.content", "string"),
    "rich_text": lambda p: F.to_json(_v(p, "$.rich_text", "variant")),
    "number": lambda p: round_to_int(_v(p, "$.number", DECIMAL)),
    "number_decimal": lambda p: _v(p, "$.number", DECIMAL),
    "checkbox": lambda p: _v(p, "$.checkbox", "boolean"),
    "url": lambda p: _v(p, "$.url", "string"),
    "select": lambda p: _v(p, "$.select.name", "string"),
    "status": lambda p: _v(p, "$.status.name", "string"),
    "multi_select": lambda p: _list(p, "$.multi_select", "$.name"),
    "people": lambda p: _list(p, "$.people", "$.id"),
    "relation": lambda p: _list(p, "$.relation", "$.id"),
    "date": lambda p: _instant(p, "$.date.start"),
    "date_end": lambda p: _instant(p, "$.date.end"),
    "formula_number": lambda p: _v(p, "$.formula.number", DECIMAL),
    "formula_string": lambda p: _v(p, "$.formula.string", "string"),
    "formula_date": lambda p: F.array(
        _instant(p, "$.formula.date.start"), _instant(p, "$.formula.date.end")
    ),
    "rollup_number": lambda p: _v(p, "$.rollup.number", DECIMAL),
    "rollup_strings": lambda p: _list(p, "$.rollup.array", "$.formula.string"),
    "unique_id": lambda p: round_to_int(_v(p, "$.unique_id.number", DECIMAL)),
    "created_by": lambda p: _v(p, "$.created_by.id", "string"),
    "last_edited_by": lambda p: _v(p, "$.last_edited_by.id", "string"),
    "created_time": lambda p: _instant(p, "$.created_time"),
    "last_edited_time": lambda p: _instant(p, "$.last_edited_time"),
    "verification_state": lambda p: _v(p, "$.verification.state", "string"),
    "verification_start": lambda p: _instant(p, "$.verification.date.start"),
    "verification_end": lambda p: _instant(p, "$.verification.date.end"),
    "verification_by": lambda p: F.to_json(
        F.when(~F.is_variant_null(_v(p, "$.verification.verified_by", "variant")),
               _v(p, "$.verification.verified_by", "variant"))
    ),
}

LIST_KINDS = {"multi_select", "people", "relation", "rollup_strings"}


def decode(index: PropertyIndex, property_id: str, kind: str) -> Column:
    """Decode the property with inner id ``property_id`` as ``kind``."""
    out = DECODERS[kind](index.get(property_id))
    if kind in LIST_KINDS:
        out = F.coalesce(out, F.array().cast("array<string>"))
    return out
