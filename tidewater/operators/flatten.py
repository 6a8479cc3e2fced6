"""Flatten JSON objects into one text column per discovered top-level key."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import json_path


def column_name(key: str) -> str:
    """Normalised column name of a JSON key: lower case, spaces and ``-`` as ``_``."""
    return re.sub(r"[ \-]", "_", key.lower())


def discovered_keys(envelopes: DataFrame) -> list[str]:
    """Distinct top-level keys of the contents, sorted.

    The distinct set is computed by Spark; only the key names (schema
    metadata, not records) come back to plan the projection.
    """
    keys = envelopes.select(F.explode(F.json_object_keys("content")).alias("k")).distinct()
    return sorted(r[0] for r in keys.collect())


def dynamic_flatten(envelopes: DataFrame) -> DataFrame:
    """One text column per top-level key found in the contents, plus ``id``.

    ``id`` is the content's ``ID`` (any spelling of ``id``) when present,
    else the envelope id; keys spelled ``id`` in any case get no column of
    their own. Two keys that normalise to the same column name fail.
    """
    keys = discovered_keys(envelopes)
    id_keys = [k for k in keys if k.lower() == "id"]
    value_keys = [k for k in keys if k.lower() != "id"]
    names: dict[str, str] = {}
    for key in value_keys:
        name = column_name(key)
        if name in names or name == "id":
            raise ValueError(f"keys {names.get(name, 'id')!r} and {key!r} both map to column {name!r}")
        names[name] = key
    doc = F.parse_json("content")
    content_id = F.coalesce(*[F.try_variant_get(doc, json_path(k), "string") for k in id_keys], F.col("id"))
    columns = [F.try_variant_get(doc, json_path(k), "string").alias(n) for n, k in names.items()]
    return envelopes.select(content_id.alias("id"), *columns)
