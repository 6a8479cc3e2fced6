"""Key rules checked before a table is published."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: Sequence[str], primary: bool = True) -> DataFrame:
    """Key values that break a primary-key (or unique-key) rule, with their row counts.

    A primary key rejects repeated values and any NULL; a unique key allows
    many NULLs. Returns the key columns and ``occurrences``. The count is a
    grouped aggregate combined map-side, so a hot key costs one row per
    input partition in the shuffle.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    repeated = (F.col("occurrences") > 1) & ~any_null
    return counts.where(repeated | any_null) if primary else counts.where(repeated)


class KeyViolation(ValueError):
    """A table was refused for publishing because its declared key is violated."""


def require_key(df: DataFrame, keys: Sequence[str], primary: bool = True) -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`KeyViolation` when its key is violated."""
    bad = key_violations(df, keys, primary).limit(5).collect()
    if bad:
        raise KeyViolation(f"key {list(keys)} violated, for example: {[tuple(r) for r in bad]}")
    return df
