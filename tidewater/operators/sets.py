"""Set operations over same-shaped tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(frames: Mapping[str, DataFrame], tag: str = "entity") -> DataFrame:
    """Stack same-shaped tables, each row tagged with its table's name; repeats stay."""
    tagged = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)
