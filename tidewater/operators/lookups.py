"""Dimension lookups: left joins that resolve ids and codes to labels.

A dimension is broadcast only behind a proven bound: the optimizer's size
estimate must be under a byte limit and a bounded count must show at most
``BROADCAST_MAX_ROWS`` rows. Otherwise the join is left to a shuffle join,
which adaptive query execution can still turn into a broadcast once it has
measured the side at run time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated dimension size considered for a broadcast.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

# Largest row count of a broadcast dimension (lookups carry a key and a few labels).
BROADCAST_MAX_ROWS = 1_000_000

# Largest dimension held as one map value, which is searched entry by entry.
MAP_MAX_ROWS = 1_000


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, if available."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return None
    return int(size) if isinstance(size, int) else int(str(size))


def is_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` is proven small enough to broadcast.

    Proof: the size estimate is at most ``limit`` and counting at most
    ``max_rows + 1`` rows finds no more than ``max_rows``. A large side is
    never counted, since its estimate already rules it out. Any filter or
    projection of a proven-small table is small too, so callers prove each
    input dimension once and pass the result to the lookups built on it.
    """
    size = estimated_bytes(df)
    if size is None or size > limit:
        return False
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, small: bool | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small (see :func:`is_small`).

    ``small`` passes an earlier proof about the table ``df`` was derived from.
    """
    if small is None:
        small = is_small(df)
    return F.broadcast(df) if small else df


def left_lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Column | str,
    dim_key: str,
    columns: Mapping[str, str],
    prefix: str,
    small: bool | None = None,
) -> DataFrame:
    """Left join ``dim`` on ``df[on] = dim[dim_key]`` and add ``columns``.

    ``columns`` maps an output name to a column of ``dim`` (or to an SQL
    expression over ``dim`` columns). Unmatched and NULL keys give NULLs; a
    key matching k dimension rows gives k rows, as a SQL left join does.
    """
    key = F.col(on) if isinstance(on, str) else on
    renamed = dim.select(
        F.col(dim_key).alias(f"{prefix}__key"),
        *[F.expr(expr).alias(f"{prefix}__{name}") for name, expr in columns.items()],
    )
    joined = df.join(small_side(renamed, small), key == F.col(f"{prefix}__key"), "left")
    for name in columns:
        joined = joined.withColumnRenamed(f"{prefix}__{name}", name)
    return joined.drop(f"{prefix}__key")


def multiply_by(
    df: DataFrame, dim: DataFrame, on: Column | str, dim_key: str, prefix: str, small: bool | None = None
) -> DataFrame:
    """Left join that adds no column: only multiplies rows by their match count."""
    key = F.col(on) if isinstance(on, str) else on
    keys = dim.select(F.col(dim_key).alias(f"{prefix}__key"))
    return df.join(small_side(keys, small), key == F.col(f"{prefix}__key"), "left").drop(f"{prefix}__key")


def labels_by_code(dim: DataFrame, dim_code: str, dim_label: str) -> DataFrame:
    """``code, labels``: the sorted labels of every code, so that a code listed twice keeps both."""
    labels = F.array_sort(F.collect_list(dim_label)).alias("labels")
    return dim.where(F.col(dim_code).isNotNull()).groupBy(F.col(dim_code).alias("code")).agg(labels)


def attach_labels(
    df: DataFrame,
    row_key: str,
    codes: str,
    dim: DataFrame,
    dim_code: str,
    dim_label: str,
    sep: str,
    out: str,
    few: bool | None = None,
) -> DataFrame:
    """``df`` plus column ``out``: the labels of the integer array ``codes`` joined by ``sep``, in array order.

    Unknown codes vanish and repeats stay; a code with several dimension rows
    gives all their labels. NULL, empty or wholly unmatched arrays give ``''``.

    A dimension of at most ``MAP_MAX_ROWS`` rows becomes a single map value, and the arrays are decoded in
    place: no row of ``df`` is copied or joined. ``few`` passes an earlier proof of that. A larger
    dimension is joined to the exploded codes, and the labels are joined back by ``row_key``.
    """
    labels = labels_by_code(dim, dim_code, dim_label)
    if is_small(dim, max_rows=MAP_MAX_ROWS) if few is None else few:
        known = labels.agg(F.map_from_entries(F.collect_list(F.struct("code", "labels")))).scalar()
        mapped = df.withColumn("__known", known)
        found = F.flatten(F.transform(codes, lambda c: F.coalesce(F.try_element_at("__known", c), F.array().cast("array<string>"))))
        return mapped.withColumn(out, F.coalesce(F.array_join(found, sep), F.lit(""))).drop("__known")
    exploded = df.select(row_key, F.posexplode(codes).alias("pos", "code"))
    matched = exploded.join(labels, "code").groupBy(row_key).agg(F.array_sort(F.collect_list(F.struct("pos", "labels"))).alias("found"))
    joined = matched.select(row_key, F.array_join(F.flatten("found.labels"), sep).alias(out))
    return df.join(joined, row_key, "left").withColumn(out, F.coalesce(F.col(out), F.lit("")))


def scalar_lookup(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    dim_key: str,
    dim_value: str,
    out: str,
    small: bool | None = None,
) -> DataFrame:
    """Single value of ``dim`` for ``df[on]``: NULL without a match, and the job
    fails when a key that occurs in ``df`` matches two or more dimension rows."""
    grouped = dim.groupBy(F.col(dim_key).alias(f"{out}__key")).agg(
        F.count(F.lit(1)).alias(f"{out}__n"), F.first(dim_value).alias(f"{out}__v")
    )
    joined = df.join(small_side(grouped, small), F.col(on) == F.col(f"{out}__key"), "left")
    value = F.when(
        F.col(f"{out}__n") > 1,
        F.raise_error(F.concat(F.lit(f"more than one value for {out}: "), F.col(on).cast("string"))),
    ).otherwise(F.col(f"{out}__v"))
    return joined.withColumn(out, value.cast("string")).drop(f"{out}__key", f"{out}__n", f"{out}__v")
