"""Order-dependent operators, written so that no step collects a whole table
or group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def dense_row_number(df: DataFrame, mono_col: str, out: str) -> DataFrame:
    """Turn ``monotonically_increasing_id`` values into dense 0-based row numbers.

    Row numbers follow partition order, then the order within each partition. The
    table is written to the shared folder first: a sort that ran again for the
    counts could draw other partition bounds than the one for the rows. Only one count per input partition is aggregated and broadcast, so the
    broadcast side is bounded by the number of partitions, not by the data.
    """
    path = work_dir(df.sparkSession, "ordered")
    df.write.parquet(path)
    df = df.sparkSession.read.parquet(path)
    pid = F.shiftright(F.col(mono_col), _LOCAL_BITS)
    local = F.col(mono_col) - F.shiftleft(pid, _LOCAL_BITS)
    tagged = df.withColumn("__pid", pid).withColumn("__local", local)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    start = F.coalesce(
        F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = counts.select("__pid", start.alias("__start"))
    return (
        tagged.join(F.broadcast(offsets), "__pid")
        .withColumn(out, F.col("__start") + F.col("__local"))
        .drop("__pid", "__local", "__start", mono_col)
    )


def prefix_offsets(
    df: DataFrame,
    part_cols: Sequence[str],
    order_col: str,
    size_col: str,
    out: str = "offset",
    block: int = 4096,
    all_of: str | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``size_col`` over earlier rows of the same group.

    A two-level prefix sum: rows are bucketed into blocks of ``block``
    consecutive ``order_col`` values, block totals are summed across blocks,
    and rows are summed within their block. No window ever holds more than
    one block of one group, so a very large group still spreads over tasks.
    With ``all_of`` (a boolean column) the result also gets ``<all_of>_all``:
    whether the column is true on every row of the group, computed in the
    same pass as the block totals.
    """
    parts = list(part_cols)
    b = F.floor(F.col(order_col) / F.lit(block)).alias("__block")
    with_block = df.withColumn("__block", b)
    aggs = [F.sum(size_col).alias("__bsum")]
    if all_of:
        aggs.append(F.bool_and(F.coalesce(F.col(all_of), F.lit(False))).alias("__ball"))
    totals = with_block.groupBy(*parts, "__block").agg(*aggs)
    before_block = F.coalesce(
        F.sum("__bsum").over(
            Window.partitionBy(*parts).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    block_cols = [*parts, "__block", before_block.alias("__bstart")]
    if all_of:
        block_cols.append(F.bool_and("__ball").over(Window.partitionBy(*parts)).alias(f"{all_of}_all"))
    block_start = totals.select(*block_cols)
    within = F.coalesce(
        F.sum(size_col).over(
            Window.partitionBy(*parts, "__block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    return (
        with_block.withColumn("__within", within)
        .join(block_start, [*parts, "__block"])
        .withColumn(out, (F.col("__bstart") + F.col("__within")).cast("long"))
        .drop("__block", "__within", "__bstart")
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    A ``max_by`` aggregate, combined map-side before the shuffle, so each key
    moves at most one row per input partition.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order_cols)).alias("__row")
    )
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value; which copy survives among differing ones is arbitrary."""
    return df.dropDuplicates(list(keys))


# Pages whose end lies within this many rows are read with a bounded top-k;
# deeper pages number the sorted table instead.
TOP_K_PAGE_LIMIT = 100_000


def ordered_page(df: DataFrame, order_col: str, offset: int, size: int) -> DataFrame:
    """Rows ``offset+1`` .. ``offset+size`` of ``df`` ordered by ``order_col``, NULLs last.

    Shallow pages use a top-k that keeps at most ``offset + size`` rows per
    partition. Deep pages range-sort the table and number rows densely, so no
    task ever holds more than its own partition.
    """
    ordered = df.orderBy(F.col(order_col).asc_nulls_last())
    if offset + size <= TOP_K_PAGE_LIMIT:
        return ordered.offset(offset).limit(size)
    numbered = dense_row_number(ordered.withColumn("__mono", F.monotonically_increasing_id()), "__mono", "__rn")
    return numbered.where((F.col("__rn") >= offset) & (F.col("__rn") < offset + size)).drop("__rn")
