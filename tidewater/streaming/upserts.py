"""Keep curated tables current from raw tables read as streams.

A raw table is read with Structured Streaming; each micro-batch is decoded
by the same functions as the batch jobs and merged into the target inside
``foreachBatch``. Progress is checkpointed, and every merge is idempotent:
upserts replace rows by key (or keep the greatest version per key), and the
append-only log writes each micro-batch to its own folder in overwrite mode.
A micro-batch replayed after a restart therefore changes nothing, so a stop
and restart gives the same final table with no row lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.sinks.tables import read_bucketed, upsert_bucketed

Decode = Callable[[DataFrame], DataFrame]


def _source(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files or a single file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A file stream lists a folder or a glob; a one-character class turns
        # the single file into a glob that matches only itself.
        path = path[: -len(".parquet")] + "[.]parquet"
    return reader.parquet(path)


def _decoded_schema(spark: SparkSession, path: str, decode: Decode) -> T.StructType:
    empty = spark.createDataFrame([], spark.read.parquet(path).schema)
    return decode(empty).schema


def stream_upsert(
    spark: SparkSession,
    source_path: str,
    decode: Decode,
    target_root: str,
    checkpoint: str,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Consume everything available at ``source_path`` and upsert it into ``target_root``.

    Each micro-batch is decoded and merged by ``keys``; with ``order`` the
    greatest order tuple wins per key, so the result does not depend on how
    the input is split into micro-batches. The target is partitioned by a hash of
    the key, so a micro-batch rewrites only the buckets it touches (see
    :func:`~tidewater.sinks.tables.upsert_bucketed` for ``buckets``). Returns the target table.
    """
    schema = _decoded_schema(spark, source_path, decode)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_bucketed(decode(batch), target_root, keys, buckets, order)

    query = (
        _source(spark, source_path, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_bucketed(spark, target_root, schema)


def stream_append(
    spark: SparkSession,
    source_path: str,
    decode: Decode,
    target_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume everything available at ``source_path`` and append it to an append-only log.

    Every micro-batch is written to ``<target_root>/batch=<id>`` in overwrite
    mode, so a batch replayed after a restart replaces its own output
    instead of adding it twice. Returns the whole log.
    """
    schema = _decoded_schema(spark, source_path, decode)

    def write(batch: DataFrame, batch_id: int) -> None:
        decode(batch).write.mode("overwrite").parquet(f"{target_root}/batch={batch_id}")

    query = (
        _source(spark, source_path, max_files_per_trigger)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_log(spark, target_root, schema)


def read_log(spark: SparkSession, target_root: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs of an append-only log (empty when none was written)."""
    try:
        return spark.read.schema(schema).parquet(f"{target_root}/batch=*").select(*schema.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


__all__ = ["stream_upsert", "stream_append", "read_log"]
