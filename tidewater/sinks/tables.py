"""Path-based table sinks with stage-and-swap publishing.

A published table is a folder of committed versions ``<root>/v=<n>``. A
write goes to a new version folder; Spark's output committer writes the
``_SUCCESS`` marker only after every task has committed, and readers use the
highest version that has the marker. A failed or interrupted write therefore
never changes what readers see, and a rerun simply writes the next version.
Older versions are retained for readers still using them; removing them is
an operational task outside the library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.json import whole
from tidewater.operators.ordering import latest_per_key
from tidewater.operators.projection import STORED
from tidewater.session import work_dir

_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, jpath = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_VERSION_PREFIX):
            try:
                out.append(int(name[len(_VERSION_PREFIX):]))
            except ValueError:
                continue
    return sorted(out)


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_VERSION_PREFIX}{version:08d}"


def _committed(spark: SparkSession, path: str) -> bool:
    fs, _ = _fs(spark, path)
    return bool(fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")))


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest committed version of the table at ``root``, if any."""
    for version in reversed(_versions(spark, root)):
        path = _version_path(root, version)
        if _committed(spark, path):
            return path
    return None


def read_current(spark: SparkSession, root: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The latest committed version of the table at ``root``.

    Without a committed version this is an empty table of ``schema``, or
    ``None`` when no schema is given.
    """
    path = current_version(spark, root)
    if path is not None:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if schema is None:
        return None
    return spark.createDataFrame([], schema)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its folder."""
    spark = df.sparkSession
    versions = _versions(spark, root)
    path = _version_path(root, (versions[-1] + 1) if versions else 1)
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Replace the table's rows with ``df`` (created when absent); return the new rows.

    An empty batch publishes an empty table with the batch's schema.
    """
    path = write_version(df, root)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def land_envelopes(envelopes: DataFrame, root: str) -> tuple[DataFrame, int]:
    """Replace a raw table with ``envelopes``; return the new rows and their number.

    Each content is also stored parsed, in the column ``document``, so the models built
    from the table never parse it. Content that is not one JSON document fails the load, which leaves the
    table as it was. The rows are counted while they are written.
    """
    written = Observation()
    stored = envelopes.select("id", "success", "content", whole(F.col("content")).alias(STORED))
    table = replace_table(stored.observe(written, F.count(F.lit(1)).alias("rows")), root)
    return table, written.get["rows"]


def append_table(df: DataFrame, root: str) -> DataFrame:
    """Append ``df`` to the table (created when absent), keeping earlier rows and repeats.

    The appended files appear when the write job commits; an empty batch
    changes nothing.
    """
    spark = df.sparkSession
    path = current_version(spark, root)
    if path is None:
        path = write_version(df, root)
    else:
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def merge_batch(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
    touch_column: str | None = None,
    touch_time: Column | None = None,
) -> DataFrame:
    """The table after upserting ``batch`` into ``target`` by ``keys``.

    Without ``order`` the batch wins: target rows whose key occurs in the
    batch are replaced, other target rows stay, and source deletions never
    propagate. NULL keys never match, so such rows are kept and appended.
    With ``order`` the row with the greatest order tuple wins per key, which
    makes the merge independent of how batches are split or ordered.
    With ``touch_column`` a batch row that replaces an existing row gets
    ``touch_time``; a first insert gets NULL and untouched rows keep theirs.
    """
    keys = list(keys)
    if order is not None:
        merged = latest_per_key(target.unionByName(batch), keys, order)
        return merged.select(*target.columns)
    batch_keys = batch.select(*keys).distinct()
    kept = target.join(batch_keys, keys, "left_anti")
    if touch_column is None:
        return kept.unionByName(batch.select(*target.columns))
    matched = target.select(*keys).distinct().withColumn("__hit", F.lit(True))
    stamped = batch.join(matched, keys, "left").withColumn(
        touch_column, F.when(F.col("__hit"), touch_time).cast(target.schema[touch_column].dataType)
    ).drop("__hit")
    return kept.unionByName(stamped.select(*target.columns))


def upsert_table(
    batch: DataFrame,
    root: str,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``batch`` into the table at ``root`` and publish the result as a new version.

    The merged table is staged as a new version and swapped in only once its
    write has committed. Replaying a batch, or loading an empty one, leaves
    the table's rows unchanged.
    """
    spark = batch.sparkSession
    target = read_current(spark, root, batch.schema)
    merged = merge_batch(target, batch, keys, order)
    path = write_version(merged, root)
    return spark.read.schema(batch.schema).parquet(path)


# Rows per file of a clustered table, and the least number of files it is divided into.
ROWS_PER_FILE = 1_000_000
LEAST_FILES = 16


def clustered_write(
    df: DataFrame,
    root: str,
    cluster_by: Sequence[str],
    files: int | None = None,
) -> DataFrame:
    """Write ``df`` laid out for selective reads on any of ``cluster_by``; return the written table.

    The columns before the last one (numbers, dates or times) are divided into
    bands of about equal row counts, and rows are range-partitioned by band first
    and by the last column within it. With two columns and n files, a filter on
    either one then reads about the square root of n files: the Parquet min/max
    statistics let it skip the others. A hot value spans several files because the
    ranges also split on the later columns. The leading column gets a Parquet
    bloom filter too, so an equality lookup skips row groups whose range merely
    spans the value. Without ``files``, their number follows the row count. The rows are first written
    aside, so they are computed once.
    """
    spark = df.sparkSession
    *leading, last = cluster_by
    aside, written = work_dir(spark, "clustering"), Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(aside)
    df = spark.read.schema(df.schema).parquet(aside)
    n = files or max(LEAST_FILES, -(-written.get["rows"] // ROWS_PER_FILE))
    bands = max(1, round(n ** (1 / len(cluster_by))))
    order = [F.col(last).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in leading]]
    if leading and bands > 1:
        shares = [i / bands for i in range(1, bands)]
        bounds = df.agg(*[F.percentile_approx(c, shares, 10 * bands).alias(c) for c in leading]).first()
        order = [_band(F.col(c), bounds[c] or []).asc() for c in leading] + order
    laid_out = df.repartitionByRange(n, *order).sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in cluster_by])
    versions = _versions(spark, root)
    path = _version_path(root, (versions[-1] + 1) if versions else 1)
    (
        laid_out.write.option(f"parquet.bloom.filter.enabled#{cluster_by[0]}", "true")
        .mode("errorifexists")
        .parquet(path)
    )
    return spark.read.schema(df.schema).parquet(path)


def _band(value: Column, bounds: list) -> Column:
    """Number of the ascending ``bounds`` below ``value``; null counts as above all."""
    below = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < value)) if bounds else F.lit(0)
    return F.when(value.isNull(), len(bounds)).otherwise(below)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Replace the rows of an existing relational table in batches.

    The table is truncated rather than dropped, so its definition (types,
    keys, grants) is kept; rows are inserted ``batch_size`` at a time by
    each partition.
    """
    props = {"truncate": "true", "batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=props)


# Upserted tables are ordinary Parquet tables, partitioned by a hash of their key. The
# partition column names the number of buckets, for example ``bucket_of_8``.
BUCKET = "bucket_of_"
LEAST_BUCKETS = 8
ROWS_PER_BUCKET = 500_000  # in the first batch, which leaves each bucket room to grow


def _stored(spark: SparkSession, root: str) -> DataFrame | None:
    """The partitioned table at ``root``, bucket column included, if there is one."""
    fs, path = _fs(spark, root)
    return spark.read.parquet(root) if fs.exists(path) and fs.listStatus(path) else None


def _bucket_column(table: DataFrame) -> str:
    return next(c for c in table.columns if c.startswith(BUCKET))


def read_bucketed(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current rows of the upserted table at ``root`` (empty when there is none)."""
    if _stored(spark, root) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*[f.name for f in schema])


def upsert_bucketed(
    batch: DataFrame, root: str, keys: Sequence[str], buckets: int | None = None, order: Sequence[str] | None = None
) -> DataFrame:
    """Upsert ``batch`` into the partitioned table at ``root``, rewriting only the buckets it touches.

    The merge rules are those of :func:`merge_batch`. The batch and the merged buckets
    are first written aside, so the batch is computed once and a failure before the last
    step leaves the table as it was. The merged buckets then replace the table's own by Spark's
    dynamic partition overwrite. ``buckets`` is the number of buckets of a new table, by default chosen by the size
    of its first batch; an existing table keeps its number. Returns the current table.
    """
    spark, keys = batch.sparkSession, list(keys)
    stage = work_dir(spark, "upsert")
    counted = Observation()
    batch.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(f"{stage}/batch")
    rows = counted.get["rows"]
    if not rows:
        return read_bucketed(spark, root, batch.schema)
    stored = _stored(spark, root)
    bucket = _bucket_column(stored) if stored is not None else f"{BUCKET}{buckets or max(LEAST_BUCKETS, rows // ROWS_PER_BUCKET)}"
    number = F.pmod(F.xxhash64(*keys), F.lit(int(bucket.removeprefix(BUCKET)))).cast("int")
    merged = staged = spark.read.schema(batch.schema).parquet(f"{stage}/batch").withColumn(bucket, number)
    if stored is not None:
        touched = [r[0] for r in staged.select(bucket).distinct().collect()]  # at most one row per bucket
        merged = merge_batch(stored.where(F.col(bucket).isin(touched)).select(*staged.columns), staged, keys, order)
    elif order is not None:
        merged = latest_per_key(staged, keys, order).select(*staged.columns)
    # Rebalancing on the bucket groups the rows of each folder, and splits a large bucket over several tasks.
    merged.hint("rebalance", bucket).write.parquet(f"{stage}/merged")
    ready = spark.read.parquet(f"{stage}/merged")
    ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(bucket).parquet(root)
    return read_bucketed(spark, root, batch.schema)


def materialize(df: DataFrame, name: str, kind: str = "view", root: str | None = None) -> DataFrame:
    """Publish a model as a temporary view (re-planned on every read) or a rebuilt table.

    ``kind`` is ``view`` or ``table``; a table is written as a new version
    under ``root`` and also registered as a view of that version.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or root is None:
        raise ValueError(f"unsupported materialisation {kind!r} (a table needs a root)")
    table = replace_table(df, root)
    table.createOrReplaceTempView(name)
    return table
