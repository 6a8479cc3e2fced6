"""Exact k-means over integer vectors with a table of distances to fixed pivots.

The starting centroids are the pivots. Each vector's distances to them are
computed once and stored with it. In every round the triangle inequality turns the
stored distances into a lower bound for each centroid: |d(x, p) - d(c, p)| is at most
d(x, c) for every pivot p. The centroid with the least bound is measured first, and
only those whose bound doesn't exceed that distance are measured as well, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_dir

# Components up to this size keep squared distances of 64 components within a long.
LARGEST = 1 << 27


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long integer arrays as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points to one centre."""
    away = points - centre
    return np.einsum("ij,ij->i", away, away)


def assign(points: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every point (the smaller one of equals) and the squared distance."""
    between = np.sqrt([squared(pivots, c) for c in centroids])  # centroid by pivot
    bound = np.zeros((len(points), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - between[None, :, p]), out=bound)
    first = bound.argmin(axis=1)
    cluster, best = first.copy(), np.zeros(len(points), np.int64)
    for c, centroid in enumerate(centroids):
        own = first == c
        best[own] = squared(points[own], centroid)
    reach = np.sqrt(best) * (1 + 1e-9) + 1e-6  # covers the rounding of the roots
    for c, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, c] <= reach) & (first != c))
        found = squared(points[left], centroid)
        nearer = (found < best[left]) | ((found == best[left]) & (c < cluster[left]))
        best[left[nearer]], cluster[left[nearer]] = found[nearer], c
    return cluster, best


def k_means(vectors: DataFrame, start_order: Column, k: int = 8, rounds: int = 10) -> DataFrame:
    """Cluster integer vectors around ``k`` centroids in a fixed number of rounds.

    ``vectors`` has ``vec_id`` and ``vec``, arrays of one common length with components
    of at most 2**27; a larger one or another length fails the job. The rows that come first by ``start_order``
    (equal ones by their vector) are the starting centroids; rows where it is null start
    none, and with fewer than ``k`` others there are fewer clusters. A round assigns every
    vector to the nearest centroid and then replaces each non-empty centroid by the
    floor of its vectors' mean. Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid`` by one more assignment, with squared distances. Rows with a null vector take no
    part; rows with an equal or null ``vec_id`` are vectors of their own. No vector gives no row.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    rows = vectors.where("vec is not null").select("vec_id", F.col("vec").cast("array<long>").alias("vec"), start_order.alias("place"))
    first = rows.where("place is not null").orderBy("place", "vec").limit(k).select("vec").collect()
    if not first:
        return spark.createDataFrame([], schema)
    pivots = np.array([r["vec"] for r in first], np.int64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1))
            if len(points) and (points.shape[1] != pivots.shape[1] or np.abs(points).max(initial=0) > LARGEST):
                raise ValueError("vectors must have one length and components of at most 2**27")
            to_pivots = np.sqrt([squared(points, p) for p in pivots]).T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(to_pivots), pa.list_(pa.float64()))], ["vec_id", "vec", "to_pivots"])

    folder = work_dir(spark, "pivots")
    rows.select("vec_id", "vec").mapInArrow(measure, "vec_id long, vec array<long>, to_pivots array<double>").write.parquet(folder)
    table = spark.read.parquet(folder)

    def totals(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors, summed distance and summed components of every cluster."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), 2 + centroids.shape[1]), np.int64)
            for batch in batches:
                points = matrix(batch.column(0))
                cluster, distance = assign(points, matrix(batch.column(1)), pivots, centroids)
                np.add.at(sums, cluster, np.column_stack([np.ones_like(distance), distance, points]))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(list(sums))], ["cluster", "sums"])

        parts = table.select("vec", "to_pivots").mapInArrow(add, "cluster int, sums array<long>")
        summed = F.array(*[F.sum(F.col("sums")[i]) for i in range(2 + centroids.shape[1])])
        found = np.array([r["sums"] for r in parts.groupBy("cluster").agg(summed.alias("sums")).orderBy("cluster").collect()], np.int64)
        return found[:, 0], found[:, 1], found[:, 2:]

    centroids = pivots
    for _ in range(rounds):
        count, _, sums = totals(centroids)
        centroids = np.where(count[:, None] > 0, sums // np.maximum(count, 1)[:, None], centroids)
    inertia = totals(centroids)[1]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = assign(matrix(batch.column(1)), matrix(batch.column(2)), pivots, centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    labelled = table.mapInArrow(label, "vec_id long, cluster int, distance long")
    at = F.col("cluster") + 1
    return labelled.select(
        "*",
        F.element_at(F.lit([int(i) for i in inertia]).cast("array<long>"), at).alias("cluster_inertia"),
        F.lit(int(inertia.sum())).cast("long").alias("inertia"),
        F.element_at(F.array(*[F.array(*[F.lit(int(x)).cast("long") for x in c]) for c in centroids]), at).alias("centroid"),
    )


def centroid_digest(centroid: Column) -> Column:
    """Checksum of a centroid: SHA-256 of its components as decimal numbers joined by commas."""
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)
