"""Hard negatives: rows of another label that score just below an anchor's positives.

All vectors are lifted onto a sphere by one more component, so a score (an inner
product) and a distance to the anchor fix each other, and a window of scores is a ring
of distances around the anchor. Rows are held in trees whose nodes divide them among
split points, each row going to the nearest one. A node stores how near and how far the rows
of every child lie from every split point. An anchor's distances to the split points
then rule out each child whose range can't meet the ring. Leaves compare in exact numbers.

The top node divides the whole table: its children are blocks of bounded size, each
searched by its own task for a bounded number of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import work_dir

SAMPLE_ROWS = 2_000
CELLS = 16
SPLITS = 8
LEAF_ROWS = 512
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4_096
EXACT = 2.0**53  # floats hold every integer up to this one


def spread(points: np.ndarray, most: int) -> np.ndarray:
    """Positions of up to ``most`` different points, each the farthest from those before it."""
    chosen, gap = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < most and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return np.array(chosen)


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Distance of every point to every one of ``to``."""
    gap = (points**2).sum(axis=1)[:, None] + (to**2).sum(axis=1) - 2 * points @ to.T
    return np.sqrt(np.maximum(gap, 0))


def lifted(vectors: np.ndarray, norm: float, as_query: bool = False) -> np.ndarray:
    """Vectors with one more component that gives all but the queries the length ``norm``."""
    rest = np.zeros(len(vectors)) if as_query else np.sqrt(np.maximum(norm**2 - (vectors.astype(float) ** 2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


@dataclass
class Ring:
    """The distances from each query at which a score lies between ``low`` and ``high``."""

    inner: np.ndarray
    outer: np.ndarray

    @classmethod
    def of(cls, queries: np.ndarray, low: np.ndarray, high: np.ndarray, norm: float) -> Ring:
        whole = (queries.astype(float) ** 2).sum(axis=1) + norm**2
        slack = 1e-6 * (1 + np.sqrt(whole))  # covers the rounding of distances
        return cls(np.sqrt(np.maximum(whole - 2.0 * high, 0)) - slack, np.sqrt(np.maximum(whole - 2.0 * low, 0)) + slack)

    def meets(self, away: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
        """Query by child: whether the ring can hold a row of the child, by every split point's range of it.

        ``away`` has each query's distance to each split point; ``nearest`` and ``farthest`` have
        the ranges, split point by child.
        """
        out = np.ones((len(away), nearest.shape[1]), bool)
        for split in range(len(nearest)):
            d = away[:, split, None]
            out &= (d + farthest[split] >= self.inner[:, None]) & (np.maximum(nearest[split] - d, d - farthest[split]) <= self.outer[:, None])
        return out


@dataclass
class Node:
    """Rows of a block, divided among split points unless they are few or all alike."""

    rows: np.ndarray
    splits: np.ndarray | None = None
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def grow(points: np.ndarray, rows: np.ndarray) -> Node:
    node = Node(rows)
    if len(rows) <= LEAF_ROWS:
        return node
    splits = points[rows[spread(points[rows], SPLITS)]]
    if len(splits) == 1:
        return node
    away = distances(points[rows], splits)
    cell = away.argmin(axis=1)
    parts = [np.flatnonzero(cell == i) for i in range(len(splits))]
    parts = [p for p in parts if len(p)]
    node.splits = splits
    node.nearest = np.column_stack([away[p].min(axis=0) for p in parts])
    node.farthest = np.column_stack([away[p].max(axis=0) for p in parts])
    node.children = [grow(points, rows[p]) for p in parts] if len(parts) > 1 else [Node(rows)]
    return node


@dataclass
class Rows:
    """Vectors with their labels, ids and row numbers."""

    vec: np.ndarray
    label: np.ndarray
    vec_id: np.ndarray
    row: np.ndarray


def best_in_block(queries: Rows, low: np.ndarray, high: np.ndarray, block: Rows, same_label: bool, k: int, norm: float) -> tuple:
    """Up to ``k`` highest scores within each query's window: query, position in the block and score.

    Only rows with the query's label count, or only the others. A query never finds its own row.
    """
    exact = float if norm**2 < EXACT else np.int64
    query_vec, block_vec = queries.vec.astype(exact), block.vec.astype(exact)
    points, asked = lifted(block.vec, norm), lifted(queries.vec, norm, as_query=True)
    low = low.copy()
    found = [np.zeros((3, 0), np.int64)]

    def cut(pairs: np.ndarray) -> np.ndarray:
        """The first ``k`` pairs of every query."""
        query, at, score = pairs
        pairs = pairs[:, np.lexsort((block.row[at], block.vec_id[at], -score, query))]
        starts = np.flatnonzero(np.diff(pairs[0], prepend=-1))
        rank = np.arange(pairs.shape[1]) - np.repeat(starts, np.diff(starts, append=pairs.shape[1]))
        return pairs[:, rank < k]

    def compare(q: np.ndarray, rows: np.ndarray) -> None:
        scores = query_vec[q] @ block_vec[rows].T
        fit = (scores >= low[q, None]) & (scores <= high[q, None])
        fit &= (queries.label[q, None] == block.label[rows]) == same_label
        fit &= queries.row[q, None] != block.row[rows]
        i, j = np.nonzero(fit)
        best = cut(np.stack([q[i], rows[j], scores[i, j].astype(np.int64)]))
        found.append(best)
        last = np.flatnonzero(np.bincount(best[0], minlength=len(low)) == k)  # k matches raise a window's lower end
        if len(last):
            ends = np.searchsorted(best[0], last, "right") - 1
            low[last] = np.maximum(low[last], best[2, ends])

    def visit(node: Node, q: np.ndarray) -> None:
        if not len(q):
            return
        if not node.children:
            for a in range(0, len(node.rows), LEAF_ROWS):
                compare(q, node.rows[a : a + LEAF_ROWS])
            return
        away = distances(asked[q], node.splits)
        for i in np.argsort(node.nearest.min(axis=0)):
            ring = Ring.of(queries.vec[q], low[q], high[q], norm)
            visit(node.children[i], q[ring.meets(away, node.nearest[:, [i]], node.farthest[:, [i]])[:, 0]])

    visit(grow(points, np.arange(len(points))), np.arange(len(low)))
    return cut(np.hstack(found))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of integers; short ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes, values = pc.list_value_length(column).to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


class SplitTable:
    """All rows, written under the split points of the top node, with the ranges of its children."""

    def __init__(self, rows: DataFrame, is_anchor: Column):
        spark = rows.sparkSession
        self.width, norm = rows.agg(F.max(F.size("vec")), F.max(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2))).first()
        if self.width is None:
            return
        if norm >= 2.0**63:
            raise ValueError("scores of these vectors do not fit a 64-bit integer")
        width, norm = self.width, float(np.sqrt(norm))
        self.norm = norm
        sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vec").toArrow()["vec"], width)
        points = lifted(sample, norm)
        self.splits = splits = points[spread(points, CELLS)]

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = distances(lifted(_matrix(batch.column(2), width), norm), splits)
                new = [pa.array(away.argmin(axis=1).astype(np.int32)), pa.array(list(away), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], ["vec_id", "label", "vec", "anchor", "cell", "away"])

        schema = "vec_id long, label long, vec array<long>, anchor boolean, cell int, away array<double>"
        placed = rows.select("vec_id", "label", "vec", F.coalesce(is_anchor, F.lit(False))).mapInArrow(place, schema)
        folder = work_dir(spark, "split")
        placed.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
        self.rows = spark.read.parquet(folder)
        ranges = [f(F.col("away")[i]) for f in (F.min, F.max) for i in range(len(splits))]
        cells = self.rows.groupBy("cell").agg(F.count("*"), F.count_if("anchor"), *ranges).collect()
        self.cells = np.array([c[0] for c in cells])
        self.parts = [max(1, -(-c[1] // BLOCK_ROWS)) for c in cells]
        self.anchors = sum(c[2] for c in cells)
        self.nearest, self.farthest = np.array([c[3:] for c in cells]).T.reshape(2, len(splits), len(cells))

    def search(self, queries: DataFrame, most_queries: int, same_label: bool, k: int) -> DataFrame:
        """The ``k`` best rows within the window of every query, ranked.

        ``queries`` has ``anchor`` and ``positive`` (structs of ``row, vec_id, score``), ``label``, ``vec`` and the
        window's ends ``low`` and ``high``. Adds ``match``, a struct like the other two, and ``rank``.
        """
        width, norm, splits, cells = self.width, self.norm, self.splits, self.cells
        nearest, farthest = self.nearest, self.farthest

        def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Cells of the top node that can hold a match."""
            for batch in batches:
                vec = _matrix(batch.column("vec"), width)
                ring = Ring.of(vec, batch.column("low").to_numpy(), batch.column("high").to_numpy(), norm)
                meets = ring.meets(distances(lifted(vec, norm, as_query=True), splits), nearest, farthest)
                aimed = pa.array([cells[m].astype(np.int32) for m in meets], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, aimed], [*batch.schema.names, "cells"])

        found_in = "anchor struct<row:long,vec_id:long,score:long>, positive struct<row:long,vec_id:long,score:long>"
        columns = ["anchor", "positive", "label", "vec", "low", "high"]
        aimed = queries.select(*columns).mapInArrow(aim, f"{found_in}, label long, vec array<long>, low long, high long, cells array<int>")
        parts = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(cells, self.parts) for x in pair]), F.col("cell"))
        shares = max(1, -(-most_queries // BLOCK_ANCHORS))
        share = F.pmod(F.xxhash64("anchor.row", "positive.row"), F.lit(shares)).cast("int")
        aimed = aimed.select("*", share.alias("share"), F.explode("cells").alias("cell")).drop("cells")
        aimed = aimed.select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
        part = F.pmod(F.xxhash64("row"), parts).cast("int").alias("part")
        data = self.rows.select("row", "vec_id", "label", "vec", "cell", part, F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))

        def rows_of(table: pa.Table, ids: pa.Table) -> Rows:
            return Rows(_matrix(table["vec"], width), *[c.to_numpy() for c in (table["label"], ids["vec_id"], ids["row"])])

        def find(asked: pa.Table, block: pa.Table) -> pa.Table:
            query = at = score = np.zeros(0, np.int64)
            if len(asked) and len(block):
                anchors = pa.Table.from_struct_array(asked["anchor"])
                low, high = asked["low"].to_numpy(), asked["high"].to_numpy()
                query, at, score = best_in_block(rows_of(asked, anchors), low, high, rows_of(block, block), same_label, k, norm)
            hit = block.select(["row", "vec_id"]).take(pa.array(at)).append_column("score", pa.array(score))
            return asked.select(["anchor", "positive"]).take(pa.array(query)).append_column("match", hit.to_struct_array())

        by = ("cell", "part", "share")
        found = aimed.groupBy(*by).cogroup(data.groupBy(*by)).applyInArrow(find, f"{found_in}, match struct<row:long,vec_id:long,score:long>")
        order = Window.partitionBy("anchor.row", "positive.row").orderBy(F.desc("match.score"), "match.vec_id", "match.row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that score a little lower.

    ``vectors`` has ``vec_id``, ``label`` and an integer array ``vec``. A row's score is its inner product
    with the anchor. An anchor's positives are the ``positives`` other rows of its label with the highest
    scores. Its hard negatives for one of them are the ``negatives`` highest-scoring rows of other labels
    with at least ``least_percent`` percent of the positive's score and no more than all of it. Equal scores go to the smaller
    ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null id, label or vector take no part, and missing trailing components count as
    zero. Rows that share an id are rows of their own: each can be an anchor, a positive of the other
    and a negative. A positive with a negative score has no window, hence no negatives.
    """
    rows = vectors.where("vec_id is not null and label is not null and size(vec) > 0").select("vec_id", F.col("label").cast("long"), "vec")
    table = SplitTable(rows, is_anchor)
    if table.width is None:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return rows.sparkSession.createDataFrame([], schema)
    anchor = F.struct("row", "vec_id", F.lit(0).cast("long").alias("score")).alias("anchor")
    anchors = table.rows.where("anchor").select(anchor, "label", "vec")
    any_score = [F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")]
    nearest = table.search(anchors.select("*", F.col("anchor").alias("positive"), *any_score), table.anchors, True, positives)
    nearest = nearest.select(F.col("anchor.row").alias("anchor_row"), F.col("match").alias("positive"))
    score, low = F.col("positive.score"), F.expr(f"(cast(positive.score as decimal(20)) * {int(least_percent)} + 99) div 100")
    windows = anchors.join(nearest.where(score >= 0), F.col("anchor.row") == F.col("anchor_row"))
    windows = windows.select("anchor", "positive", "label", "vec", low.alias("low"), score.alias("high"))
    found = table.search(windows, table.anchors * positives, False, negatives)
    return found.select(
        F.col("anchor.vec_id").alias("anchor_id"),
        F.col("positive.vec_id").alias("positive_id"),
        "rank",
        F.col("match.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("match.score").alias("negative_score"),
    )
