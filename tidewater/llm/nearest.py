"""Exact top-k search by inner product with trees over queries and data alike.

A cover tree holds vectors under centres whose covering radius shrinks from level
to level. Its top level is shared: centres picked from a sample divide all rows
into cells, and cells into blocks of bounded size. Each block is one task, which
grows the tree further down, does the same for the queries that reach it, and
walks both together: a pair of nodes is dropped when even the closest position
that the radii allow can't beat the worst k-th score in the query node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import work_dir

SAMPLE_ROWS = 2_000
CELLS = 48
BLOCK_ROWS = 8_192
LEAF_ROWS = 256
FANOUT = 12
NO_SCORE = np.iinfo(np.int64).min


def centres(points: np.ndarray, most: int) -> np.ndarray:
    """Positions of up to ``most`` points, each the farthest from those before it."""
    chosen = [0]
    gap = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < most and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return np.array(chosen)


def nearest_centre(points: np.ndarray, middle: np.ndarray) -> np.ndarray:
    return ((middle**2).sum(axis=1) - 2 * points @ middle.T).argmin(axis=1)


@dataclass
class Node:
    """Rows under a centre, all within ``radius`` of it."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, centre: int = 0) -> Node:
    """Tree over ``points``; a node is divided among centres as far apart as possible until it is small."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    node = Node(rows, points[centre], float(np.linalg.norm(own - points[centre], axis=1).max()))
    if len(rows) > LEAF_ROWS and node.radius > 0:
        chosen = rows[centres(own, FANOUT)]
        cell = nearest_centre(own, points[chosen])
        node.children = [cover_tree(points, rows[cell == i], int(c)) for i, c in enumerate(chosen) if (cell == i).any()]
    return node


class BlockSearch:
    """Best ``k`` rows of one block for every query, found by walking both trees."""

    def __init__(self, queries: np.ndarray, query_rows: np.ndarray, floor: np.ndarray, data: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
        self.query_rows, self.rows, self.ids, self.k = query_rows, rows, ids, k
        self.floor = floor.astype(np.float64)  # a k-th score already known to be reached
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.exact = (queries, data)
        queries, data = queries.astype(np.float64), data.astype(np.float64)
        # Products of floats are exact below this size, and faster than those of integers.
        if np.linalg.norm(queries, axis=1).max() * np.linalg.norm(data, axis=1).max() < 2**52:
            self.exact = (queries, data)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.walk(cover_tree(queries), cover_tree(data))

    def bound(self, q: Node, d: Node) -> float:
        """Highest inner product that vectors within the two radii can have."""
        return float(q.centre @ d.centre + q.radius * np.linalg.norm(d.centre) + d.radius * np.linalg.norm(q.centre) + q.radius * d.radius)

    def walk(self, q: Node, d: Node) -> None:
        worst = np.maximum(np.where(self.scores[q.rows, -1] == NO_SCORE, -np.inf, self.scores[q.rows, -1]), self.floor[q.rows]).min()
        if self.bound(q, d) < worst - 1e-6 * abs(worst):
            return
        if not q.children and not d.children:
            self.compare(q.rows, d.rows)
        elif d.children and (not q.children or len(d.rows) >= len(q.rows)):
            for child in sorted(d.children, key=lambda n: -self.bound(q, n)):
                self.walk(q, child)
        else:
            for child in q.children:
                self.walk(child, d)

    def compare(self, q: np.ndarray, d: np.ndarray) -> None:
        """Scores of all pairs of two leaves; equal scores go to the smaller id."""
        scores = (self.exact[0][q] @ self.exact[1][d].T).astype(np.int64)
        ids = np.broadcast_to(self.ids[d], scores.shape)
        scores[self.rows[d] == self.query_rows[q, None]] = NO_SCORE
        scores, ids = np.hstack([self.scores[q], scores]), np.hstack([self.found[q], ids])
        order = np.lexsort((ids, ~scores), axis=1)[:, : self.k]
        self.scores[q], self.found[q] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type = np.float64) -> np.ndarray:
    """Vectors as rows of numbers; short ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    out = np.zeros((len(sizes), width), kind)
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that meets ``is_query``.

    ``vectors`` has ``vec_id`` and an integer array ``vec``. Returns ``query_id, rank,
    vec_id, score``; equal scores go to the smaller id, a row is no match for
    itself, and with fewer than ``k`` others all are returned. Rows without id or
    vector take no part, and missing trailing components count as zero. Rows that
    share an id are queries and matches of their own.
    """
    sc = vectors.sparkSession.sparkContext
    folder = work_dir(vectors.sparkSession, "vectors")
    rows = vectors.where("vec_id is not null and size(vec) > 0").select("vec_id", "vec", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = vectors.sparkSession.read.parquet(folder)
    width = rows.agg(F.max(F.size("vec"))).first()[0]
    schema = "query_id long, rank int, vec_id long, score long"
    if width is None:
        return rows.sparkSession.createDataFrame([], schema)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vec_id", "vec").toArrow()
    known, known_ids = _matrix(sample["vec"], width), sample["vec_id"].to_numpy()
    middle = known[centres(known, CELLS)]
    shared = sc.broadcast((known, known_ids, middle))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle = shared.value[2]
        for batch in batches:
            points = _matrix(batch.column(1), width)
            cell = nearest_centre(points, middle)
            away = np.linalg.norm(points - middle[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away)], ["vec_id", "vec", "row", "cell", "away"])

    placed = rows.select("vec_id", "vec", "row").mapInArrow(place, "vec_id long, vec array<long>, row long, cell int, away double")
    cells = placed.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect()
    radius = np.full(len(middle), -1.0)
    parts = np.ones(len(middle), np.int64)
    for c in cells:
        radius[c["cell"]], parts[c["cell"]] = c["radius"], -(-c["n"] // BLOCK_ROWS)

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells that may hold a match, and a k-th score that the sample already reaches."""
        known, known_ids, middle = shared.value
        for batch in batches:
            points = _matrix(batch.column(1), width)
            scores = np.where(known_ids[None, :] == batch.column(0).to_numpy()[:, None], -np.inf, points @ known.T)
            floor = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(points), -np.inf)
            bounds = points @ middle.T + np.linalg.norm(points, axis=1)[:, None] * radius
            reach = (radius >= 0) & (bounds >= (floor - 1e-6 * np.abs(np.where(np.isfinite(floor), floor, 0)))[:, None])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(floor), pa.array([np.flatnonzero(r).astype(np.int32) for r in reach], pa.list_(pa.int32()))],
                ["vec_id", "vec", "row", "floor", "cells"],
            )

    blocks_of = F.element_at(F.array(*[F.lit(int(p)) for p in parts]), F.col("cell") + 1)
    data = placed.select("vec_id", "vec", "row", "cell", F.pmod(F.xxhash64("row"), blocks_of).cast("int").alias("part"))
    aimed = rows.where("is_query").select("vec_id", "vec", "row").mapInArrow(aim, "vec_id long, vec array<long>, row long, floor double, cells array<int>")
    aimed = aimed.select("vec_id", "vec", "row", "floor", F.explode("cells").alias("cell"))
    aimed = aimed.select("*", F.explode(F.sequence(F.lit(0), blocks_of.cast("int") - 1)).alias("part"))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        out = {name: np.zeros(0, np.int64) for name in ("row", "query_id", "vec_id", "score")}
        if len(queries) and len(block):
            own, ids = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
            points, others = _matrix(queries["vec"], width, np.int64), _matrix(block["vec"], width, np.int64)
            found = BlockSearch(points, own, queries["floor"].to_numpy(), others, block["row"].to_numpy(), block["vec_id"].to_numpy(), k)
            some = found.scores != NO_SCORE
            n = some.sum(axis=1)
            out = {"row": np.repeat(own, n), "query_id": np.repeat(ids, n), "vec_id": found.found[some], "score": found.scores[some]}
        return pa.table(out)

    by = ("cell", "part")
    matches = aimed.groupBy(*by).cogroup(data.groupBy(*by)).applyInArrow(search, "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
