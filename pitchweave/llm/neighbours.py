"""Nearest neighbours by inner product, with a vantage-point tree for each shard of vectors.

Inner products become distances when every vector gets one more component that brings all
to the same length: the largest product then belongs to the nearest point. A tree node
splits its points by their distance from a vantage point. By the triangle inequality, a
search may skip the side on which no point can be nearer than the best found so far.
``slack`` relaxes this: a side is skipped even if it might hold a point that is nearer,
but by less than its share of the distance. With a slack of one the search is exact.

A shard is a block of rows as they are stored, so building the trees shuffles nothing.
Queries are packed into blocks, too, and each block meets each tree once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchweave.llm.store import saved

SHARD_ROWS, QUERY_ROWS, LEAF = 8192, 1024, 256


class VantageTree:
    """Distinct points with their ids; ``keep`` is the number of ids of equal points that a search may need."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float, keep: int) -> None:
        order = np.argsort(ids, kind="stable")
        self.vectors, point = np.unique(vectors[order], axis=0, return_inverse=True)
        by_point = np.argsort(point.ravel(), kind="stable")
        first = np.searchsorted(point.ravel()[by_point], np.arange(len(self.vectors) + 1))
        ids = ids[order][by_point]
        rest = np.sqrt(np.maximum(length**2 - (self.vectors.astype(float) ** 2).sum(1), 0))
        self.points = np.column_stack([self.vectors, rest])
        place = np.arange(len(self.points))
        self.root = self._split(place, 0, len(place))
        self.points, self.vectors = self.points[place], self.vectors[place]
        self.ids = [ids[first[p] : min(first[p + 1], first[p] + keep)] for p in place]

    def _split(self, place: np.ndarray, a: int, b: int) -> tuple:
        if b - a <= LEAF:
            return (a, b)
        vantage = self.points[place[a]]
        distance = np.sqrt(((self.points[place[a:b]] - vantage) ** 2).sum(1))
        order = np.argsort(distance, kind="stable")
        place[a:b] = place[a:b][order]
        middle = (b - a) // 2
        return vantage, distance[order[middle]], self._split(place, a, a + middle), self._split(place, a + middle, b)

    def search(self, queries: np.ndarray, k: int, slack: float) -> np.ndarray:
        """The places of the ``k`` nearest points found for each query; -1 where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries))])
        nearest = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)

        def visit(node: tuple, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if len(node) == 2:
                here = self.points[node[0] : node[1]]
                square = (queries[rows] ** 2).sum(1)[:, None] + (here**2).sum(1) - 2 * queries[rows] @ here.T
                distance = np.column_stack([nearest[rows], np.sqrt(np.maximum(square, 0))])
                places = np.column_stack([found[rows], np.broadcast_to(np.arange(*node), square.shape)])
                best = np.argpartition(distance, k - 1, axis=1)[:, :k]
                nearest[rows] = np.take_along_axis(distance, best, 1)
                found[rows] = np.take_along_axis(places, best, 1)
                return
            vantage, radius, near, far = node
            gap = np.sqrt(((queries[rows] - vantage) ** 2).sum(1)) - radius
            inside = gap < 0
            visit(near, rows[inside])
            visit(far, rows[~inside])
            open_ = slack * np.abs(gap) <= nearest[rows].max(1)
            visit(far, rows[inside & open_])
            visit(near, rows[~inside & open_])

        visit(self.root, np.arange(len(queries)))
        return found


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a partition, ``rows`` at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            room = rows - sum(b.num_rows for b in held)
            held.append(batch.slice(0, room))
            batch = batch.slice(room)
            if sum(b.num_rows for b in held) == rows:
                yield _arrays(held)
                held = []
    if held:
        yield _arrays(held)


def _arrays(held: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(held).combine_chunks()
    flat = np.concatenate([c.flatten().to_numpy() for c in table.column("vector").chunks])
    return table.column("vec_id").to_numpy(), flat.reshape(table.num_rows, -1)


def _packed(vectors: DataFrame, rows: int, pack, name: str) -> DataFrame:
    """One row for every ``rows`` vectors of a partition, with what ``pack`` makes of them."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, rows):
            yield pa.RecordBatch.from_arrays([pa.array([cloudpickle.dumps(pack(ids, block))], pa.binary())], names=[name])

    return saved(vectors.mapInArrow(blocks, f"{name} binary"), "neighbours")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, k: int = 20, slack: float = 1.0) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest inner products found for each query.

    Both tables have ``vec_id`` and ``vector``, an array of numbers, all of one size. The
    score is the inner product in double precision; equal scores go to the smaller
    ``vec_id``. A query doesn't find rows with its own id, and has fewer than ``k``
    neighbours only if there are fewer rows. Vectors that are null, all zero or hold a null
    or a non-finite number take no part, nor do rows without an id. Repeated rows are rows.
    """
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    sound = "vec_id IS NOT NULL AND size(vector) > 0"
    usable = lambda df: df.select(F.col("vec_id").cast("long"), "vector").where(sound).where(
        ~F.exists("vector", odd) & F.exists("vector", lambda x: x != 0)
    )
    vectors, queries = usable(vectors), usable(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    length = float(vectors.agg(F.sqrt(F.max(square))).first()[0] or 0)
    # One more neighbour than asked for, as the query itself may be among them.
    trees = _packed(vectors, SHARD_ROWS, lambda ids, block: VantageTree(ids, block, length, k + 1), "tree")
    blocks = _packed(queries, QUERY_ROWS, lambda ids, block: (ids, block), "asked")
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, asked, block in zip(*(batch.column(c) for c in ("tree", "asked", "block")), strict=True):
                tree, (ids, queries) = pickle.loads(tree.as_py()), pickle.loads(asked.as_py())
                query, place = np.nonzero((found := tree.search(queries.astype(float), k + 1, slack)) >= 0)
                point = found[query, place]
                score = np.einsum("ij,ij->i", queries[query].astype(float), tree.vectors[point].astype(float))
                equal = [tree.ids[p] for p in point.tolist()]
                sizes = [len(e) for e in equal]
                query, score, vec = np.repeat(query, sizes), np.repeat(score, sizes), np.concatenate([np.zeros(0, np.int64), *equal])
                order = np.lexsort((vec, -score, query))
                order = order[ids[query[order]] != vec[order]]
                place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
                order = order[place < k]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(block, len(order)), *map(pa.array, (query[order], ids[query[order]], vec[order], score[order]))],
                    names=["block", "row", "query_id", "vec_id", "score"],
                )

    schema = "block long, row long, query_id long, vec_id long, score double"
    found = trees.repartition(max(1, trees.count())).crossJoin(blocks).mapInArrow(search, schema)
    best = Window.partitionBy("block", "row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
