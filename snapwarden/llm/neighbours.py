"""Approximate nearest neighbours by collision counting.

Method: each vector is projected on a number of random lines, and each line is one sorted array.
A query opens a window around its own projection on every line. Vectors inside the window
collide with it there. Windows widen step by step (virtual rehashing: no line is hashed anew)
until enough vectors have collided on most lines; these are verified by their exact distance.

How many are enough depends on the data: the more dimensions, the less a line tells. So each
search first measures its recall on some of its queries against exact distances, and verifies a
larger share until it reaches the recall asked for. If no share below 1 does, all vectors are
verified, which is exact.

Vectors are dealt to cells of bounded size, each with its own sorted arrays. Queries visit every
cell in blocks, and the nearest of all cells are the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapwarden.session import ship_package

CELL_VECTORS = 20_000
CELL_QUERIES = 2_000
LINES = 64
#: A vector is verified once it collides on this share of the lines.
COLLISIONS = 0.6
#: Each step widens the windows by this factor.
WIDEN = 1.2
#: Windows widen until this share of a cell (or all of a small one) is to be verified: the first
#: share that reaches the recall asked for, or else all.
VERIFIED = (0.06, 0.12, 0.25)
LEAST_VERIFIED = 400
#: Recall is measured on so many queries of a block.
MEASURED = 48
RECALL = 0.95

_NEAR = "query_id long, vec_id long, score double"
Found = list[tuple[np.ndarray, np.ndarray]]


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Vectors that take part: not null, not empty, finite throughout and not all zero."""
    x = F.col(column)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0))


class Lines:
    """A cell's vectors, projected and sorted on each line."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lines = np.random.default_rng(5).normal(size=(vectors.shape[1], LINES))
        spots = vectors @ self.lines
        self.order = np.argsort(spots, 0, kind="stable").T.astype(np.int32)
        self.spots = np.sort(spots, 0).T

    def nearest(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int,
                recall: float) -> Found:
        """For each query the rows of its nearest vectors found and their distances, ties by
        id; the vector whose id is the query's ``own`` is left out."""
        some = np.unique(np.linspace(0, len(queries) - 1, MEASURED).astype(int))
        exact = self.all_verified(queries[some], ids, own[some], k)
        for share in VERIFIED if recall < 1 else ():
            found = self.collided(queries[some], ids, own[some], k, share)
            held = [np.isin(rows, near).mean() for (rows, _), (near, _) in
                    zip(exact, found, strict=True) if len(rows)]
            if not held or np.mean(held) >= recall:
                return self.collided(queries, ids, own, k, share)
        return self.all_verified(queries, ids, own, k)

    def all_verified(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Found:
        """The nearest of all vectors. A matrix product finds those that can be among them, give
        or take its rounding; their distances are then worked out in full."""
        squares, out = (self.vectors ** 2).sum(1), []
        last = min(k, len(squares) - 1)
        for low in range(0, len(queries), 256):
            block = queries[low:low + 256]
            size = (block ** 2).sum(1)[:, None]
            far = squares - 2 * block @ self.vectors.T + size
            reach = np.partition(far, last, 1)[:, last:last + 1] + 1e-9 * (size + squares.max())
            out += [self.verified(np.flatnonzero(near), query, ids, own_id, k) for near, query, own_id
                    in zip(far <= reach, block, own[low:low + 256], strict=True)]
        return out

    def verified(self, rows: np.ndarray, query: np.ndarray, ids: np.ndarray, own: int,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[ids[rows] != own]
        far = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
        best = np.lexsort([ids[rows], far])[:k]
        return rows[best], far[best]

    def collided(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int,
                 share: float) -> Found:
        """The nearest of the first ``share`` of all vectors to collide on most lines."""
        n = len(self.vectors)
        spots, need = queries @ self.lines, math.ceil(COLLISIONS * LINES)
        quartiles = self.spots[:, [n // 4, 3 * n // 4]]
        narrowest = max(float(np.median(quartiles[:, 1] - quartiles[:, 0])), 1e-12) / 2
        out = []
        for query, spot, own_id in zip(queries, spots, own, strict=True):
            hits, radius = np.zeros(n, np.int64), narrowest
            low = high = np.array([np.searchsorted(s, x) for s, x in
                                   zip(self.spots, spot, strict=True)])
            while True:
                left, right = (np.array([np.searchsorted(s, x, side) for s, x in
                                         zip(self.spots, spot + by, strict=True)])
                               for by, side in ((-radius, "left"), (radius, "right")))
                left, right = np.minimum(left, low), np.maximum(right, high)
                new = [o[a:b] for o, a, b in zip(self.order, left, low, strict=True)]
                new += [o[a:b] for o, a, b in zip(self.order, high, right, strict=True)]
                hits += np.bincount(np.concatenate(new), minlength=n)
                low, high, radius = left, right, radius * WIDEN
                close = np.flatnonzero(hits >= need)
                if len(close) >= min(n, k + 1 + max(LEAST_VERIFIED, share * n)):
                    break
            out.append(self.verified(close, query, ids, own_id, k))
        return out


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10, id_column: str = "vec_id",
            column: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each query but itself: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance in double precision.

    Vectors that are null, empty, zero or not finite take no part on either side, nor do rows
    without an id. Vectors of different lengths are not compared. Ties go to the smaller id. A
    query with fewer candidates gets all of them. ``recall`` is the share of the true neighbours
    to find, measured while searching; with 1 the result is exact.
    """
    spark = queries.sparkSession
    ship_package(spark)
    queries, vectors = (usable(t.where(F.col(id_column).isNotNull()), column).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(column).cast("array<double>").alias("vector")) for t in (queries, vectors))
    cells = max(1, -(-vectors.count() // CELL_VECTORS))
    blocks = max(1, -(-queries.count() // CELL_QUERIES))

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(found) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        ids, own = found["id"].to_numpy(), asked["id"].to_numpy()
        near = Lines(_matrix(found)).nearest(_matrix(asked), ids, own, k, recall)
        return pa.table({"query_id": np.repeat(own, [len(rows) for rows, _ in near]),
                         "vec_id": ids[np.concatenate([rows for rows, _ in near])],
                         "score": np.concatenate([far for _, far in near])})

    spread = F.pmod(F.xxhash64("id"), F.lit(cells)).alias("cell")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_cell = F.explode(F.sequence(F.lit(0), F.lit(cells - 1)).cast("array<bigint>")).alias("cell")
    mine = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    length = F.size("vector").alias("length")
    near = (vectors.select("id", "vector", spread, every_block, length).groupBy("cell", "block", "length")
            .cogroup(queries.select("id", "vector", every_cell, mine, length)
                     .groupBy("cell", "block", "length"))
            .applyInArrow(search, _NEAR))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (near.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(rows: pa.Table) -> np.ndarray:
    lists = rows["vector"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    return np.asarray(lists.flatten()).reshape(len(rows), -1)
