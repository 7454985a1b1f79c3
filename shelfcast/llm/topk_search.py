"""Exact top-k search by inner product, with ball trees over shards of the vectors.

Each shard of the vectors becomes a ball tree. A block of queries walks it from the node
with the highest upper bound (centre times query, plus radius times the query's length);
a node is left out for the queries whose kth score already lies above its bound. Every
query first searches one shard of its own, and the kth score found there goes with it to
the other shards, where most nodes then fall away.

Vectors take part if no component is null or not finite. Components become
floor(scale * x), so scores are whole numbers and ties are exact; scores are 64-bit
integers. Of vectors of different length, the missing components count as 0. An id that
repeats stands for its smallest vector.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import stored

#: Vectors per tree, and queries that search it together.
SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
LEAF_ROWS = 128

MATCHES = "query_id long, vec_id long, score long"


def whole_vector(vector: str, scale: int) -> Column:
    """floor(scale * x) of each component; null if the vector can't take part."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


class BallTree:
    """Nodes are (centre, radius, rows or children); leaves hold at most LEAF_ROWS rows,
    or more where all rows are equal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.floats = vectors.astype(np.float64)
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray) -> tuple:
        points = self.floats[rows]
        centre = points.mean(axis=0)
        away = np.linalg.norm(points - centre, axis=1)
        if len(rows) <= LEAF_ROWS or not away.any():
            return centre, away.max(initial=0), rows, None
        pole = points[away.argmax()]
        along = (points - pole) @ (points[np.linalg.norm(points - pole, axis=1).argmax()] - pole)
        order = np.argsort(along, kind="stable")
        half = len(rows) // 2
        return centre, away.max(), None, (self._node(rows[order[:half]]), self._node(rows[order[half:]]))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> pd.DataFrame:
        """The best k rows of each query that score at least ``least``, its own id left out."""
        floats = queries.astype(np.float64)
        lengths = np.linalg.norm(floats, axis=1)
        exact = (np.abs(floats).max(initial=0) * np.abs(self.floats).max(initial=0)
                 * floats.shape[1] < 2**53)
        kth = least.astype(np.float64)
        best = np.empty((0, 3), np.int64)  # query, score, id

        def bound(node):
            high = floats @ node[0] + lengths * node[1]
            return high + 1e-9 * np.abs(high) + 1e-6

        bounds = bound(self.root)
        waiting = [(-bounds.max(initial=0), 0, self.root, bounds)]
        pushed = 0
        while waiting:
            _, _, (_, _, rows, children), bounds = heapq.heappop(waiting)
            active = np.flatnonzero(bounds >= kth)
            if not len(active):
                continue
            if children:
                for child in children:
                    pushed += 1
                    bounds = np.full(len(ids), -np.inf)
                    bounds[active] = bound(child)[active]
                    heapq.heappush(waiting, (-bounds.max(), pushed, child, bounds))
                continue
            scores = (np.rint(floats[active] @ self.floats[rows].T).astype(np.int64) if exact
                      else queries[active] @ self.vectors[rows].T)
            hit, row = np.nonzero((scores >= kth[active, None]) & (self.ids[rows] != ids[active, None]))
            found = np.column_stack([active[hit], scores[hit, row], self.ids[rows[row]]])
            best = np.concatenate([best, found])
            best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
            rank = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
            best, rank = best[rank < k], rank[rank < k]
            full = best[rank == k - 1]
            kth[full[:, 0]] = np.maximum(kth[full[:, 0]], full[:, 1])
        return pd.DataFrame({"query_id": ids[best[:, 0]], "vec_id": best[:, 2], "score": best[:, 1]})


def _search_shards(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Matches of ``queries`` (query_id, query, least) in the shards they name."""
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(left["query"].map(len).max(), right.vector.map(len).max())
        tree = BallTree(right.vec_id.to_numpy(), _matrix(right.vector, width))
        return tree.search(left.query_id.to_numpy(), _matrix(left["query"], width), k, left.least.to_numpy())

    return queries.groupBy("to_shard", "from_block").cogroup(vectors.groupBy("shard", "block")).applyInPandas(
        search, MATCHES)


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64,
          vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best other vectors.

    ``queries`` is a condition on the id (column ``vec_id``) that picks the rows to search
    for. Ties go to the smaller id; a query has fewer rows only if there are fewer vectors.
    """
    usable = stored(vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                                   whole_vector(vector, scale).alias("vector"))
                    .where("vec_id is not null and vector is not null")
                    .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    asked = usable.where(queries)
    shards = 1 + usable.count() // SHARD_ROWS
    blocks = 1 + asked.count() // BLOCK_QUERIES
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    points = usable.withColumn("shard", home).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    lowest = F.lit(-2**63)
    asked = asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                         home.alias("home"), block.alias("from_block"))
    near = stored(_search_shards(asked.select("*", F.col("home").alias("to_shard"),
                                              lowest.alias("least")), points, k))
    kth = near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth")).where(
        F.col("n") >= k).select("query_id", "kth")
    others = F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), F.col("home"))
    rest = asked.join(kth, "query_id", "left").select(
        "*", F.coalesce("kth", lowest).alias("least"), F.explode(others).alias("to_shard"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.unionByName(_search_shards(rest, points, k))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
