"""Nearest neighbours by inner product from vantage-point trees, one per shard.

With one more coordinate, ``sqrt(longest^2 - |x|^2)``, all indexed vectors are
equally long, so the largest inner product with a query is the smallest
Euclidean distance to it and the triangle inequality holds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.vectors import matrix, usable_vectors

LEAF = 256
TIE = 1e-10


class VantageTree:
    """Nodes split their points at the median distance to a vantage point; leaves hold up to LEAF points."""

    def __init__(self, points: np.ndarray):
        norms = np.einsum("ij,ij->i", points, points)
        self.points = points
        self.longest = norms.max()
        self.full = np.column_stack([points, np.sqrt(np.maximum(self.longest - norms, 0))])
        self.root = self._split(np.arange(len(points)))

    def _split(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        middle = self.full[rows].mean(axis=0)
        vantage = self.full[rows[np.argmax(((self.full[rows] - middle) ** 2).sum(axis=1))]]
        away = np.sqrt(((self.full[rows] - vantage) ** 2).sum(axis=1))
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        return (vantage, away[order[half - 1]], away[order[half]],
                self._split(rows[order[:half]]), self._split(rows[order[half:]]))

    def search(self, queries: np.ndarray, k: int, relax: float) -> np.ndarray:
        """Row numbers of the ``k`` best points for each query, -1 where there are fewer; ties to the lower number."""
        size = np.einsum("ij,ij->i", queries, queries)
        slope = TIE * np.sqrt(size * self.longest) / len(self.points)
        best = np.full((len(queries), k), -np.inf)
        rows = np.full((len(queries), k), -1)

        def visit(node, who: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                score = queries[who] @ self.points[node].T - slope[who, None] * node
                both = np.concatenate([best[who], score], axis=1)
                top = np.argpartition(-both, k - 1, axis=1)[:, :k]
                best[who] = np.take_along_axis(both, top, axis=1)
                all_rows = np.concatenate([rows[who], np.broadcast_to(node, score.shape)], axis=1)
                rows[who] = np.take_along_axis(all_rows, top, axis=1)
                return
            vantage, inner, outer, near, far = node
            away = np.sqrt(np.maximum(size[who] + self.longest - 2 * queries[who] @ vantage[:-1], 0))
            inside = away <= (inner + outer) / 2
            for first in (True, False):  # each query takes the half that it lies in first
                for half, child in ((inside, near), (~inside, far)):
                    chosen = half if first else ~half
                    gap = away - inner if child is near else outer - away
                    reach = np.sqrt(np.maximum(size[who] + self.longest - 2 * best[who].min(axis=1), 0))
                    go = who[chosen & (gap * relax <= reach + 1e-9)]
                    if len(go):
                        visit(child, go)

        visit(self.root, np.arange(len(queries)))
        return rows


def _searcher(k: int, relax: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(index) and len(queries):
            index = index.sort_by("id")
            ids, points = np.asarray(index["id"]), matrix(index["vec"])
            tree = VantageTree(points)
            asked, vectors = np.asarray(queries["id"]), matrix(queries["vec"])
            for at in range(0, len(asked), 1024):
                who, q = asked[at: at + 1024], vectors[at: at + 1024]
                rows = tree.search(q, k + 1, relax)
                score = np.einsum("qd,qkd->qk", q, points[rows])
                keep = (rows >= 0) & (ids[rows] != who[:, None])
                found["query_id"].append(np.broadcast_to(who[:, None], rows.shape)[keep])
                found["vec_id"].append(ids[rows][keep])
                found["score"].append(score[keep])
        parts = {c: np.concatenate(v) if v else np.zeros(0) for c, v in found.items()}
        return pa.table({"query_id": pa.array(parts["query_id"].astype(np.int64)),
                         "vec_id": pa.array(parts["vec_id"].astype(np.int64)), "score": pa.array(parts["score"])})
    return search


def nearest(table: DataFrame, key: str, vector: str, is_query: str, k: int = 20, relax: float = 1.5,
            shard_rows: int = 16_384, query_rows: int = 8_192) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each row that satisfies ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, in double
    precision; equal scores go by the smaller id.  ``is_query`` is an SQL
    condition on ``id``.  All rows are indexed; a row isn't its own neighbour.

    A branch is skipped when its triangle-inequality bound times ``relax``
    exceeds the distance of the k-th neighbour found.  1 makes the search
    exact, more makes it faster and may miss neighbours.  Each task holds one
    shard of about ``shard_rows`` points and one block of about ``query_rows``
    queries, so the table's size doesn't change what a task holds.

    Rows that ``usable_vectors`` leaves out neither ask nor are found.  With
    fewer than ``k`` other rows, all are returned; an empty table gives no rows.
    """
    rows = stored(usable_vectors(table, key, vector).withColumn("id", F.col("id").cast("long")), "vectors")
    asking = rows.where(is_query)
    shards = -(-rows.count() // shard_rows) or 1
    blocks = -(-asking.count() // query_rows) or 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("id", "vec", spread(shards).alias("shard"), each(blocks).alias("block"))
    queries = asking.select("id", "vec", spread(blocks).alias("block"), each(shards).alias("shard"))
    near = index.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(
        _searcher(k, relax), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
