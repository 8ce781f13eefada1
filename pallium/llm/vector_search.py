"""Exact nearest vectors by inner product, with the threshold algorithm.

Each block of vectors keeps one list per dimension, sorted by value. The queries of
a block walk all lists together, from both ends, and score the vectors they meet.
What stands at the current depth bounds a query's score with every vector not met
yet; the query stops once that bound can't beat its k-th best score. Queries and
vectors meet in pairs of blocks, so neither side has to fit in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
FIRST_DEPTH = 32
#: Queries that walk together.
TOGETHER = 256


class SortedLists:
    """Vectors of one block with their per-dimension lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query id, id, score) of each query's ``k`` best vectors but its own; equal scores prefer small ids."""
        n, dims = self.vectors.shape
        none = np.iinfo(np.int64).min
        # Score and place in one number: of equal scores, the earlier vector is larger.
        best = np.full((len(queries), k), none)
        own = np.searchsorted(self.ids, query_ids)
        own[self.ids[np.minimum(own, n - 1)] != query_ids] = n
        active, met, start, depth = np.arange(len(queries)), np.zeros(n, bool), 0, FIRST_DEPTH
        while len(active) and start < n:
            depth = min(depth, n)
            reached = np.zeros(n, bool)
            reached[self.lists[start:depth]] = True
            reached[self.lists[n - depth:n - start]] = True
            new = np.flatnonzero(reached & ~met)
            met[new] = True
            scores = (queries[active] @ self.vectors[new].T).astype(np.int64) * n - new
            scores[own[active][:, None] == new] = none
            both = np.concatenate((best[active], scores), axis=1)
            best[active] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            at = np.arange(dims)
            bound = np.maximum(queries[active] * self.vectors[self.lists[n - depth], at],
                               queries[active] * self.vectors[self.lists[depth - 1], at]).sum(1)
            worst = best[active].min(1)
            active = active[(worst == none) | (-(-worst // n) <= bound)]
            start, depth = depth, depth * 4
        rows, columns = np.nonzero(best != none)
        found = best[rows, columns]
        scores = -(-found // n)
        return query_ids[rows], self.ids[scores * n - found], scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id",
            vector: str = "vector", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best rows of ``vectors`` for each of ``queries``.

    Both hold ids and integer arrays. The row with the query's own id is left out;
    ties go to the smaller id. Vectors that are null or hold a null take no part,
    and vectors of different lengths aren't compared. A repeated row is found, and
    asked for, once.
    """
    def usable(rows: DataFrame) -> DataFrame:
        named = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"))
        return named.where(F.col("id").isNotNull() & F.col("v").isNotNull()
                           & ~F.exists("v", lambda x: x.isNull())).distinct()

    all_rows, asked = usable(vectors), usable(queries)
    blocks, packs = (-(-max(1, x.count()) // block_rows) for x in (all_rows, asked))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.select("id", "v", F.size("v").alias("dims"),
                           F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    keys = ["dims", "block", "pack"]
    schema = "query_id long, vec_id long, score long"

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 3]
        if rows.num_rows and asked.num_rows:
            (ids, held), (query_ids, wanted) = (
                (t.column("id").to_numpy(), t.column("v").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1))
                for t in (rows, asked))
            lists = SortedLists(ids, held)
            found += [lists.top(query_ids[i:i + TOGETHER], wanted[i:i + TOGETHER].astype(np.float64), k)
                      for i in range(0, len(query_ids), TOGETHER)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    near = dealt(all_rows, "block", blocks, "pack", packs).groupBy(*keys).cogroup(
        dealt(asked, "pack", packs, "block", blocks).groupBy(*keys)).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def scaled_to_integers(rows: DataFrame, vector: str, scale: float = 256.0) -> DataFrame:
    """``rows`` without null or non-finite vectors, components turned into floor(scale * x)."""
    def finite(x):
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False))

    return rows.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: finite(x.cast("double")))).withColumn(
        vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
