"""Exact search for the largest inner products, with a KD-tree in each shard of the vectors.

The vectors are dealt over shards of bounded size. A shard's tree halves its
vectors at the median of their widest dimension, and every node keeps the
tight box around its vectors, which bounds the inner product of any of them
with a query. Nodes are visited best bound first, until no bound reaches the
k-th best score so far. Each query starts in one shard; the k-th score found
there goes with it to all the others, where it rules out most nodes at once.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from typedocs.llm.texts import written

#: Vectors in a shard, and queries that meet it in one task, on average.
SHARD_VECTORS = 8192
TASK_QUERIES = 2048
LEAF = 128
RESULT = "query_id bigint, vec_id bigint, score bigint"


@dataclass
class Tree:
    """Vectors in leaf order; for each node its range, its children (-1: a leaf), its box and the smallest id in it."""

    ids: np.ndarray
    vectors: np.ndarray
    ranges: list[tuple[int, int]]
    children: list[int]
    low: np.ndarray
    high: np.ndarray
    least_id: list[int]


def build(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """A KD-tree; equal vectors are fine, as halves are taken by rank."""
    order = np.argsort(ids, kind="stable")
    ranges, children, low, high, least = [(0, len(ids))], [], [], [], []
    for start, end in ranges:  # grows while nodes are split
        own = vectors[order[start:end]]
        low.append(own.min(axis=0))
        high.append(own.max(axis=0))
        least.append(int(ids[order[start:end]].min()))
        if end - start <= LEAF or (low[-1] == high[-1]).all():
            children.append(-1)
            continue
        half = (end - start) // 2
        widest = int(np.argmax(high[-1] - low[-1]))
        order[start:end] = order[start:end][np.argpartition(own[:, widest], half)]
        children.append(len(ranges))
        ranges += [(start, start + half), (start + half, end)]
    return Tree(ids[order], vectors[order], ranges, children, np.array(low), np.array(high), least)


def search(tree: Tree, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: int | None) -> list[tuple[int, int]]:
    """The up to ``k`` best (score, -id) of the tree for one query, none below ``floor``.

    ``bounds`` holds the largest inner product that each node's box allows.
    """
    best: list[tuple[int, int]] = []  # a heap: the k-th best comes first
    queue = [(-int(bounds[0]), 0)]
    while queue:
        bound, node = heapq.heappop(queue)
        if (floor is not None and -bound < floor) or (len(best) == k and -bound < best[0][0]):
            break
        if len(best) == k and (-bound, -tree.least_id[node]) < best[0]:
            continue
        if (child := tree.children[node]) >= 0:
            for c in (child, child + 1):
                heapq.heappush(queue, (-int(bounds[c]), c))
            continue
        start, end = tree.ranges[node]
        scores, ids = tree.vectors[start:end] @ query, tree.ids[start:end]
        if floor is not None:
            scores, ids = scores[scores >= floor], ids[scores >= floor]
        for at in np.lexsort((ids, -scores))[: k + 1].tolist():
            found = (int(scores[at]), -int(ids[at]))
            if -found[1] == query_id:
                continue
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)
    return best


def _shard_results(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Search one shard for the queries that came to it."""
    rows: tuple[list, list, list] = ([], [], [])
    if shard.num_rows and queries.num_rows:
        matrix = lambda column: np.stack(column.to_numpy()).astype(np.int64)
        tree = build(shard.column("vec_id").to_numpy(), matrix(shard.column("vector")))
        wanted = matrix(queries.column("query"))
        bounds = np.maximum(wanted, 0) @ tree.high.T + np.minimum(wanted, 0) @ tree.low.T
        for i, query, bound, floor in zip(queries.column("query_id").to_pylist(), wanted, bounds, queries.column("floor").to_pylist(), strict=True):
            for score, negative_id in search(tree, i, query, bound, k, floor):
                for column, value in zip(rows, (i, -negative_id, score), strict=True):
                    column.append(value)
    return pa.table([pa.array(x, pa.int64()) for x in rows], names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: for each query the ``k`` other rows with the largest inner product.

    ``vectors`` has unique ``vec_id`` and ``vector`` (array<bigint>, all of one
    length); ``is_query`` marks the queries among them. Ties go to the smaller
    id. With fewer than ``k`` other rows, all are returned; an empty table gives an empty one.
    """
    vectors = written(vectors.where("vec_id is not null").select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    n, n_queries = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    shards, parts = -(-n // SHARD_VECTORS) or 1, -(-n_queries // TASK_QUERIES) or 1
    home, part = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts))
    members = vectors.select("vec_id", "vector", home.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    queries = vectors.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), home.alias("home"), part.cast("int").alias("part"))

    def searched(asked: DataFrame) -> DataFrame:
        both = members.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part"))
        return both.applyInArrow(lambda shard, own: _shard_results(shard, own, k), RESULT)

    first = written(searched(queries.select("query_id", "query", F.col("home").alias("shard"), "part", F.lit(None).cast("bigint").alias("floor"))), "home_shards")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    others = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))).where("shard <> home")
    rest = searched(others.join(floors, "query_id", "left").select("query_id", "query", "shard", "part", "floor"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_steps(embedding: Column, steps: int = 64) -> Column:
    """Each component as a whole number of 1/``steps``; null for vectors that are null or hold a null or non-finite component."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * steps)))
