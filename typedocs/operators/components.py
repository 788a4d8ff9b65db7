"""Connected components of a graph given as a table of edges, in rounds that shrink it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from typedocs.session import scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (columns a and b, of one ordered type).

    Each round links the larger neighbours of every node to its smallest
    neighbour, then the smaller ones, until every node points at its
    component's smallest. The number of rounds grows with the logarithm of the
    graph. A round reads only the edges the last one wrote to the checkpoint
    folder. A node with a very large number of edges costs one partial minimum
    per task, and its edges are joined back in parts by adaptive execution.
    """
    edges = _stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _digest(edges)
    while True:
        edges = _stored(_to_smallest(edges, larger=True))
        edges = _stored(_to_smallest(edges, larger=False))
        previous, state = state, _digest(edges)
        if state == previous:
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and itself: those larger than the node, or else the rest and the node itself."""
    near = edges.union(edges.select("b", "a")) if larger else edges
    smallest = near.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("least")).select("u", F.least("u", "least").alias("least"))
    joined = near.join(smallest, near.a == smallest.u)
    if larger:
        linked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest.select("u", "least"))
    return linked.where("a <> b").distinct()


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _stored(edges: DataFrame) -> DataFrame:
    path = scratch_folder(edges.sparkSession, "components")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)
