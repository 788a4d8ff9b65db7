"""Vector codes by product quantisation, trained with a dual-tree form of Lloyd's algorithm.

Vectors of whole numbers are cut into parts of consecutive components, each
with a codebook of its own. A round assigns every part to its nearest entry and
moves the entries to the means of their parts.

The vectors lie in blocks. Each block has a tree for every part position, which
halves the parts at the median of their widest component; the codebook has such
a tree too. Both are descended together: the boxes around a node of parts and a
node of entries bound their distances from both sides, and a pair that cannot
hold a nearest entry is dropped. A node of parts left with one entry is assigned
as a whole, by its cached sum. Only the leaves that stay undecided compare single
parts with single entries, in exact whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from typedocs.llm.texts import written

#: Vectors in a block, and how often both trees are halved.
BLOCK = 4096
LEVELS = 8
#: Components beyond this size count as this size, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def edges(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin and end, among ``n`` points in tree order."""
    return n * np.arange((1 << level) + 1) >> level


def tree_order(points: np.ndarray) -> np.ndarray:
    """The points' numbers in the order of a tree that halves each node at the median of its widest component."""
    order = np.arange(len(points))
    for level in range(LEVELS):
        ends = edges(len(points), level + 1)
        for start, middle, end in zip(ends[:-2:2].tolist(), ends[1::2].tolist(), ends[2::2].tolist(), strict=True):
            if start < middle < end:
                own = points[order[start:end]]
                widest = np.argmax(np.ptp(own, axis=0))
                order[start:end] = order[start:end][np.argpartition(own[:, widest], middle - start)]
    return order


@dataclass
class Tree:
    """Points in tree order, with boxes and sums of the nodes of each level; empty nodes have boxes without meaning."""

    order: np.ndarray
    points: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]

    @classmethod
    def of(cls, points: np.ndarray, order: np.ndarray) -> Tree:
        points, low, high = points[order], [], []
        for level in range(LEVELS + 1):
            starts = edges(len(points), level)[:-1]
            low.append(np.minimum.reduceat(points, starts))
            high.append(np.maximum.reduceat(points, starts))
        return cls(order, points, low, high)


def nearest(parts: Tree, entries: Tree) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The nearest entry of each part, in tree order (-1 where a whole node has one), and these nodes as (start, end, entry)."""
    found, whole = np.full(len(parts.points), -1), []
    node = other = np.zeros(1, int)
    for level in range(LEVELS + 1):
        ends, entry_ends = edges(len(parts.points), level), edges(len(entries.points), level)
        held = (ends[node + 1] > ends[node]) & (entry_ends[other + 1] > entry_ends[other])
        node, other = node[held], other[held]
        low, high, entry_low, entry_high = parts.low[level][node], parts.high[level][node], entries.low[level][other], entries.high[level][other]
        apart = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
        across = np.maximum(entry_high - low, high - entry_low)
        bound = np.full(1 << level, np.iinfo(np.int64).max)
        np.minimum.at(bound, node, (across * across).sum(axis=1))
        near = (apart * apart).sum(axis=1) <= bound[node]
        node, other = node[near], other[near]
        alone = (np.bincount(node, minlength=1 << level)[node] == 1) & (entry_ends[other + 1] - entry_ends[other] == 1)
        whole += zip(ends[node[alone]].tolist(), ends[node[alone] + 1].tolist(), entries.order[entry_ends[other[alone]]].tolist(), strict=True)
        node, other = node[~alone], other[~alone]
        if level < LEVELS:
            node, other = (2 * node[:, None] + [0, 0, 1, 1]).ravel(), (2 * other[:, None] + [0, 1, 0, 1]).ravel()
    by_node = np.argsort(node, kind="stable")
    node, rivals = node[by_node], entry_ends[other[by_node]]
    for start, end in pairwise([*np.flatnonzero(np.diff(node, prepend=-1)).tolist(), len(node)]):
        # Entries in the order of their numbers, so that the first of equally near ones wins.
        own = rivals[start:end][np.argsort(entries.order[rivals[start:end]])]
        place = slice(ends[node[start]], ends[node[start] + 1])
        inner = parts.points[place] @ entries.points[own].T
        found[place] = entries.order[own[np.argmin((entries.points[own] ** 2).sum(axis=1) - 2 * inner, axis=1)]]
    return found, whole


Codebooks = list[np.ndarray]


def _cuts(width: int, parts: int) -> list[slice]:
    """The components of each part; equal in number if ``parts`` divides ``width``."""
    return [slice(width * k // parts, width * (k + 1) // parts) for k in range(parts)]


def _in_blocks(vectors: DataFrame, id_col: str, vector_col: str, keep: str, width: int, parts: int) -> DataFrame:
    """The vectors in blocks, as one row each: ids, the kept column, components, and the tree order of every part position."""
    kinds = dict(vectors.dtypes)
    schema = f"ids array<{kinds[id_col]}>, kept array<{kinds[keep]}>, vectors binary, orders binary"
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, BLOCK) for k in range(0, whole.num_rows, BLOCK)):
                values = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                orders = np.stack([tree_order(values[:, cut]) for cut in _cuts(width, parts)]).astype(np.int32)
                row = [[batch.column(0).to_pylist()], [batch.column(1).to_pylist()], [values.astype(np.int32).tobytes()], [orders.tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(x, type=f.type) for x, f in zip(row, fields, strict=True)], names=fields.names)

    return written(vectors.select(id_col, keep, vector_col).mapInArrow(run, schema), "vector_blocks")


def _over_blocks(blocks: DataFrame, work: Callable[[Iterator[tuple]], Iterator[list]], schema: str, codebooks: Codebooks) -> DataFrame:
    """Apply ``work`` to (ids, kept, parts, codebook trees) of every block of a partition; ``parts`` are trees too."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    cuts = _cuts(sum(book.shape[1] for book in codebooks), len(codebooks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Tree.of(book, tree_order(book)) for book in codebooks]

        def opened() -> Iterator[tuple]:
            for batch in batches:
                for ids, kept, vectors, orders in zip(*[column for column in batch.columns], strict=True):
                    values = np.frombuffer(vectors.as_buffer(), np.int32).reshape(len(ids), -1).astype(np.int64)
                    by_part = np.frombuffer(orders.as_buffer(), np.int32).reshape(len(cuts), -1)
                    yield ids.values, kept.values, [Tree.of(values[:, cut], order) for cut, order in zip(cuts, by_part, strict=True)], books

        for columns in work(opened()):
            yield pa.RecordBatch.from_arrays([pa.array(x, type=f.type) for x, f in zip(columns, fields, strict=True)], names=fields.names)

    return blocks.mapInArrow(run, schema)


def _moved(blocks: DataFrame, codebooks: Codebooks) -> Codebooks:
    """The codebooks after one round: each entry becomes the floor of the mean of its parts; unused ones stay."""

    def work(opened: Iterator[tuple]) -> Iterator[list]:
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
        for _, _, parts, books in opened:
            for total, tree, book in zip(sums, parts, books, strict=True):
                found, whole = nearest(tree, book)
                single = found >= 0
                np.add.at(total[:, 0], found[single], 1)
                np.add.at(total[:, 1:], found[single], tree.points[single])
                if whole:
                    start, end, entry = np.array(whole).T
                    cached = np.concatenate([np.zeros((1, tree.points.shape[1]), np.int64), np.cumsum(tree.points, axis=0)])
                    np.add.at(total[:, 0], entry, end - start)
                    np.add.at(total[:, 1:], entry, cached[end] - cached[start])
        used = [(k, entry) for k, total in enumerate(sums) for entry in np.flatnonzero(total[:, 0]).tolist()]
        yield [[k for k, _ in used], [entry for _, entry in used], [sums[k][entry].tolist() for k, entry in used]]

    rows = _over_blocks(blocks, work, "part int, entry int, sums array<bigint>", codebooks)
    added = rows.select("part", "entry", F.posexplode("sums").alias("at", "value")).groupBy("part", "entry", "at").agg(F.sum("value").alias("value"))
    totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in codebooks]
    for part, entry, at, value in added.collect():  # one row for each component of the codebooks, and one for each entry
        totals[part][entry, at] = value
    return [np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), book) for total, book in zip(totals, codebooks, strict=True)]


def train_and_encode(
    vectors: DataFrame, keep: str, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id", vector_col: str = "vector"
) -> tuple[DataFrame, Codebooks]:
    """Ids, the column ``keep``, ``codes`` (an entry for each part) and ``error`` (squared distance) of all vectors; and the codebooks.

    ``vectors`` has whole numbers (array<bigint>) of one length; vectors that are
    null or of another length than the one with the smallest id take no part.
    Codebooks start with the vectors of the smallest ids, in their order (fewer
    vectors: fewer entries). Of equally near entries the first counts. Repeated rows are encoded each;
    without vectors, both results are empty.
    """
    if entries > 1 << LEVELS:
        raise ValueError(f"a codebook has at most {1 << LEVELS} entries")
    kinds = dict(vectors.dtypes)
    schema = f"{id_col} {kinds[id_col]}, {keep} {kinds[keep]}, codes array<int>, error bigint"
    bounded = F.transform(vector_col, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)))
    vectors = vectors.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, keep, bounded.alias(vector_col))
    first = [row[0] for row in vectors.select(F.struct(id_col, vector_col)).orderBy(id_col, vector_col).limit(entries).collect()]
    if not first or not first[0][1]:
        return vectors.sparkSession.createDataFrame([], schema), []
    width = len(first[0][1])
    start = np.array([vector for _, vector in first if len(vector) == width], np.int64)
    codebooks = [start[:, cut] for cut in _cuts(width, parts)]
    blocks = _in_blocks(vectors.where(F.size(vector_col) == width), id_col, vector_col, keep, width, parts)
    for _ in range(rounds):
        codebooks = _moved(blocks, codebooks)

    def work(opened: Iterator[tuple]) -> Iterator[list]:
        for ids, kept, trees, books in opened:
            codes, error = np.empty((len(ids), parts), np.int32), np.zeros(len(ids), np.int64)
            for k, (tree, book) in enumerate(zip(trees, books, strict=True)):
                found, whole = nearest(tree, book)
                for start, end, entry in whole:
                    found[start:end] = entry
                codes[tree.order, k] = found
                error[tree.order] += ((tree.points - codebooks[k][found]) ** 2).sum(axis=1)
            yield [ids, kept, codes.tolist(), error]

    return _over_blocks(blocks, work, schema, codebooks), codebooks


def with_group_error(encoded: DataFrame, group: str, most_broadcast: int = 1_000_000) -> DataFrame:
    """``encoded`` with ``group_error``: the sum of ``error`` over all rows with the same value of ``group``, nulls together."""
    totals = written(encoded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias("group_error")), "group_errors")
    if totals.count() <= most_broadcast:
        totals = F.broadcast(totals)
    return encoded.join(totals, F.col(group).eqNullSafe(F.col("_group")), "left").drop("_group")
