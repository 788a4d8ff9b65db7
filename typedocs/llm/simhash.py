"""Near-duplicate documents by SimHash fingerprints, linked through a Gray-order hierarchical index.

Fingerprints that differ in few bits agree on whole blocks of bits: with six
blocks and at most four differing bits, two blocks at least are equal. The 15
pairs of blocks are the top nodes of the index: a node holds the fingerprints
that share one pattern under one mask. Inside a node they are sorted by Gray
rank, where neighbours differ in few bits, and cut into runs. A run keeps the
bits that all its members share; two runs whose shared bits already differ in
too many places are skipped as a whole, and only the rest is compared one by one.

Equal fingerprints are linked once. Linked pairs leave a run as a star around
one of them, so a dense group gives one link for each member, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from typedocs.llm.texts import map_texts, written
from typedocs.operators.components import connected_components

SEED = 42
BLOCKS = (11, 11, 11, 11, 10, 10)
#: Most members of an upper node handled where it lies; larger nodes are cut into chunks of this size, which are compared in pairs.
CHUNK = 4096
RUN = 32


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """SimHash of the lower-cased word shingles, as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    starts = [words[k:] for k in range(shingle_words)]
    shingles = map(b" ".join, zip(*starts, strict=False)) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], ">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 50_000):
        ones += np.unpackbits(hashes[k : k + 50_000].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and ``fingerprint`` (bigint) of every whole text; a null text counts as empty."""

    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        for ids, texts in batches:
            yield [ids, [fingerprint(text, shingle_words) for text in texts]]

    return map_texts(docs, work, f"{id_col} bigint, fingerprint bigint", id_col, text_col)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit code in the reflected Gray sequence."""
    for step in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(step))
    return codes


def masks(most_bits: int = 4) -> list[int]:
    """Bit masks of which every two codes within ``most_bits`` share at least one pattern."""
    if not 0 <= most_bits < len(BLOCKS):
        raise ValueError(f"at most {len(BLOCKS) - 1} differing bits")
    shifts = np.cumsum((0, *BLOCKS[:-1])).tolist()
    blocks = [((1 << width) - 1) << shift for width, shift in zip(BLOCKS, shifts, strict=True)]
    return [reduce(int.__or__, chosen) for chosen in combinations(blocks, len(BLOCKS) - most_bits)]


def shared_bits(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run from ``starts``: the bits on which all members agree, and a member's bits."""
    every, some = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
    return every | ~some, every


def close_pairs(left: np.ndarray, right: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of codes of ``left`` and ``right``, both in Gray order, that differ in at most ``most_bits`` bits."""
    starts = [np.arange(0, len(codes), RUN) for codes in (left, right)]
    (mask_l, bits_l), (mask_r, bits_r) = shared_bits(left, starts[0]), shared_bits(right, starts[1])
    apart = np.bitwise_count((bits_l[:, None] ^ bits_r) & mask_l[:, None] & mask_r)
    runs_l, runs_r = np.nonzero(apart <= most_bits)
    found = []
    for k in range(0, len(runs_l), 1024):
        at_l = starts[0][runs_l[k : k + 1024], None] + np.arange(RUN)
        at_r = starts[1][runs_r[k : k + 1024], None] + np.arange(RUN)
        codes_l, codes_r = left[np.minimum(at_l, len(left) - 1)], right[np.minimum(at_r, len(right) - 1)]
        run, i, j = np.nonzero(np.bitwise_count(codes_l[:, :, None] ^ codes_r[:, None, :]) <= most_bits)
        i, j = at_l[run, i], at_r[run, j]
        real = (i < len(left)) & (j < len(right))
        found.append(star(i[real], j[real] + len(left), len(left) + len(right)))
    i, j = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, int), np.empty(0, int))
    return star(i, j, len(left) + len(right))


def star(i: np.ndarray, j: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same of ``n`` items as the pairs (i, j) do, one for each linked item but the first of a group."""
    first = np.arange(n)
    while True:
        before = first.copy()
        least = np.minimum(first[i], first[j])
        np.minimum.at(first, first[i], least)
        np.minimum.at(first, first[j], least)
        first = first[first]
        if (before == first).all():
            items = np.flatnonzero(first != np.arange(n))
            return items, first[items]


def links(codes: DataFrame, most_bits: int = 4) -> DataFrame:
    """Pairs (a, b) of the distinct ``fingerprint`` values of ``codes`` that join all within ``most_bits`` bits of each other, directly or over others."""
    nodes = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)).alias("pattern")) for k, m in enumerate(masks(most_bits))])

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            rank = gray_rank(values.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(rank)], names=["fingerprint", "gray_rank"])

    members = codes.select("fingerprint").mapInArrow(ranked, "fingerprint bigint, gray_rank bigint").select("fingerprint", "gray_rank", F.explode(nodes).alias("node"))
    members = members.select("node.mask", "node.pattern", "gray_rank", "fingerprint")
    order = ["mask", "pattern", "gray_rank"]
    sorted_members = members.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = "a bigint, b bigint, mask int, pattern bigint, first_member bigint, shared bigint, bits bigint, members binary"
    found = written(sorted_members.mapInArrow(lambda batches: _within_nodes(batches, most_bits), schema), "links")
    chunks = found.where("members is not null").drop("a", "b")
    left, right = (chunks.select(*[F.col(c).alias(f"{side}_{c}") for c in chunks.columns]) for side in ("l", "r"))
    apart = F.bit_count(F.expr("(l_bits ^ r_bits) & l_shared & r_shared"))
    pairs = left.join(right, F.expr("l_mask = r_mask and l_pattern = r_pattern and l_first_member <= r_first_member") & (apart <= most_bits))
    across = pairs.select("l_members", "r_members").mapInArrow(lambda batches: _between_chunks(batches, most_bits), "a bigint, b bigint")
    return found.where("members is null").select("a", "b").union(across)


def _within_nodes(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside the upper nodes that lie whole in this partition; chunks of the others, for comparison with those elsewhere."""
    parts = [[c.to_numpy(zero_copy_only=False) for c in (b.column(0), b.column(1), b.column(3))] for b in batches if b.num_rows]
    if not parts:
        return
    mask, pattern, codes = (np.concatenate(x) for x in zip(*parts, strict=True))
    starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])])
    sizes = np.diff(np.r_[starts, len(codes)])
    elsewhere = sizes > CHUNK
    elsewhere[[0, -1]] = True
    node = np.repeat(np.arange(len(starts)), sizes)
    small = np.repeat(~elsewhere & (sizes <= 2 * RUN), sizes)
    lists: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(1, 2 * RUN):
        i = np.flatnonzero(small[:-step] & (node[:-step] == node[step:]))
        if not len(i):
            break
        i = i[np.bitwise_count((codes[i] ^ codes[i + step]).view(np.uint64)) <= most_bits]
        lists.append((codes[i + step], codes[i]))
    for k in np.flatnonzero(~elsewhere & (sizes > 2 * RUN)).tolist():
        own = codes[starts[k] : starts[k] + sizes[k]]
        lists.append(_coded(own, own, most_bits))
    a, b = (np.concatenate(x) for x in zip(*lists, strict=True)) if lists else (codes[:0], codes[:0])
    none = [None] * len(a)
    rows = [a.tolist(), b.tolist(), *[list(none) for _ in range(6)]]
    for k in np.flatnonzero(elsewhere).tolist():
        for at in range(starts[k], starts[k] + sizes[k], CHUNK):
            own = codes[at : min(at + CHUNK, starts[k] + sizes[k])]
            shared, bits = (int(x.view(np.int64)[0]) for x in shared_bits(own.view(np.uint64), np.array([0])))
            for column, value in zip(rows, (None, None, int(mask[at]), int(pattern[at]), int(own[0]), shared, bits, own.tobytes()), strict=True):
                column.append(value)
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["a", "b", "mask", "pattern", "first_member", "shared", "bits", "members"]
    yield pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(rows, kinds, strict=True)], names=names)


def _coded(left: np.ndarray, right: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    i, j = close_pairs(left.view(np.uint64), right.view(np.uint64), most_bits)
    both = np.concatenate([left, right])
    return both[i], both[j]


def _between_chunks(batches: Iterator[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = _coded(np.frombuffer(left, np.int64), np.frombuffer(right, np.int64), most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, ``fingerprint`` and ``component_id`` of every row: the smallest id reachable over fingerprints at most ``most_bits`` apart.

    Texts without words (null ones too) share fingerprint 0 and are linked like
    any others. Repeated rows stay, with the same component. An empty table
    gives an empty one.
    """
    marked = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    codes = written(marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "codes")
    groups = connected_components(links(codes, most_bits))
    rooted = codes.join(groups, codes.fingerprint == groups.node, "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(id_col, "fingerprint", "component_id")
