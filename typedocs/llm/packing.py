"""Packing tokenised documents into training sequences by repeated length patterns.

How a document is packed depends on its length alone, and lengths are bounded
by the sequence length. So the driver plans on the histogram of lengths, which
has the same size for any corpus:

1. enumerate patterns, sets of a few lengths that fill a sequence (almost) fully;
2. find by non-negative least squares how often each pattern should repeat for
   their sum to match the histogram, and round down;
3. pack the lengths left over, longest first, each into the fullest sequence
   that still takes it.

The plan is a table of slots: ranks so-and-so of length L go to consecutive
sequences at a fixed offset. Spark ranks the pieces of each length and looks up
their slots.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from typedocs.llm.texts import map_texts, written
from typedocs.llm.word_tokens import bpe_words, groups, word_bpe

#: Pieces of one length are ranked in so many parts side by side, so that a length shared by a third of all documents is no single task.
RANKING_PARTS = 256
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every whole text, append ``end_id``, and cut documents longer than ``capacity`` into pieces of it.

    A null or empty text is the end id alone. Repeated rows give repeated pieces.
    """

    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        words, end = word_bpe(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for ids, texts in batches:
            for part in groups(texts):
                rows, split = [], [bpe_words(text) for text in texts[part]]
                words.learn(split)
                for i, text_words in zip(ids[part], split, strict=True):
                    tokens = words.ids(text_words) + end
                    for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        own = tokens[at : at + 4 * capacity]
                        rows.append((i, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                yield list(zip(*rows, strict=True))

    return map_texts(docs, work, PIECES, id_col, text_col)


def length_patterns(lengths: np.ndarray, capacity: int, choices: int = 6, most: int = 4) -> np.ndarray:
    """Patterns of up to ``most`` of the ascending ``lengths`` that leave little room, as rows of positions (-1: none).

    For every first length, some evenly spread further ones are tried; the last
    is always the longest that still fits.
    """
    found = []
    open_patterns = np.arange(len(lengths))[:, None]
    for size in range(1, most + 1):
        room = capacity - lengths[open_patterns].sum(axis=1)
        last = np.searchsorted(lengths, room, side="right") - 1
        full = room < lengths[0]
        fits = ~full & (last <= open_patterns[:, -1])
        closed = np.column_stack([open_patterns[fits], last[fits]])
        for rows in (open_patterns[full], closed):
            found.append(np.pad(rows, ((0, 0), (0, most + 1 - rows.shape[1])), constant_values=-1))
        if size == most:
            break
        top = np.minimum(last, open_patterns[:, -1])
        grown = [np.column_stack([open_patterns, (top * k) // choices])[~full] for k in range(1, choices + 1)]
        open_patterns = np.unique(np.concatenate(grown), axis=0)[:: 1 if size == 1 else choices]
    patterns = np.unique(np.concatenate(found), axis=0)
    filled = np.where(patterns >= 0, lengths[patterns], 0).sum(axis=1)
    return patterns[filled >= capacity - capacity // 1000]


def repeat_counts(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern for their lengths to add up to ``counts``.

    Multiplicative steps keep every repeat count at or above zero and never raise the error.
    """
    used = patterns >= 0
    spread = lambda repeats: np.bincount(patterns[used], np.broadcast_to(repeats[:, None], used.shape)[used], len(counts))
    gather = lambda per_length: np.where(used, per_length[patterns], 0).sum(axis=1)
    repeats = np.ones(len(patterns))
    wanted = gather(counts.astype(float))
    for _ in range(steps):
        repeats *= wanted / np.maximum(gather(spread(repeats)), 1e-9)
    return repeats


def best_fit(lengths: list[int], counts: list[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts`` items of each length, longest first, each into the fullest open sequence that takes it.

    Sequences filled alike are handled as one group, so the work depends on the lengths, not on the number of items.
    """
    by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    rooms = np.zeros(capacity + 1, bool)
    for length, left in sorted(zip(lengths, counts, strict=True), reverse=True):
        while left:
            fitting = np.flatnonzero(rooms[length:])
            if not len(fitting):
                each = capacity // length
                for n, times in ((each, left // each), (left % each, 1)):
                    if n and times:
                        by_room[capacity - n * length][(length,) * n] += times
                        rooms[capacity - n * length] = True
                break
            room = length + int(fitting[0])
            group, n = by_room[room].popitem()
            more = room // length
            taken = min(n, max(1, left // more))
            more = min(more, left)
            if n > taken:
                by_room[room][group] = n - taken
            rooms[room] = bool(by_room[room])
            rest = room - more * length
            by_room[rest][group + (length,) * more] += taken
            rooms[rest] = True
            left -= taken * more
    return [(group, n) for groups_ in by_room.values() for group, n in groups_.items()]


def plan(histogram: dict[int, int], capacity: int = 4096) -> list[tuple[tuple[int, ...], int]]:
    """Sequences for a histogram of lengths: the lengths in a sequence, and how many such sequences."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[x] for x in lengths.tolist()])
    patterns = length_patterns(lengths, capacity)
    sequences: dict[tuple[int, ...], int] = defaultdict(int)
    if len(patterns):
        repeats = repeat_counts(patterns, counts)
        for k in np.argsort(-repeats, kind="stable").tolist():
            own, each = np.unique(patterns[k][patterns[k] >= 0], return_counts=True)
            n = int(min(repeats[k], (counts[own] // each).min()))
            if repeats[k] < 1:
                break
            if n:
                counts[own] -= n * each
                sequences[tuple(sorted(lengths[patterns[k][patterns[k] >= 0]].tolist(), reverse=True))] += n
    for group, n in best_fit(lengths.tolist(), counts.tolist(), capacity):
        sequences[group] += n
    return sorted(sequences.items())


def slots(sequences: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length, rows of first rank, first sequence and offset: rank r of the length goes to sequence first + (r - first rank)."""
    rows, ranks, base = defaultdict(list), defaultdict(int), 0
    for group, n in sequences:
        offset = 0
        for length in group:
            rows[length].append((ranks[length], base, offset))
            ranks[length] += n
            offset += length
        base += n
    return {length: np.array(x, np.int64) for length, x in rows.items()}


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each row of ``pieces`` (doc_id, piece, length from 1 to ``capacity``) a ``sequence_id`` and its ``offset`` there.

    Other columns stay. Sequences are filled from offset 0 without gaps. An
    empty table stays empty; equal rows are packed each.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANKING_PARTS))
    pieces = written(pieces.withColumn("ranking_part", part), "pieces")
    sizes = pieces.groupBy("length", "ranking_part").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity`` rows
    before = Window.partitionBy("length").orderBy("ranking_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "ranking_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    order = Window.partitionBy("length", "ranking_part").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(order) - 1)
        .join(firsts, ["length", "ranking_part"])
        .withColumn("rank", F.col("rank") + F.col("first_rank"))
        .select(*[c for c in pieces.columns if c != "ranking_part"], "rank")
    )
    table = pieces.sparkSession.sparkContext.broadcast(slots(plan(histogram, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(name).to_numpy() for name in ("length", "rank"))
            placed = np.zeros((2, len(ranks)), np.int64)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                rows = table.value[length]
                slot = rows[np.searchsorted(rows[:, 0], ranks[own], side="right") - 1]
                placed[:, own] = slot[:, 1] + ranks[own] - slot[:, 0], slot[:, 2]
            kept = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(placed[0]), pa.array(placed[1])], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")
