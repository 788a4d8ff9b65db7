"""Removal of passages that repeat word for word, on a compacted De Bruijn graph of word windows.

Each window of 20 consecutive words is an edge of the graph. Repeated text is a
path of such edges, and most edges of a path can be handled together:

1. The least hashed 8-word group of a window, its anchor, depends on the
   window's words alone. Consecutive windows with one anchor form a path. Only
   paths whose anchor occurs more than once can hold a repeated window.
2. Equal paths are joined on a hash of their words. All but the first of them,
   by source coordinates (document, position), are copies from end to end.
3. The first of each path is taken apart: its windows are joined with those of
   other first paths, which finds repeats that begin or end inside a path.

So one row stands for up to 13 windows, and a passage shared by very many
documents costs one partial minimum per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from typedocs.llm.texts import WHITE_SPACE, map_texts, written

WINDOW = 20
#: Bits of an anchor's hash. Equal hashes of different anchors only mean more paths to compare.
ANCHOR_BITS = 40
MULTIPLIER = 0x9E3779B97F4A7C15
REMEMBERED_WORDS = 500_000


class WordHashes(dict):
    """64-bit hashes of the words a worker has met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value


def _joined(hashes: np.ndarray, width: int, shift: int) -> np.ndarray:
    """Hash of each item of ``hashes``, which stands for ``width`` words, with the one ``shift`` words on."""
    return hashes[:-shift] * np.uint64(pow(MULTIPLIER, width, 1 << 64)) + hashes[shift:]


def windows(words: list[bytes], known: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of ``words``, each path's anchor, and the windows at which paths start."""
    if len(words) < WINDOW:
        none = np.empty(0, np.uint64)
        return none, none, np.empty(0, int)
    one = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    two = _joined(one, 1, 1)
    four = _joined(two, 2, 2)
    eight = _joined(four, 4, 4)
    sixteen = _joined(eight, 8, 8)
    whole = sixteen[:-4] * np.uint64(MULTIPLIER) + four[16:]
    whole ^= whole >> np.uint64(31)
    least = eight * np.uint64(0xC2B2AE3D27D4EB4F)
    least ^= least >> np.uint64(29)
    place = np.arange(len(least))
    for step in (1, 2, 4, 5):  # the leftmost least of 2, 4, 8 and then all 13 groups of a window
        right = least[step:] < least[:-step]
        least = np.where(right, least[step:], least[:-step])
        place = np.where(right, place[step:], place[:-step])
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return whole, least[starts] >> np.uint64(64 - ANCHOR_BITS), starts


def _anchors(docs: DataFrame) -> DataFrame:
    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        known = WordHashes()
        for ids, texts in batches:
            yield [ids, [windows(text.split(), known)[1].astype(np.int64) for text in texts]]

    return map_texts(docs, work, "doc_id bigint, anchors array<bigint>")


def _paths(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Every document's words, counted and digested, and the paths whose anchors ``repeated`` lists for it: hash, first window, window hashes.

    Only documents with such paths keep their text, packed.
    """
    from zstandard import ZstdCompressor, ZstdDecompressor

    def pack(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        packer = ZstdCompressor(level=1)
        for ids, texts in batches:
            yield [ids, [packer.compress(text) for text in texts]]

    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        known, unpacker = WordHashes(), ZstdDecompressor()
        for ids, packed, numbers in batches:
            rows = []
            for i, body, chosen in zip(ids, packed, numbers, strict=True):
                own: tuple[list, list, list] = ([], [], [])
                words = unpacker.decompress(body).split()
                if chosen:
                    whole, _, first = windows(words, known)
                    stops = np.r_[first[1:], len(whole)]
                    at = np.unique([k for k in chosen if k < len(first)]).astype(int)
                    a, b = first[at], stops[at]
                    path = (whole[a] * np.uint64(MULTIPLIER) ^ whole[b - 1]) * np.uint64(MULTIPLIER) + (b - a).astype(np.uint64)
                    signed = whole.view(np.int64)
                    own = (path.view(np.int64).tolist(), a.tolist(), [signed[x:y] for x, y in zip(a.tolist(), b.tolist(), strict=True)])
                rows.append((i, len(words), hashlib.sha256(b" ".join(words)).hexdigest(), body if chosen else None, *own))
            yield list(zip(*rows, strict=True))

    packed = map_texts(docs, pack, "doc_id bigint, packed binary").join(repeated, "doc_id", "left")
    schema = "doc_id bigint, n_words bigint, words_sha256 string, packed binary, path array<bigint>, start array<int>, windows array<array<bigint>>"
    return map_texts(packed, work, schema, "doc_id", "packed", ("numbers",))


def repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``words_sha256``, the text ``packed`` with zstd, and ``copied``: runs (start, n) of windows that also start earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one. ``copied`` is null where there is none; then ``packed`` may be null too. A null text counts as empty.
    Ids are expected to be unique: rows that share one must be equal, and get
    equal results. A row without an id is left as it is.
    """
    docs = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))
    anchors = _anchors(docs).select("doc_id", F.posexplode("anchors").alias("number", "anchor"))
    often = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = anchors.join(often, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list("number").alias("numbers"))
    found = written(_paths(docs, repeated), "paths")

    paths = found.select("doc_id", F.explode(F.arrays_zip("path", "start", "windows")).alias("p")).select("doc_id", "p.*")
    here = F.struct("doc_id", "start")
    first = paths.groupBy("path").agg(F.min(here).alias("source"))
    taken_apart = F.when(here == F.col("source"), F.col("windows")).alias("windows")
    sourced = written(paths.join(first, "path").select("doc_id", "start", F.size("windows").alias("n"), taken_apart), "sourced_paths")
    copies = sourced.where("windows is null").select("doc_id", "start", "n")
    edges = sourced.where("windows is not null").select("doc_id", "start", F.posexplode("windows").alias("k", "window"))
    edges = edges.select("doc_id", (F.col("start") + F.col("k")).alias("start"), "window")
    first_edge = edges.groupBy("window").agg(F.min(here).alias("source"), F.count("*").alias("n")).where("n > 1").select("window", "source")
    inside = edges.join(first_edge, "window").where(here != F.col("source")).select("doc_id", "start", F.lit(1).alias("n"))
    copied = copies.union(inside).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("copied"))
    return found.select("doc_id", "n_words", "words_sha256", "packed").join(copied, "doc_id", "left")


def removed_words(n_words: int, copied: list[dict]) -> np.ndarray:
    """Which words the ``copied`` windows cover."""
    change = np.zeros(n_words + 1, int)
    runs = np.array([(run["start"], run["start"] + run["n"] + WINDOW - 1) for run in copied])
    np.add.at(change, runs[:, 0], 1)
    np.add.at(change, runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def without(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without the ``removed`` words and the white space after each; the rest stays as it is."""
    space = np.isin(np.frombuffer(text, np.uint8), np.frombuffer(WHITE_SPACE, np.uint8))
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    keep = np.repeat(np.r_[True, ~removed], np.diff(np.r_[0, starts, len(text)]))
    return np.frombuffer(text, np.uint8)[keep].tobytes()


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by one space) and the kept ``text``.

    Every word inside a window of 20 words that also starts earlier is removed;
    windows are judged on the texts as given. ``text`` is null where nothing is removed.
    """
    from zstandard import ZstdDecompressor

    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        unpacker = ZstdDecompressor()
        for ids, packed, copied, counts, digests in batches:
            rows = []
            for i, body, runs, n, digest in zip(ids, packed, copied, counts, digests, strict=True):
                if not runs:
                    rows.append((i, n, 0, digest, None))
                    continue
                text, removed = unpacker.decompress(body), removed_words(n, runs)
                text = without(text, removed)
                rows.append((i, n, int(removed.sum()), hashlib.sha256(b" ".join(text.split())).hexdigest(), text))
            yield list(zip(*rows, strict=True))

    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, text string"
    return map_texts(repeats(docs, id_col, text_col), work, schema, "doc_id", "packed", ("copied", "n_words", "words_sha256"))
