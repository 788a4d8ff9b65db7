"""Passages of benchmark items in documents, found by one Aho-Corasick automaton.

Questions and answers are lower-cased (A-Z) and cut into words of ASCII letters,
digits and anything beyond ASCII. Each window of ten such words is a pattern; an
item with fewer is one pattern as a whole. The automaton holds the patterns of
all items and reads the words of a text once, whatever the number of items.
Words that are hit keep their place in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, functions as F

from typedocs.llm.texts import map_texts

WINDOW = 10
#: A-Z in lower case, and every ASCII character outside words a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")
#: Text of the benchmark that one automaton holds; a worker needs about 200 times as much memory. A larger benchmark takes several.
AUTOMATON_BYTES = 1_000_000
HITS = "n_words bigint, hits array<struct<word:int,start:int,end:int>>, items array<string>"


class Index(NamedTuple):
    """Numbers of the benchmark's words, and the automaton over these numbers, which gives (length, items) at the end of a window."""

    words: dict[bytes, int]
    automaton: ahocorasick.Automaton


@lru_cache(maxsize=1)
def index(items: tuple[tuple[str | None, str], ...], window: int) -> Index | None:
    """The automaton over all windows of ``items`` (id and text); None if there is no word in them."""
    numbers: dict[bytes, int] = {}
    windows: defaultdict[tuple[int, ...], set[str | None]] = defaultdict(set)
    for item, text in items:
        words = tuple(numbers.setdefault(word, len(numbers) + 1) for word in text.encode().translate(NORMAL).split())
        for at in range(max(len(words) - window, 0) + 1 if words else 0):
            windows[words[at : at + window]].add(item)
    if not windows:
        return None
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for key, owners in windows.items():
        automaton.add_word(key, (len(key), owners))
    automaton.make_automaton()
    return Index(numbers, automaton)


def places(text: bytes, hit: set[int]) -> list[dict[str, int]]:
    """Where the words numbered in ``hit`` stand in ``text``, in characters."""
    characters = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)]).tolist()
    found = enumerate(WORD.finditer(text.translate(NORMAL)))
    return [{"word": k, "start": characters[m.start()], "end": characters[m.end()]} for k, m in found if k in hit]


def _scan(docs: DataFrame, items: tuple[tuple[str | None, str], ...], window: int, id_col: str, text_col: str, marks: dict[str, str]) -> DataFrame:
    """``id_col``, any ``marks`` columns (name to type) and ``HITS`` for every row, by the automaton over ``items``."""

    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        known = index(items, window)
        for ids, texts, *others in batches:
            counts, hits, owners = [], [], []
            for text in texts:
                words = text.translate(NORMAL).split()
                hit: set[int] = set()
                own: set[str | None] = set()
                if known:
                    number = known.words.get
                    for end, (length, found) in known.automaton.iter(tuple([number(word, 0) for word in words])):
                        hit.update(range(end + 1 - length, end + 1))
                        own |= found
                counts.append(len(words))
                hits.append(places(text, hit) if hit else [])
                owners.append(sorted(own - {None}))
            yield [ids, *others, counts, hits, owners]

    schema = ", ".join([f"{id_col} {dict(docs.dtypes)[id_col]}", *[f"{name} {kind}" for name, kind in marks.items()], HITS])
    return map_texts(docs, work, schema, id_col, text_col, tuple(marks))


def benchmark_hits(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """For each row of ``docs``: its id, ``n_words``, the ``hits`` and the sorted ids of ``items`` found in it.

    A hit is a word inside any occurrence of a window, with its number (from 0)
    and its place in the original text (characters, end excluded). Null texts
    have no words; rows that repeat are judged each. Words of an item without
    an id are hit, but ``items`` cannot name it. The benchmark goes to the
    workers in parts of about ``automaton_bytes``; beyond one part the texts are
    read once for each.
    """
    items = items.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // automaton_bytes)
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    scanned = lambda rows, k, marks: _scan(rows, tuple(map(tuple, items.where(part == k).collect())), window, id_col, text_col, marks)
    if parts == 1:
        return scanned(docs, 0, {})
    # Rows with the same id and text are one group, and come out as often as they went in.
    rows = docs.select(id_col, text_col, F.sha2(text_col, 256).alias("_text"))
    found = scanned(rows, 0, {"_text": "string"})
    for k in range(1, parts):
        found = found.union(scanned(rows, k, {"_text": "string"}))
    merged = found.groupBy(id_col, "_text").agg(
        F.first("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), (F.count("*") / parts).cast("int").alias("_rows"),
    )
    return merged.withColumn("_rows", F.explode(F.sequence(F.lit(1), "_rows"))).select(id_col, "n_words", "hits", "items")
