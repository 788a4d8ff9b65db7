"""How corpus filters overlap, from the potential of the game in which they remove documents.

A coalition is a set of filters that run; its worth is the number of documents
that at least one of them removes. The potential of a coalition is that worth
plus the potentials of the coalitions with one filter less, divided by its size.
A filter's Shapley value, its mean share over all orders, is the potential of all
filters minus the potential of all but this one. What a filter removes at some
step of an order is the worth of the filters up to it minus that of those before.

Whatever the number of documents, only one count for each set of failed filters is
needed, so the potentials and steps are columns over a table with one row a part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, functions as F

from typedocs.llm.texts import map_texts

#: Bit k of a set of failed filters stands for letter k.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ALL = (1 << len(FILTERS)) - 1
UPPER = bytes(range(65, 91))
CONTINUED = bytes(range(128, 192))
SYMBOLS = re.compile(rb"[#$%&*|]").search


def failed_filters(text: bytes) -> int:
    """Filters A to D that ``text`` fails: few words, repeated words, many capitals, symbols."""
    words = text.split()
    characters = len(text.translate(None, CONTINUED))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, UPPER))) > 10 * characters) << 2
        | (SYMBOLS(text) is not None) << 3
    )


def _judged(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """For each row: its id, part, digest of the text, and the filters that the text alone fails."""

    def work(batches: Iterator[list[list]]) -> Iterator[list[list]]:
        for ids, texts, parts in batches:
            yield [ids, [part or "" for part in parts], [blake2b(text, digest_size=16).digest() for text in texts], [failed_filters(text) for text in texts]]

    return map_texts(docs, work, f"id {dict(docs.dtypes)[id_col]}, part string, digest binary, failed int", id_col, text_col, (part_col,))


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``part``, ``failed`` (a set of filters), and how many documents fail just these: ``n``, of them ``good`` and ``toxic``.

    E fails on documents whose text a smaller id has too. Documents are counted
    by text and part before copies are told apart, so a text with very many
    copies is a few rows by then. Rows without an id fail E never and are no one's
    original; neither are rows that share the smallest id. An id with several
    labels counts as good or toxic if one of them says so.
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = _judged(docs, id_col, text_col, part_col).join(marks, "id", "left")
    kind = ["digest", "failed", "part", "good", "toxic"]
    by_id = known.select("id", "digest", "failed", "part", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]).groupBy("id", *kind).agg(F.count("*").alias("n"))
    kinds = by_id.groupBy(*kind).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"),
    )
    originals = kinds.groupBy("digest").agg(F.min("first.id").alias("original"))
    is_first = F.coalesce(F.col("first.id") == F.col("original"), F.lit(False))
    told = kinds.join(originals, "digest").withColumn("kept", F.col("n_unnamed") + F.when(is_first, F.col("first.n")).otherwise(0))
    split = F.explode(F.array(F.struct("failed", F.col("kept").alias("n")), F.struct((F.col("failed") + COPY).alias("failed"), (F.col("n") - F.col("kept")).alias("n"))))
    rows = told.select("part", "good", "toxic", split.alias("x")).select("part", "good", "toxic", "x.*")
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    return rows.groupBy("part", "failed").agg(total("n").alias("n"), total(F.when(F.col("good"), F.col("n"))).alias("good"), total(F.when(F.col("toxic"), F.col("n"))).alias("toxic"))


def _worth(what: str) -> Column:
    """For each coalition, in order of its bits: documents that it removes."""
    return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(own) != 0, F.col(what)).otherwise(0)) for own in range(ALL + 1)])


def with_potentials(parts: DataFrame) -> DataFrame:
    """``parts`` with ``potential``: for each coalition of ``removed``, its potential times the factorial of its size, a whole number."""
    names = [f"_p{own}" for own in range(ALL + 1)]
    found = parts.withColumn(names[0], F.lit(0).cast("bigint"))
    for size in range(1, len(FILTERS) + 1):
        found = found.withColumns({
            names[own]: sum((F.col(names[own ^ 1 << k]) for k in range(len(FILTERS)) if own >> k & 1), F.get("removed", F.lit(own)) * factorial(size - 1))
            for own in range(ALL + 1) if own.bit_count() == size
        })
    return found.withColumn("potential", F.array(*names)).drop(*names)


def removal_steps(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from the table of ``failure_counts``.

    ``kept`` documents remain after the step, ``removed`` go at it;
    ``redundant`` ones fail its filter but went before, ``unique_fails`` fail no
    other filter; ``good_lost`` and ``toxic_lost`` are parts of ``removed``.
    ``shapley`` is the sum of what the filter removes over all orders.
    """
    parts = with_potentials(counts.groupBy("part").agg(F.sum("n").alias("n"), _worth("n").alias("removed"), _worth("good").alias("good"), _worth("toxic").alias("toxic")))
    order = F.explode(F.lit(["".join(letters) for letters in permutations(FILTERS)]))
    steps = parts.select("*", order.alias("filter_order")).select("*", F.explode(F.lit([*range(1, len(FILTERS) + 1)])).alias("step"))
    chosen = lambda at: sum(F.when(at(F.instr("filter_order", letter)), 1 << k).otherwise(0) for k, letter in enumerate(FILTERS))
    steps = steps.withColumn("own", chosen(lambda at: at == F.col("step"))).withColumn("before", chosen(lambda at: at < F.col("step")))
    after = F.col("before") + F.col("own")
    gained = lambda worth: F.get(worth, after) - F.get(worth, F.col("before"))
    rest = F.lit(ALL) - F.col("own")
    return steps.select(
        "part", "filter_order", "step", (F.col("n") - F.get("removed", after)).alias("kept"), gained("removed").alias("removed"),
        (F.get("removed", F.col("own")) - gained("removed")).alias("redundant"), (F.get("removed", F.lit(ALL)) - F.get("removed", rest)).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(ALL)) - len(FILTERS) * F.get("potential", rest)).alias("shapley"),
    )
