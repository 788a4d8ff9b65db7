"""Removal of repeated runs of lines, found on the suffix array of all line sequences by prefix doubling.

A suffix is a document from one of its lines on. Round j names the first 2^j
lines of each suffix: the name is made of the names of its two halves. Suffixes
with equal names stand side by side in the suffix array, in an interval whose
common prefix is 2^j lines or longer. A suffix alone in its interval shares no
more lines with any other and leaves; the rest goes into the next round, until
none is left. Any repeated run is covered by two such prefixes that overlap, one
from its start and one up to its end, so joining the later copies of the longest
prefixes where they overlap gives the maximal runs. Everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from typedocs.llm.texts import written

#: Runs with fewer characters than this, such as a lone "Yes.", may repeat.
LEAST_CHARS = 20
COUNTS = ("n_lines", "n_removed_lines")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``runs`` of lines (``first`` from 0, ``last``) that earlier lines have too, in order.

    Earlier lines stand in a document with a smaller id, or further up in the
    same one. Runs that overlap are one. Documents without an id have no place
    in this order and are left out.
    """
    lines = docs.where(docs[id_col].isNotNull()).select(docs[id_col].alias("doc_id"), F.posexplode(F.split(docs[text_col], "\n")).alias("line", "content"))
    names = lines.select("doc_id", "line", F.xxhash64("content").alias("name"))
    size, later = 1, []
    while True:
        here = F.struct("doc_id", "line")
        intervals = names.groupBy("name").agg(F.min(here).alias("source"), F.count("*").alias("n")).where("n > 1").select("name", "source")
        tied = names.join(intervals, "name").dropDuplicates(["doc_id", "line"])
        tied = written(tied.select("doc_id", "line", "name", (here != F.col("source")).alias("later")), "line_runs")
        later.append(tied.where("later").select("doc_id", "line", (F.col("line") + size - 1).alias("last")))
        if tied.isEmpty():
            break
        next_half = tied.select("doc_id", (F.col("line") - size).alias("line"), F.col("name").alias("next_name"))
        names = tied.join(next_half, ["doc_id", "line"]).select("doc_id", "line", F.xxhash64("name", "next_name").alias("name"))
        size *= 2
    longest = reduce(DataFrame.union, later).groupBy("doc_id", "line").agg(F.max("last").alias("last"))
    by_line = Window.partitionBy("doc_id").orderBy("line")  # at most the lines of one document
    apart = F.col("line") > F.max("last").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    begun = longest.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("run", F.sum("apart").over(by_line))
    joined = begun.groupBy("doc_id", "run").agg(F.min("line").alias("first"), F.max("last").alias("last"))
    return joined.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def without_repeated_lines(
    docs: DataFrame, least_chars: int = LEAST_CHARS, counted: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with all its columns and rows, repeated runs of ``least_chars`` characters or more taken out of the text.

    With ``counted`` come ``n_lines`` and ``n_removed_lines``, in place of any
    columns of these names. A copy of a whole document keeps an empty text. A
    null text stays null, with no lines. Ids are expected to be unique: rows that
    share one must be equal, and get equal results. A row without an id is left
    as it is, and no other loses lines to it.
    """
    found = repeated_runs(docs, id_col, text_col).select(F.col("doc_id").alias("_removed_id"), F.col("runs").alias("_runs"))
    joined = docs.join(found, docs[id_col] == F.col("_removed_id"), "left").withColumn("_lines", F.split(text_col, "\n"))
    chars = lambda run: F.length(F.array_join(F.slice("_lines", run["first"] + 1, run["last"] - run["first"] + 1), ""))
    long = F.filter("_runs", lambda run: chars(run) >= least_chars)
    removed = joined.withColumn("_removed", F.flatten(F.transform(long, lambda run: F.sequence(run["first"], run["last"]))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    unchanged = F.coalesce(F.size("_removed"), F.lit(0)) == 0
    text = F.when(unchanged, F.col(text_col)).otherwise(F.array_join(F.transform(kept, lambda k: F.get("_lines", k)), "\n"))
    columns = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns if not (counted and c in COUNTS)]
    if counted:
        n_lines = F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines"))
        columns += [n_lines.alias(COUNTS[0]), F.when(unchanged, 0).otherwise(F.size("_removed")).alias(COUNTS[1])]
    return removed.select(*columns)
