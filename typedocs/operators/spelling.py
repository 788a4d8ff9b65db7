"""Misspelt titles and the title that was probably meant.

Two titles at most two edits apart become equal once up to two characters are
deleted from each. So every title is listed under the digests of all its forms
with up to two deletions, and only titles that share a form are compared. Forms
are nearly whole titles, which keeps these groups small even if thousands of
titles share a word. The forms of a long title would be too many; long titles are
cut into three pieces instead, one of which two edits must leave whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
#: Titles with up to this many characters are compared by their forms, those with nearly as many or more by pieces.
LONG = 64


def _deletions(text: Column) -> Column:
    """``text`` without each one of its characters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _forms(text: Column) -> Column:
    once = _deletions(text)
    return F.array_distinct(F.transform(F.concat(F.array(text), once, F.flatten(F.transform(once, _deletions))), lambda form: F.xxhash64(form)))


def _piece(text: Column, of_length: Column, number: int, shift: Column) -> Column:
    """Digest of the piece that a title of ``of_length`` characters has at this place, read from ``text`` with a shift."""
    start, end = F.floor(of_length * number / 3), F.floor(of_length * (number + 1) / 3)
    return F.xxhash64(of_length, F.lit(number), F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int")))


def _close_pairs(titles: DataFrame) -> DataFrame:
    """``title, bulletins, suggestion, suggestion_bulletins`` of titles that may be close, the second having more rows; some pairs repeat."""
    length, title = F.length("title"), F.col("title")
    short, long = titles.where(length <= LONG), titles.where(length > LONG - MOST_EDITS)
    own = short.select("title", "bulletins", F.explode(_forms(title)).alias("key"))
    spread = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    read = F.flatten(F.flatten(F.transform(spread, lambda more: F.transform(spread, lambda shift: F.array(*[_piece(title, length + more, k, shift) for k in range(3)])))))
    cut = F.array(*[_piece(title, length, k, F.lit(0)) for k in range(3)])
    pieces = long.select("title", "bulletins", F.explode(F.array_distinct(read)).alias("key"))
    listed = own.unionByName(long.select("title", "bulletins", F.explode(cut).alias("key")))
    other = listed.select("key", F.col("title").alias("suggestion"), F.col("bulletins").alias("suggestion_bulletins"))
    return own.unionByName(pieces).join(other, "key").where("suggestion_bulletins > bulletins").drop("key")


def spelling_fixes(titles: DataFrame) -> DataFrame:
    """Titles with a more frequent title at most two edits away: the nearest, then most frequent, then least one is suggested.

    ``titles`` has one row per bulletin, with its ``title``; null and empty ones
    are left out. An edit inserts, deletes or replaces one character.
    """
    counts = titles.where("title <> ''").groupBy("title").agg(F.count("*").alias("bulletins"))
    distance = F.levenshtein("title", "suggestion", MOST_EDITS)
    close = _close_pairs(counts).withColumn("distance", distance).where("distance BETWEEN 1 AND 2")
    best = F.min(F.struct("distance", (-F.col("suggestion_bulletins")).alias("order"), "suggestion", "suggestion_bulletins")).alias("b")
    return close.groupBy("title", "bulletins").agg(best).select("title", "bulletins", "b.suggestion", "b.suggestion_bulletins", "b.distance")
