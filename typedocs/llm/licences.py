"""Licence labels from a positional index of the rarest words of licence phrases.

A notice or clause is recognised by its mandatory phrase, and the phrase by the
few of its words that are rarest in the corpus. The index says at which place of
which notice each of them stands. A file is looked up by these words only; where
all of them stand at one distance from their places in a notice, the phrase is
searched for, and the words around are compared with the notice. So no file with
a phrase is missed. Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from typedocs.llm.licence_texts import CLAUSES

#: Phrases that name a licence outright, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, mandatory phrase and opening words of common licence notices, in lower case without punctuation.
NOTICES = [
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by-4.0", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    ("gpl", "gnu general public license", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-3.0", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "mozilla public license", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]



def _clause(line: str) -> tuple[str, str, str]:
    label, place, clause = line.split(" ", 2)
    return label, " ".join(clause.split()[int(place) :][:8]), clause


#: Whole licence texts, clause by clause, so that a part of a licence is recognised too.
NOTICES += map(_clause, CLAUSES.strip().split("\n"))

#: Rarest words of a phrase that the index holds.
INDEXED_WORDS = 3


def plain_words(text: Column) -> Column:
    """Lower-cased words (runs of ASCII letters and digits and of anything beyond ASCII), joined by one space."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def places(words: Column, phrase: str) -> Column:
    """Places (from 0) of the array ``words`` at which ``phrase`` begins."""
    parts = phrase.split()
    here = lambda at: reduce(Column.__and__, [F.get(words, at + k) == part for k, part in enumerate(parts)])
    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda at: here(at))


def has_phrase(plain: Column, phrase: str) -> Column:
    return F.contains(F.concat(F.lit(" "), plain, F.lit(" ")), F.lit(f" {phrase} "))


def word_index(plain: DataFrame, notices: list[tuple[str, str, str]] = NOTICES) -> list[tuple[int, str, int]]:
    """(notice, word, place) for the words of each notice's phrase that the fewest documents of ``plain`` hold.

    A phrase with a word that no document holds is in none, so its notice is left out.
    """
    vocabulary = sorted({word for _, phrase, _ in notices for word in phrase.split()})
    known = F.array(*[F.lit(word) for word in vocabulary])
    held = plain.select(F.explode(F.array_intersect(F.split("plain", " "), known)).alias("word"))
    documents = {row.word: row.n for row in held.groupBy("word").agg(F.count("*").alias("n")).collect()}  # a row for each word of the phrases at most
    index = []
    for k, (_, phrase, notice) in enumerate(notices):
        words = phrase.split()
        if all(word in documents for word in words):
            before, inside, _ = f" {notice} ".partition(f" {phrase} ")
            start = len(before.split()) if inside else 0
            rarest = sorted(set(words), key=lambda word: (documents[word], word))[:INDEXED_WORDS]
            index += [(k, word, start + words.index(word)) for word in rarest]
    return index


def found_notices(plain: DataFrame, notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """``doc_id``, ``notice_labels`` and ``share``, the largest part of a notice's words found in place, for documents with a notice."""
    index = word_index(plain, notices)
    if not index:
        return plain.where("false").select("doc_id", F.array().cast("array<string>").alias("notice_labels"), F.lit(0.0).alias("share"))
    indexed = Counter(k for k, _, _ in index)
    postings = F.array(*[F.struct(F.lit(k).alias("notice"), F.lit(word).alias("word"), F.lit(place).alias("place")) for k, word, place in index])
    rare = F.array(*[F.lit(word) for word in sorted({word for _, word, _ in index})])
    spark = plain.sparkSession
    table = spark.range(1).select(F.inline(postings))
    texts = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("notice"), F.lit(indexed[k]).alias("indexed"), F.lit(label).alias("label"), F.lit(phrase).alias("phrase"), F.split(F.lit(text), " ").alias("notice_words"))
        for k, (label, phrase, text) in enumerate(notices)
        if k in indexed
    ])))
    files = plain.withColumn("words", F.split("plain", " ")).where(F.size(F.array_intersect("words", rare)) >= min(indexed.values()))
    hits = files.select("doc_id", F.posexplode("words").alias("at", "word")).join(F.broadcast(table), "word")  # the index has a few words for each notice
    aligned = hits.groupBy("doc_id", "notice", (F.col("at") - F.col("place")).alias("start")).agg(F.count_distinct("word").alias("n"))
    best = aligned.join(F.broadcast(texts), "notice").where("n = indexed")
    placed = best.join(files, "doc_id").where(F.contains(F.concat(F.lit(" "), "plain", F.lit(" ")), F.concat(F.lit(" "), "phrase", F.lit(" "))))
    same = F.filter(F.sequence(F.lit(0), F.size("notice_words") - 1), lambda k: F.get("words", F.col("start") + k) == F.get("notice_words", k))
    share = F.size(same) / F.size("notice_words")
    return placed.groupBy("doc_id").agg(F.collect_set("label").alias("notice_labels"), F.max(share).alias("share"))


def licence_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and labels of every whole text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how many places
    hold a phrase of ``PHRASES``, the first and the last of them (null where
    none); ``base_labels`` from these phrases and ``labels`` with those of
    recognised notices, sorted and joined by commas; ``score``: 1 with such a
    phrase, else the part of a notice found in place. A null text counts as
    empty: no words, empty labels, score 0. Repeated rows get equal results.
    """
    plain = docs.select(docs[id_col].alias("doc_id"), plain_words(docs[text_col]).alias("plain"))
    any_phrase = reduce(Column.__or__, [has_phrase(F.col("plain"), phrase) for phrase in PHRASES])
    plain_and_words = plain.withColumn("words", F.when(any_phrase, F.split("plain", " ")))
    starts = F.when(F.col("words").isNotNull(), F.struct(*[places(F.col("words"), phrase).alias(label) for phrase, label in PHRASES.items()]))
    n_words = F.when(F.col("plain") == "", 0).otherwise(F.length("plain") - F.length(F.replace("plain", F.lit(" "))) + 1)
    based = plain_and_words.select("doc_id", n_words.cast("bigint").alias("n_words"), starts.alias("starts"))
    every = F.concat(*[F.col("starts")[label] for label in PHRASES.values()])
    own = F.array_compact(F.array(*[F.when(F.size(F.col("starts")[label]) > 0, F.lit(label)) for label in PHRASES.values()]))
    none = F.array().cast("array<string>")
    based = based.select(
        "doc_id", "n_words", F.coalesce(F.size(every), F.lit(0)).alias("n_base"), F.array_min(every).alias("first_word"), F.array_max(every).alias("last_word"),
        F.when(F.col("starts").isNull(), none).otherwise(own).alias("own"),
    )
    joined = based.join(found_notices(plain), "doc_id", "left")
    labels = F.array_union("own", F.coalesce("notice_labels", none))
    return joined.select(
        F.col("doc_id").alias(id_col), "n_words", F.when(F.col("first_word").isNull(), 0).otherwise(F.col("n_base")).cast("bigint").alias("n_base"),
        F.col("first_word").cast("bigint").alias("first_word"), F.col("last_word").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort("own"), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("own") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
