"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables, and returns a table; ``run`` writes it as Parquet and gives it
to the next stage. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from typedocs.llm import jobs, line_crf, line_runs, packing, passages, simhash
from typedocs.llm.texts import written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines look bad to the line model, which is fitted on the labelled ones."""
    return line_crf.keep_good(docs, line_crf.train(docs, jobs.quality_marks(spark, sf_dir)))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out of the texts that earlier documents have, alone or in runs."""
    return _retexted(docs, line_runs.without_repeated_lines(docs, counted=False))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and every document without an id."""
    groups = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_semi").union(docs.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of the texts that earlier documents have word for word."""
    kept = passages.without_repeats(docs).select("doc_id", F.col("text").alias("_kept"), F.col("n_removed").alias("_n"))
    joined = docs.join(kept.where("_n > 0").dropDuplicates(["doc_id"]), "doc_id", "left")
    return _retexted(docs, joined.withColumn("text", F.coalesce("_kept", "text")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences; a document without text is its end token alone."""
    return packing.pack(packing.token_pieces(docs, jobs.tokenizer("word_bpe_49k.json")))


def _retexted(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, its ``n_chars`` counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


STAGES = [
    ("line quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
