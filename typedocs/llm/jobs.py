"""Ready-made corpus jobs: each takes the session and a folder of tables and returns its result.

``documents.parquet`` there holds doc_id and text, with lang and source;
``labels.parquet`` the quality marks of some documents; ``benchmark.parquet``
test items; ``embeddings.parquet`` vectors. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from typedocs.llm import brown_lm, chunk_bpe, decontamination, dual_tree, fertility, filter_audit, kd_search, licences, line_crf, line_runs, packing, passages, simhash


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fertility_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep by how well two public vocabularies fit them, one made for many languages; the measures shown are the first one's."""
    many_languages = (tokenizer("byte_bpe_multi_50k.tiktoken"),)
    return fertility.fertility_rules(_table(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model"), rank_paths=many_languages).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "chars_per_token", "byte_share", "entropy_share",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of at most 4096."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces)


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return chunk_bpe.encoding_digests(_table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality by its lines; one document in five is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _id_remainder(5) == 0
    model = line_crf.train(docs.where(~held_out), quality_marks(spark, tables_dir))
    return line_crf.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of labelled documents with their ``quality`` mark."""
    return _table(spark, tables_dir, "labels")


def _id_remainder(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are copies of each other but for small changes."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages found earlier, and a digest of what is left."""
    return passages.without_repeats(_table(spark, tables_dir, "documents")).drop("text")


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names or quotes."""
    return licences.licence_labels(_table(spark, tables_dir, "documents"))


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_runs.without_repeated_lines(docs)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches among all vectors for every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", kd_search.whole_steps(F.col("embedding")).alias("vector"))
    return kd_search.top_k(vectors.where("vector is not null"), F.col("vec_id") % 20 == 0)


def class_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a class-based model; one document in seven is held out of learning."""
    scored = brown_lm.class_model_scores(_table(spark, tables_dir, "documents"), _id_remainder(7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_removal_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes in each order of them, by language, with its share over all orders."""
    counts = filter_audit.failure_counts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return filter_audit.removal_steps(counts)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and of which items."""
    hits = decontamination.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit, n_items = F.size("hits").cast("bigint"), F.size("items").cast("bigint")
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), n_items.alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of four bytes for every vector, its error, and a digest of the codebooks."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "label", kd_search.whole_steps(F.col("embedding"), 1024).alias("vector"))
    encoded, codebooks = dual_tree.train_and_encode(vectors, keep="label")
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("codes", lambda x: F.lpad(F.hex(x), 2, "0")), ""))
    return dual_tree.with_group_error(encoded, "label").select(
        "vec_id", code.alias("code"), "error", F.col("group_error").alias("label_error"), F.lit(digest).alias("codebooks_sha256")
    )
