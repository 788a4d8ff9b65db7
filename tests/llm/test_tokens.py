"""Encoding, packing and fertility against the tokenizer library and plain counts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from typedocs.llm import chunk_bpe, fertility, jobs, packing
from typedocs.llm.word_tokens import open_tokenizer


def plain_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["odd", "rows"])
def test_chunks_give_the_ids_of_whole_texts(name, documents, odd_rows, word_tokenizer):
    docs = odd_rows if name == "rows" else documents[name].where("doc_id % 5 = 0 or text is null")
    tokenizer = open_tokenizer(word_tokenizer)
    encoded = chunk_bpe.encode_and_decode(docs, word_tokenizer).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(encoded) == docs.count()
    for row in encoded:
        ids = plain_ids(tokenizer, texts[row.doc_id])
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded.decode() == tokenizer.decode(ids, skip_special_tokens=False)


def test_digests_match_the_encoding(odd_rows, word_tokenizer):
    whole = {r.doc_id: r for r in chunk_bpe.encode_and_decode(odd_rows, word_tokenizer).collect()}
    for row in chunk_bpe.encoding_digests(odd_rows, word_tokenizer).collect():
        assert row.ids_sha256 == hashlib.sha256(whole[row.doc_id].ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(whole[row.doc_id].decoded).hexdigest()


def test_sequences_hold_every_piece_without_gaps(spark, documents, odd_rows, word_tokenizer):
    docs = documents["sf0.001"].select("doc_id", "text").union(odd_rows.selectExpr("doc_id + 100000", "text"))
    packed = packing.pack(packing.token_pieces(docs, word_tokenizer)).collect()
    tokenizer = open_tokenizer(word_tokenizer)
    lengths = Counter()
    for row in packed:
        lengths[row.doc_id] += row.length
    assert lengths == {r.doc_id: len(plain_ids(tokenizer, r.text)) + 1 for r in docs.collect()}
    sequences = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
    assert len(sequences) <= -(-sum(lengths.values()) // 4096) * 1.02 + 1


def test_plan_uses_every_length_once():
    rng = np.random.default_rng(3)
    for histogram in ({4096: 3}, {1: 10_000}, {3000: 5, 2000: 5}, {int(k): int(n) for k, n in zip(rng.integers(1, 4097, 900), rng.integers(1, 80, 900), strict=True)}):
        used = Counter()
        for group, n in packing.plan(histogram):
            assert sum(group) <= 4096
            for length in group:
                used[length] += n
        assert used == histogram


def test_fertility_counts_and_bands(documents, odd_rows, no_rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents["odd"].limit(300).union(odd_rows.selectExpr("doc_id + 100000", "text", "lang", "score", "length"))
    texts = {(r.doc_id, r.text or "") for r in docs.collect()}
    rows = fertility.fertility_rules(docs, model).collect()
    assert len(rows) == docs.count()
    by_id = {row.doc_id: row for row in rows}
    for doc_id, text in texts:
        words, row = text.encode().split(), by_id[doc_id]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
        lines = [x for x in text.encode().split(b"\n") if x.split()]
        assert (row.n_words, row.word_chars) == (len(words), sum(len(w.decode()) for w in words))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    assert fertility.fertility_rules(no_rows, model).count() == 0
    assert chunk_bpe.encoding_digests(no_rows, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_fertility_rejects_junk_in_every_language(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    langs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = jobs.fertility_verdicts(spark, tables).where("not base_failed").join(labels, "doc_id").join(langs, "doc_id")
    counts = {(r.lang, r.quality): (r.n, r.kept) for r in found.groupBy("lang", "quality").agg(F.count("*").alias("n"), F.count_if("kept").alias("kept")).collect()}
    for (_, quality), (n, kept) in counts.items():
        assert kept >= 0.99 * n if quality else kept <= 0.1 * n
