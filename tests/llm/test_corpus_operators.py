"""Duplicates, licences, search, models and the pipeline against plain Python over small tables."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from typedocs.llm import brown_lm, kd_search, licences, line_crf, line_runs, passages, simhash


def rows_of(frame):
    return {row.doc_id: row for row in frame.collect()}


def with_texts(documents, odd_rows):
    """Documents, and the made-up odd rows behind them."""
    docs = documents["sf0.001"].select("doc_id", "text").union(odd_rows.selectExpr("doc_id + 100000", "text"))
    return docs, sorted((r.doc_id, r.text) for r in docs.collect())


def test_passages_match_every_window(documents, odd_rows, no_rows):
    docs, texts = with_texts(documents, odd_rows)
    found, seen = rows_of(passages.without_repeats(docs)), set()
    for doc_id, text in texts:
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = hash(tuple(words[at : at + 20]))
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        row = found[doc_id]
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    assert passages.without_repeats(no_rows).count() == 0


def lines_left(texts, least_chars):
    """The lines of each text (sorted by id) that stay, by the longest match of every line with every earlier one."""
    places, left = {}, {}
    for doc_id, text in texts:
        lines, reach, runs = (text or "").split("\n"), 0, []
        for at, line in enumerate(lines):
            longest = 0
            for other, start in places.setdefault(line, []):
                n = 1
                while at + n < len(lines) and start + n < len(other) and other[start + n] == lines[at + n]:
                    n += 1
                longest = max(longest, n)
            places[line].append((lines, at))
            if longest:
                if at >= reach:
                    runs.append([at, at])
                reach = max(reach, at + longest)
                runs[-1][1] = reach
        gone = {k for a, b in runs if sum(map(len, lines[a:b])) >= least_chars for k in range(a, b)}
        left[doc_id] = None if text is None else [x for k, x in enumerate(lines) if k not in gone]
    return left


def test_line_runs_match_runs_of_every_length(spark, documents, odd_rows, no_rows):
    docs, _ = with_texts(documents, odd_rows)
    # Made-up texts: three short lines that repeat together, two runs that overlap, and a file of many lines with its copy.
    short, file = "one tiny.\ntwo tiny.\nand more.", "\n".join(f"row {k}" for k in range(3000))
    texts = [short, f"new\n{short}\nlast", "a first line\nb second\nc", "x\nb second\nc\nd fourth line", "a first line\nb second\nc\nd fourth line", file, file, "two tiny."]
    docs = docs.union(spark.createDataFrame([(200_000 + k, text) for k, text in enumerate(texts)], "doc_id bigint, text string"))
    want = lines_left(sorted((r.doc_id, r.text) for r in docs.collect()), line_runs.LEAST_CHARS)
    for row in line_runs.without_repeated_lines(docs).collect():
        left = want[row.doc_id]
        assert (row.text, row.n_lines - row.n_removed_lines) == ((None, 0) if left is None else ("\n".join(left), len(left)))
    assert line_runs.without_repeated_lines(no_rows).count() == 0


def test_columns_named_like_counts_pass_through_the_stages(spark):
    # Made-up rows that already hold columns of these names.
    docs = spark.createDataFrame([(1, "A line that stands in both texts.", 5, "x"), (2, "A line that stands in both texts.\nmore", 6, "y")], "doc_id bigint, text string, n_lines int, n_removed_lines string")
    left = corpus_pipeline.without_repeated_lines(spark, docs, "")
    assert sorted(map(tuple, left.collect())) == [(1, "A line that stands in both texts.", 5, "x"), (2, "more", 6, "y")]
    assert line_runs.without_repeated_lines(docs).columns == docs.columns


def components(codes, most_bits=4):
    first = list(range(len(codes)))
    for i in range(len(codes)):
        for j in np.flatnonzero(np.bitwise_count(codes[i] ^ codes) <= most_bits).tolist():
            a, b = first[i], first[j]
            if a != b:
                first = [min(a, b) if x in (a, b) else x for x in first]
    return first


def test_near_copies_match_all_pairs(documents, odd_rows, no_rows):
    docs, _ = with_texts(documents, odd_rows)
    rows = sorted(simhash.near_duplicates(docs).collect())
    codes = np.array([r.fingerprint for r in rows], np.int64).view(np.uint64)
    assert [r.component_id for r in rows] == [rows[k].doc_id for k in components(codes)]
    assert simhash.near_duplicates(no_rows).count() == 0


def test_dense_fingerprints_across_chunks():
    rng = np.random.default_rng(1)
    codes = np.unique(rng.integers(0, 1 << 12, 300, dtype=np.uint64) | np.uint64(7 << 60))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    i, j = simhash.close_pairs(codes[:150], codes[150:], 4)
    first = list(range(len(codes)))
    for a in range(150):
        for b in range(150, len(codes)):
            if np.bitwise_count(codes[a] ^ codes[b]) <= 4 and first[a] != first[b]:
                low, high = sorted((first[a], first[b]))
                first = [low if x == high else x for x in first]
    linked = dict(zip(i.tolist(), j.tolist(), strict=True))
    assert [linked.get(k, k) for k in range(len(codes))] == first


def test_licence_places_and_labels(documents, odd_rows, spark, no_rows):
    docs, _ = with_texts(documents, odd_rows)
    made_up = [(200_000, "Released under the MIT License. MIT-license; Apache\nLicense"), (200_001, "Licensed under CC BY-NC 4.0."), (200_002, "submit license")]
    docs = docs.union(spark.createDataFrame(made_up, "doc_id bigint, text string"))
    found = rows_of(licences.licence_labels(docs))
    for doc_id, text in ((r.doc_id, r.text or "") for r in docs.collect()):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate({c: c + 32 for c in range(65, 91)}))
        hits = [(k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        row = found[doc_id]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(hits), ",".join(sorted({x for _, x in hits})))
        assert (row.first_word, row.last_word) == (min((k for k, _ in hits), default=None), max((k for k, _ in hits), default=None))
    assert found[200_001].labels == "cc-by,cc-by-nc-4.0"
    assert licences.licence_labels(no_rows).count() == 0


def test_vector_search_matches_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.integers(-20, 21, (700, 8)), np.tile(rng.integers(-20, 21, 8), (300, 1))])
    table = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "vec_id bigint, vector array<bigint>")
    got = sorted(tuple(r) for r in kd_search.top_k(table, F.col("vec_id") % 20 == 0).collect())
    want = []
    for query in range(0, 1000, 20):
        scores = vectors @ vectors[query]
        best = [k for k in np.lexsort((np.arange(1000), -scores)).tolist() if k != query][:20]
        want += [(query, rank + 1, k, int(scores[k])) for rank, k in enumerate(best)]
    assert got == want
    assert kd_search.top_k(table.where("false"), F.lit(True)).count() == 0


def test_class_model_counts_and_beats_word_frequency(documents, odd_rows, no_rows):
    docs, texts = with_texts(documents, odd_rows)
    tokens = {doc_id: [*(text or "").encode().lower().split(), b"\n"] for doc_id, text in texts}
    counts = Counter(t for doc_id, own in tokens.items() if doc_id % 5 for t in own)
    found = rows_of(brown_lm.class_model_scores(docs, F.col("doc_id") % 5 != 0))
    total = counts.total()
    for doc_id, own in tokens.items():
        base = sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (found[doc_id].n_tokens, found[doc_id].n_known, found[doc_id].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert abs(found[doc_id].base_score - base) <= 1e-6 * abs(base)
    held_out = [row for doc_id, row in found.items() if doc_id % 5 == 0]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert brown_lm.class_model_scores(no_rows, F.lit(True)).count() == 0


def test_line_model_tells_held_out_documents_apart(spark, data_dir, odd_rows, no_rows):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labelled = docs.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")
    model = line_crf.train(docs.where("doc_id % 5 <> 0"), labelled)
    held_out = line_crf.score(labelled.where("doc_id % 5 = 0"), model).join(labelled.select("doc_id", "quality"), "doc_id").collect()
    assert sum((row.score >= 0.3) == bool(row.quality) for row in held_out) >= 0.95 * len(held_out)
    assert all(0 <= row.score <= 1 for row in line_crf.score(odd_rows, model).collect())
    assert line_crf.keep_good(odd_rows, model).columns == odd_rows.columns
    assert line_crf.score(no_rows, line_crf.train(no_rows, no_rows.withColumn("quality", F.lit(1)))).count() == 0


def test_marginals_match_enumeration():
    rng = random.Random(2)
    scores, counts = np.array([rng.uniform(-2, 2) for _ in range(6)]), np.array([4, 2])
    changes = np.array([[0.7, -0.2], [0.1, 0.4]])
    got, _ = line_crf.marginals(scores, counts, changes)
    for start, n in ((0, 4), (4, 2)):
        weights, good = 0.0, np.zeros(n)
        for code in range(1 << n):
            labels = [code >> k & 1 for k in range(n)]
            weight = np.exp(sum((1 if y else -1) * scores[start + k] / 2 for k, y in enumerate(labels)) + sum(changes[a, b] for a, b in zip(labels, labels[1:], strict=False)))
            weights, good = weights + weight, good + weight * np.array(labels)
        assert np.allclose(got[start : start + n], good / weights)


def test_documents_without_an_id_stay_and_take_no_lines(spark):
    # Made-up texts: two share a line, one of them without an id; the third stands alone.
    shared = "This line stands in two of the documents."
    rows = [(None, f"{shared}\nOnly the first has this one."), (7, f"{shared}\nAnd only the second has that."), (None, "Something else entirely, found nowhere else.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for stage in (corpus_pipeline.without_repeated_lines, corpus_pipeline.without_near_copies):
        docs = stage(spark, docs, "")
        assert {tuple(row) for row in docs.collect()} == set(rows)


def test_licences_are_found_by_their_phrase_or_a_later_clause(spark):
    # Made-up files: two name a licence in other words than its notice, the third holds only a late clause of one.
    texts = [
        "Licensed under the GNU Lesser General Public License.",
        "Mozilla Public License 2.0",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "No licence here.",
    ]
    found = rows_of(licences.licence_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [found[k].labels for k in range(4)] == ["lgpl", "mpl-2.0", "mit", ""]
    assert [found[k].score > 0 for k in range(4)] == [True, True, True, False]


def test_words_without_known_neighbours_join_the_largest_class(spark):
    # Made-up text: "x" and "y" stand between unknown words only.
    blocks = brown_lm._blocks(spark.createDataFrame([(1, "a b a b u x v u y v")], "doc_id bigint, text string"), F.lit(True), "doc_id", "text")
    table = np.ones((4, 4))
    table[:, 3] = 5
    seeds = {b"a": 1, b"b": 2, brown_lm.END: 0}
    row = brown_lm._votes(blocks, seeds, table, rounds=0).first()
    found = {bytes(word): (own, votes) for word, own, votes in zip(row.words, row.classes, row.votes, strict=True)}
    assert found[b"x"] == found[b"y"] == (3, 0)
    assert found[b"a"] == (1, 2) and found[b"v"][1] == 2
    row = brown_lm._votes(blocks, seeds, table, rounds=1).first()
    assert list(row.votes) == list(row.counts)  # by now x and y have neighbours with a class


def test_class_model_keeps_few_blocks_in_a_file(spark, monkeypatch):
    docs = spark.range(40).coalesce(1).selectExpr("id AS doc_id", "concat_ws(' ', 'word', id, id % 7) AS text")
    whole = rows_of(brown_lm.class_model_scores(docs, F.lit(True)))
    monkeypatch.setattr(brown_lm, "BLOCK_BYTES", 200)
    scores = brown_lm.class_model_scores(docs, F.lit(True))
    rows = [pq.read_metadata(name.removeprefix("file://")).num_rows for name in scores.inputFiles() if "/blocks-" in name]
    assert sum(rows) > 10 and max(rows) <= brown_lm.FILE_BLOCKS
    assert {k: row.base_score for k, row in rows_of(scores).items()} == {k: row.base_score for k, row in whole.items()}


def test_class_model_grows_with_the_vocabulary():
    sizes = [brown_lm.model_size(n) for n in (0, 10**4, 10**6, 10**9)]
    assert sizes == sorted(sizes) and sizes[2] == (1000, 64) and sizes[3] == (10_000, 640)


def test_every_document_is_packed(spark):
    docs = spark.createDataFrame([(1, "Some text."), (2, ""), (3, None)], "doc_id bigint, text string")
    assert {row.doc_id for row in corpus_pipeline.packed(spark, docs, "").collect()} == {1, 2, 3}
