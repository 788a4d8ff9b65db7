"""Filter audit, benchmark passages and vector codes against plain Python over small tables."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from typedocs.llm import decontamination, dual_tree, filter_audit, jobs

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def failures(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    marks = [
        len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        bool(re.search(r"[#$%&*|]", text)), is_copy,
    ]
    return {letter for letter, failed in zip("ABCDE", marks, strict=True) if failed}


def audit_by_hand(docs, labels):
    """Every part's rows by running the filters in each order; ``docs`` are (id, text, part)."""
    least = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    judged = defaultdict(list)
    for doc_id, text, part in docs:
        copy = doc_id is not None and least[text or ""] < doc_id
        judged[part or ""].append((failures(text or "", copy), *labels.get(doc_id, (0, 0))))
    want = set()
    for part, rows in judged.items():
        removed_in = Counter()
        found = []
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[0]]
                left = [r for r in left if letter not in r[0]]
                removed_in[letter] += len(gone)
                failing = sum(letter in r[0] for r in rows)
                found.append((
                    letter, part, "".join(order), step, len(left), len(gone), failing - len(gone), sum(r[0] == {letter} for r in rows),
                    sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone),
                ))
        want |= {(*row[1:], removed_in[row[0]]) for row in found}
    return want


def test_filter_steps_match_running_every_order(spark, tables):
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    got = jobs.filter_removal_steps(spark, tables)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r) for r in got.collect()} == audit_by_hand(docs, labels)


def test_filter_steps_of_odd_rows(spark, odd_rows, no_rows):
    # Made-up rows: no id, a shared id in two languages, and labels that repeat.
    rows = [(None, "same", "x"), (None, "same", "y"), (3, "same", "x"), (3, "same", "y"), (4, "same", "x"), (5, None, None), (6, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(3, 0, 1), (3, 1, None), (4, 1, 0)], "doc_id bigint, quality int, toxic int")
    steps = filter_audit.removal_steps(filter_audit.failure_counts(docs, labels))
    assert {tuple(r) for r in steps.collect()} == audit_by_hand(rows, {3: (1, 1), 4: (1, 0)})
    assert filter_audit.removal_steps(filter_audit.failure_counts(odd_rows, labels)).count() == 120 * 5
    assert filter_audit.removal_steps(filter_audit.failure_counts(no_rows, labels)).count() == 0


def leaks_by_hand(text, items, window=10):
    """Hit word numbers and ids of the items found in ``text``."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    words, hit, owners = split(text), set(), set()
    at = defaultdict(list)
    for k, word in enumerate(words):
        at[word].append(k)
    for item, own in ((i, split(t)) for i, t in items):
        for k in range(max(len(own) - window, 0) + 1 if own else 0):
            wanted = own[k : k + window]
            for start in at.get(wanted[0], []):
                if words[start : start + len(wanted)] == wanted:
                    hit.update(range(start, start + len(wanted)))
                    owners.add(str(item))
    return len(words), hit, sorted(owners)


def test_benchmark_passages_match_a_search_for_each_window(spark, tables):
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    got = jobs.benchmark_passages(spark, tables).collect()
    assert len(got) == len(docs) and any(r.contaminated for r in got)
    for r in got:
        n_words, hit, owners = leaks_by_hand(docs[r.doc_id], items)
        digest = hashlib.sha256(",".join(owners).encode()).hexdigest()
        assert tuple(r)[1:] == (n_words, len(hit), len(owners), digest, bool(hit))


def test_hits_of_odd_items_keep_their_place(spark, odd_rows, no_rows):
    # Made-up items: shorter than a window, without words, without text, without an id, and two with one text.
    items = [(1, "Zoë’s cat"), (10, "ZOë’s-cat"), (2, "..."), (3, None), (None, "sat down"), (4, " ".join("abcdefghijkl"))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = ["ÀÀ zoë’S  CAT; sat\ndown", None, "", "a b c d e f g h i j", "b c d e f g h i j", "ÀÀ zoë’S  CAT; sat\ndown"]
    docs = spark.createDataFrame([(k % 5, text) for k, text in enumerate(texts)], "doc_id bigint, text string")
    for most in (1_000_000, 10):
        found = decontamination.benchmark_hits(docs, benchmark, automaton_bytes=most).collect()
        assert sorted(r.doc_id for r in found) == [0, 0, 1, 2, 3, 4]
        for r in found:
            cut = [texts[r.doc_id][h.start : h.end] for h in r.hits]
            want = {0: ["zoë’S", "CAT", "sat", "down"], 3: [*"abcdefghij"]}.get(r.doc_id, [])
            assert cut == want and r["items"] == {0: ["1", "10"], 3: ["4"]}.get(r.doc_id, [])
    assert decontamination.benchmark_hits(odd_rows, benchmark).count() == odd_rows.count()
    assert decontamination.benchmark_hits(no_rows, benchmark).count() == 0
    assert {r.n_words for r in decontamination.benchmark_hits(docs, benchmark.where("false")).collect() if r.doc_id == 3} == {10}


def codes_by_hand(rows, steps=1024, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks of ``rows`` (id, vector) by comparing every part with every entry."""
    vectors = np.array([[math.floor(float(x) * steps) for x in v] for _, v in sorted(rows)], np.int64)
    codes, error, books = [], np.zeros(len(vectors), np.int64), []
    for own in np.split(vectors, parts, axis=1):
        book = own[:entries].copy()
        for turn in range(rounds + 1):
            apart = ((own[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            if turn < rounds:
                for k in set(nearest.tolist()):
                    book[k] = own[nearest == k].sum(axis=0) // (nearest == k).sum()
        codes.append(nearest)
        error += apart.min(axis=1)
        books.append(book)
    return np.array(codes).T, error, books


def test_vector_codes_match_all_distances(spark, tables):
    finite = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    table = [r for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect() if finite(r.embedding)]
    codes, error, books = codes_by_hand([(r.vec_id, r.embedding) for r in table])
    by_label = Counter()
    for r, e in zip(sorted(table, key=lambda r: r.vec_id), error.tolist(), strict=True):
        by_label[r.label] += e
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    want = {
        (r.vec_id, bytes(code.tolist()).hex(), e, by_label[r.label], digest)
        for r, code, e in zip(sorted(table, key=lambda r: r.vec_id), codes, error.tolist(), strict=True)
    }
    got = jobs.vector_codes(spark, tables).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_codes_of_tied_clustered_and_few_vectors(spark):
    rng = np.random.default_rng(6)
    spots = rng.integers(-3000, 3000, (40, 8))
    vectors = np.concatenate([spots[rng.integers(0, 40, 5000)] + rng.integers(-2, 3, (5000, 8)), np.tile(spots[0], (2000, 1)), rng.integers(-1, 2, (300, 8))])
    for own in (vectors, vectors[:3]):
        rows = list(enumerate(own.tolist()))
        table = spark.createDataFrame([(k, v, str(k)) for k, v in rows], "vec_id bigint, vector array<bigint>, name string").repartition(2)
        encoded, books = dual_tree.train_and_encode(table, keep="name")
        codes, error, want = codes_by_hand(rows, steps=1)
        assert all((a == b).all() for a, b in zip(books, want, strict=True))
        assert {r.vec_id: (r.name, r.codes, r.error) for r in encoded.collect()} == {k: (str(k), codes[k].tolist(), int(error[k])) for k, _ in rows}
    odd = table.select("vec_id", F.when(F.col("vec_id") == 1, F.array(F.lit(1).cast("bigint"))).when(F.col("vec_id") == 0, F.col("vector")).alias("vector"), "name")
    assert [r.error for r in dual_tree.train_and_encode(odd, keep="name")[0].collect()] == [0]
    encoded, books = dual_tree.train_and_encode(odd.where("false"), keep="name")
    assert encoded.count() == 0 and books == []


def test_whole_nodes_are_assigned_at_once():
    # Two far groups of parts and two entries: neither group needs a comparison.
    points = np.concatenate([np.zeros((500, 2), np.int64), np.full((500, 2), 1000)])
    book = np.array([[1000, 1000], [1, 1]])
    found, whole = dual_tree.nearest(dual_tree.Tree.of(points, dual_tree.tree_order(points)), dual_tree.Tree.of(book, dual_tree.tree_order(book)))
    assert (found == -1).all() and sum(end - start for start, end, _ in whole) == 1000 and {entry for _, _, entry in whole} == {0, 1}
