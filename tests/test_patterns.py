"""Peaks, step sequences, search, spelling and layout changes against plain Python over the given tables."""

import datetime as dt
import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from typedocs.functions.text import normal_title
from typedocs.operators import layout, openings, sequences, spelling
from typedocs.operators.extract import landing_fields
from typedocs.plans import jobs
from typedocs.sources.landing import last_version_keys, read_table

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_peaks_match_counting_every_day(spark, tables):
    landed = read_table(spark, tables, "landed_bulletins")
    open_on = defaultdict(Counter)
    for row in set(landed.collect()):
        if row.start_date and row.end_date:
            for k in range((row.end_date - row.start_date).days + 1):
                for code in {(None,), (row.classcode, "own")} - {(None, "own")}:
                    open_on[code][row.start_date + k * DAY] += 1
    want = set()
    for code, days in open_on.items():
        peak = max(days.values())
        best = [day for day, n in days.items() if n == peak]
        want.add((code[0], peak, min(best), len(best)))
    got = [tuple(r) for r in openings.peak_open(landed.unionAll(landed)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_peak_joins_days_that_touch(spark):
    # Made-up postings: one closes on the day the next opens, one never opens, one has no code.
    day = lambda n: dt.date(2020, 1, n)
    rows = [("7", day(1), day(3)), ("7", day(3), day(5)), ("7", day(9), day(8)), (None, day(5), day(5)), ("8", day(2), None)]
    columns = [f"CAST(NULL AS STRING) AS {c}" for c in openings.RECORD_COLUMNS if c not in ("classcode", "start_date", "end_date")]
    frame = spark.createDataFrame(rows, "classcode string, start_date date, end_date date").selectExpr("*", *columns)
    assert {tuple(r) for r in openings.peak_open(frame).collect()} == {("7", 2, day(3), 1), (None, 2, day(3), 2)}
    assert openings.peak_open(frame.where("false")).count() == 0


def test_sequences_match_all_subsequences(spark, tables):
    log = read_table(spark, tables, "bulletin_files")
    lists = [r.selection for r in landing_fields(log, ["selection"], keys=last_version_keys(log, include_hidden=False)).collect() if r.selection]
    contained = Counter(s for steps in lists for s in {tuple(c) for n in range(2, len(steps) + 1) for c in combinations(steps, n)})
    want = {(f"[{', '.join(s)}]", n, n / len(lists)) for s, n in contained.items() if 100 * n >= len(lists)}
    got = [tuple(r) for r in jobs.selection_step_sequences(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_sequences_at_the_limit(spark):
    # Made-up lists: exactly 7 of 700 have the pair; 7 / 700 is not exact in binary.
    rows = [(["Test", "Oral"],)] * 7 + [(["Test"],)] * 693 + [(None,)] * 50
    found = sequences.frequent_sequences(spark.createDataFrame(rows, "selection array<string>"))
    assert [tuple(r) for r in found.collect()] == [("[Test, Oral]", 7, 7 / 700)]
    assert sequences.frequent_sequences(spark.createDataFrame([(None,)], "selection array<string>")).count() == 0


def ranked(docs, query, most=20):
    split = lambda text: [w.lower() for w in re.findall(r"[^\W_]+", text)]
    own = {path: split(text) for path, text in docs.items() if split(text)}
    mean = sum(map(len, own.values())) / len(own)
    scores = Counter()
    for word in set(split(query)):
        n = sum(word in words for words in own.values())
        for path, words in own.items():
            if f := words.count(word):
                scores[path] += math.log((len(own) + 1) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean)
    best = sorted((-round(score, 6), path) for path, score in scores.items() if round(score, 6) > 0)[:most]
    return [(k, path, -score) for k, (score, path) in enumerate(best, 1)]


def test_search_ranks_like_every_document_scored(spark, tables):
    log = read_table(spark, tables, "bulletin_files")
    fields = landing_fields(log, ["duties", "req"], keys=last_version_keys(log, include_hidden=False)).collect()
    docs = {r.path: f"{r.duties or ''} {r.req or ''}" for r in fields}
    for query in ("inspects bridge joints", "Joints JOINTS, inspects: bridge"):
        got = [tuple(r) for r in jobs.bulletin_ranked_search(spark, tables, query).collect()]
        want = ranked(docs, query)
        assert [(k, path) for k, path, _ in got] == [(k, path) for k, path, _ in want]
        assert np.allclose([s for *_, s in got], [s for *_, s in want], atol=2e-6)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def fixes_by_hand(titles):
    counts, found = Counter(t for t in titles if t), set()
    for title, n in counts.items():
        close = [(d, -m, other, m) for other, m in counts.items() if m > n and abs(len(other) - len(title)) < 3 and (d := edits(title, other)) < 3]
        if close:
            distance, _, other, m = min(close)
            found.add((title, n, other, m, distance))
    return found


def test_spelling_fixes_match_all_distances(spark, tables):
    titles = [r[0] for r in read_table(spark, tables, "landed_bulletins").select(normal_title("file_name")).collect()]
    # Made-up misspellings of these titles, very short titles, and long ones around the length at which the search changes.
    rng = random.Random(3)
    for title in sorted({t for t in titles if t})[::3]:
        at = rng.randrange(len(title))
        titles.append(rng.choice([title[:at] + title[at + 1 :], title[:at] + "Ö" + title[at:], title[:at] + "Q" + title[at + 1 :]]))
    titles += ["A", "A", "AB", "", None, "ZZ", "ZZ", "ZZ"]
    for size in (61, 62, 63, 64, 65, 66, 67, 200):
        long = "".join(rng.choices("ABC ", k=size))
        titles += [long, long, long, long[1:], long[:-2], "X" + long[:30] + long[31:], "X" + long, long[:20] + "YZ" + long[20:]]
    got = [tuple(r) for r in spelling.spelling_fixes(spark.createDataFrame([(t,) for t in titles], "title string")).collect()]
    want = fixes_by_hand(titles)
    assert len(got) == len(want) and set(got) == want


def splits_by_hand(counts):
    """Splits of (found, of) counts, each span judged by its definition."""
    part = lambda k, n: k * math.log(k / n) if k else 0.0
    fit = lambda span: part(sum(k for k, _ in span), n := sum(n for _, n in span)) + part(n - sum(k for k, _ in span), n)
    if len(counts) < 2:
        return []
    gains = [fit(counts[:at]) + fit(counts[at:]) - fit(counts) for at in range(1, len(counts))]
    at = max(range(len(gains)), key=lambda k: (round(gains[k], 9), -k)) + 1
    if gains[at - 1] < layout.LEAST_GAIN:
        return []
    return splits_by_hand(counts[:at]) + [at] + [at + more for more in splits_by_hand(counts[at:])]


def test_layout_splits_match_the_definition():
    rng = np.random.default_rng(2)
    for _ in range(50):
        of = rng.integers(1, 40, 40)
        shares = np.repeat(rng.random(4), 10)
        found = rng.binomial(of, shares)
        assert sorted(at for at, *_ in layout.splits(found, of)) == splits_by_hand(list(zip(found.tolist(), of.tolist(), strict=True)))


def test_layout_change_is_found_in_its_month(spark, tables):
    log = read_table(spark, tables, "bulletin_files")
    renamed = F.replace(F.col("content").cast("string"), F.lit("Class Code:"), F.lit("Code No:")).cast("binary")
    changed = log.withColumn("content", F.when(F.col("landed_at") >= "2018-07-01", renamed).otherwise(F.col("content")))
    found = {r.field: (r.month, r.share_after) for r in layout.layout_changes(changed).collect()}
    assert found["classcode"] == (dt.date(2018, 7, 1), 0.0)
