"""Every landed document's fields against a plain-Python version of the rules.

The Python version follows the rule text directly with the ``re`` module (no
atomic groups or guards), so it checks the Spark patterns, the anchored
section matching and the literal guards against an independent reading.
"""

import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from typedocs.functions.text import STRIP_CHARS
from typedocs.operators.audit import extraction_coverage
from typedocs.operators.extract import document_fields, landing_fields

MONTHS = ["JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE", "JULY", "AUGUST",
          "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER"]
COUNT = "One|Two|Three|Four|Five|Six|Seven|Eight|Nine|Ten|one|two|three|four|five"
# Python's \s also matches \x1c-\x1f; the rules use Unicode White_Space.
S = "[" + "".join(c for c in STRIP_CHARS if c != "\ufeff") + "]"
AMOUNT = r"\$([0-9]{1,3}(?:,[0-9]{3})++)"


def strip(s):
    return s.strip(STRIP_CHARS)


def flat_of(doc):
    return re.sub(r"\r\n|\r|\n", " ", doc)


def make_date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def fields(doc):
    if doc is None:
        return None
    flat = flat_of(doc)
    out = {}
    title = strip(strip(doc).split("\n")[0].replace("\r", " "))
    out["file_name"] = out["position"] = title
    m = re.search(rf"Class Code:{S}+([0-9]+)", flat)
    out["classcode"] = m.group(1) if m else None
    m = re.search(rf"Open [Dd]ate: {S}+([0-9]{{2}})-([0-9]{{2}})-([0-9]{{2}})", flat)
    if m:
        yy = int(m.group(3))
        out["start_date"] = make_date(1900 + yy if yy >= 69 else 2000 + yy, int(m.group(1)), int(m.group(2)))
    else:
        out["start_date"] = None
    m = re.search(rf"({'|'.join(MONTHS)}){S}([0-9]{{1,2}}),{S}([0-9]{{4}})", flat)
    out["end_date"] = make_date(int(m.group(3)), MONTHS.index(m.group(1)) + 1, int(m.group(2))) if m else None
    m = re.search(rf"{AMOUNT}[^$]{{1,40}}?to[^$]{{1,40}}?{AMOUNT}(?:{S}+and{S}+{AMOUNT}{S}+to{S}+{AMOUNT})?", flat)
    if m:
        out["salary_start"] = float(m.group(1).replace(",", ""))
        out["salary_end"] = float((m.group(4) or m.group(2)).replace(",", ""))
    else:
        out["salary_start"] = out["salary_end"] = None
    m = re.search(rf"REQUIREMENTS?/{S}?MINIMUM QUALIFICATIONS?(.*)PROCESS NOTES", flat, re.S)
    out["req"] = strip(m.group(1)) if m else None
    i = re.search(r"NOTES?:", flat, re.I)
    last = [d.start() for d in re.finditer("DUTIES", flat, re.I)]
    if i and last and last[-1] >= i.end():
        out["notes"] = strip(flat[i.end():last[-1]])
    else:
        out["notes"] = None
    m = re.search(r"DUTIES:(.*?)REQ[A-Z]", flat, re.S)
    out["duties"] = strip(m.group(1)) if m else None
    sel = re.findall(rf"([A-Z][a-z]+){S}\.{S}", flat)
    out["selection"] = sel or None
    m = re.search(rf"({COUNT}){S}years?{S}of{S}full(?:-|{S})time", flat)
    out["experience_length"] = m.group(1) if m else None
    m = re.search(rf"({COUNT})(?:-|{S})years?{S}(?:college|university)", flat)
    out["education_length"] = m.group(1) if m else None
    online = re.search(r"applications? will only be accepted on-?line", flat, re.I)
    out["application_location"] = "Online" if online else "Mail or In Person"
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fields_match_plain_python(spark, data_dir, scale):
    path = os.path.join(data_dir, scale, "bulletin_files.parquet")
    rows = pq.read_table(path, columns=["path", "landed_at", "content"]).to_pylist()
    expected = {}
    for r in rows:
        doc = None if r["content"] is None else bytes(r["content"]).decode("utf-8", "replace")
        expected[(r["path"], r["landed_at"].replace(tzinfo=None))] = fields(doc)
    got = landing_fields(spark.read.parquet(path)).collect()
    assert len(got) == len(expected)
    mismatches = []
    for g in got:
        exp = expected[(g.path, g.landed_at.replace(tzinfo=None))]
        for name, value in exp.items():
            if g[name] != value:
                mismatches.append((g.path, name, g[name], value))
    assert mismatches == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_general_corpus_matches_plain_python(spark, data_dir, scale):
    path = os.path.join(data_dir, scale, "documents.parquet")
    rows = pq.read_table(path, columns=["doc_id", "text"]).to_pylist()
    got = document_fields(spark.read.parquet(path), "doc_id", "text").collect()
    assert len(got) == len(rows)
    expected = {}
    for r in rows:
        expected.setdefault(r["doc_id"], []).append(fields(r["text"]))
    mismatches = []
    for g in got:
        exp = expected[g.doc_id][0]
        if exp is None:
            if any(g[k] is not None for k in g.asDict() if k != "doc_id"):
                mismatches.append((g.doc_id, "not all null"))
            continue
        for name, value in exp.items():
            if g[name] != value:
                mismatches.append((g.doc_id, name, g[name], value))
    assert mismatches == []


def test_extraction_coverage_counts_extracted_fields(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01", "bulletin_files.parquet")
    rows = pq.read_table(path, columns=["path", "landed_at", "size_bytes", "content"]).to_pylist()
    seen, docs, hits = set(), Counter(), Counter()
    for r in rows:
        key = (r["path"], r["landed_at"])
        if key in seen or r["size_bytes"] == 0 or r["path"].rsplit("/", 1)[-1][:1] in ("_", "."):
            continue
        seen.add(key)
        month = r["landed_at"].date().replace(day=1)
        docs[month] += 1
        for name, value in fields(bytes(r["content"]).decode("utf-8", "replace")).items():
            if value is not None:
                hits[(month, name)] += 1
    got = extraction_coverage(spark.read.parquet(path)).collect()
    assert {(r.month, r.field): (r.documents, r.extracted) for r in got} == {
        (m, f): (docs[m], hits[(m, f)]) for m in docs for f in {r.field for r in got}
    }
