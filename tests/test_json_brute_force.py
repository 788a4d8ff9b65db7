"""JSON audits and records against a plain-Python reading of the JSON rules."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from typedocs.operators.audit import json_file_audit, text_file_audit
from typedocs.operators.extract import json_line_records
from typedocs.plans import jobs
from typedocs.sources.json_records import explode_json_records
from typedocs.sources.landing import last_versions, read_table
from typedocs.sources.schemas import JSON_FIELDS

DECODER = json.JSONDecoder()


def values(text):
    """The JSON values of a text separated only by white space, or None."""
    out, i, text = [], 0, text.strip()
    while i < len(text):
        try:
            v, end = DECODER.raw_decode(text, i)
        except ValueError:
            return None
        out.append(v)
        i = end
        while i < len(text) and text[i] in " \t\r\n":
            i += 1
    return out


def fits(obj):
    if not isinstance(obj, dict):
        return False
    for name, dtype in JSON_FIELDS:
        v = obj.get(name)
        if v is None:
            continue
        kind = dtype.typeName()
        if kind == "double" and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return False
        if kind == "date":
            if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
                return False
            try:
                dt.date.fromisoformat(v)
            except ValueError:
                return False
    return True


def audit(text):
    vals = values(text)
    if vals is not None and len(vals) == 1 and isinstance(vals[0], dict):
        return "object", 1, fits(vals[0]), 0
    if vals is not None and len(vals) == 1 and isinstance(vals[0], list):
        return "array", len(vals[0]), all(fits(o) for o in vals[0]), 0
    lines = [ln for ln in text.split("\n") if ln.strip()]
    parsed = [values(ln) for ln in lines]
    if len(lines) >= 2 and all(p is not None and len(p) == 1 for p in parsed):
        return "lines", len(lines), all(fits(p[0]) for p in parsed), len(lines) - 1
    return "invalid", 0, False, 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_plain_python(spark, data_dir, scale):
    path = os.path.join(data_dir, scale, "bulletin_json_files.parquet")
    rows = pq.read_table(path, columns=["path", "landed_at", "content"]).to_pylist()
    last = {}
    for r in rows:
        if r["path"] not in last or r["landed_at"] > last[r["path"]]["landed_at"]:
            last[r["path"]] = r
    expected = {p: audit(r["content"]) for p, r in last.items()}
    got = {r.path: (r.shape, r.objects, r.typed_ok, r.lost) for r in json_file_audit(spark.read.parquet(path)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_counts_and_corrupt_files(spark, data_dir, scale):
    path = os.path.join(data_dir, scale, "bulletin_json_files.parquet")
    files = last_versions(spark.read.parquet(path))
    recs = explode_json_records(files.select("path", "content"), keep=["path"]).collect()
    got = {}
    for r in recs:
        n, bad = got.get(r.path, (0, False))
        got[r.path] = (n + 1, bad or r.corrupt)
    expected = {}
    for row in files.select("path", "content").collect():
        shape, objects, ok, _ = audit(row.content)
        if shape == "object":
            expected[row.path] = (1, not ok)
        elif shape == "array" and objects:
            expected[row.path] = (objects, not ok)
        elif shape == "lines":
            first = values(row.content.split("\n", 1)[0])
            expected[row.path] = (1, not fits(first[0]) if first else True)
        elif shape == "invalid" and row.content.strip():
            expected[row.path] = (1, True)
    assert got == expected


def text_audit(content):
    data = bytes(content)
    try:
        data.decode("utf-8")
        utf8 = True
    except UnicodeDecodeError:
        utf8 = False
    doc = data.decode("utf-8", "replace")
    crlf = doc.count("\r\n")
    cr, lf = doc.count("\r") - crlf, doc.count("\n") - crlf
    kinds = [k for k, n in (("crlf", crlf), ("cr", cr), ("lf", lf)) if n]
    line_end = "none" if not kinds else kinds[0] if len(kinds) == 1 else "mixed"
    return (len(data) == 0, utf8, data[:3] == b"\xef\xbb\xbf", line_end, doc.strip(STRIP) == "")


# Unicode white space (Python's, less the separators U+001C-U+001F) and the byte-order mark.
STRIP = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1C, 0x20)) + "\ufeff"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_audit_matches_plain_python(spark, data_dir, scale):
    path = os.path.join(data_dir, scale, "bulletin_files.parquet")
    rows = pq.read_table(path, columns=["path", "landed_at", "content"]).to_pylist()
    last = {}
    for r in rows:
        if r["path"] not in last or r["landed_at"] > last[r["path"]]["landed_at"]:
            last[r["path"]] = r
    expected = {}
    for p, r in last.items():
        empty, utf8, bom, line_end, blank = text_audit(r["content"])
        expected[p] = (empty, p.rsplit("/", 1)[-1][:1] in ("_", "."), utf8, bom, line_end, blank)
    got = {r.path: (r.empty, r.hidden, r.utf8, r.bom, r.line_end, r.title_blank)
           for r in text_file_audit(spark.read.parquet(path)).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lines_mode_matches_plain_python(spark, data_dir, scale):
    path = os.path.join(data_dir, scale, "bulletin_json_files.parquet")
    files = spark.read.parquet(path)
    expected = {}
    for row in files.select("path", "landed_at", "content").distinct().collect():
        for number, line in enumerate(row.content.split("\n"), start=1):
            line = line[:-1] if line.endswith("\r") else line
            if not line.strip():
                continue
            vals = values(line)
            if vals is not None and len(vals) == 1 and isinstance(vals[0], list):
                objs = vals[0]
                if objs:
                    bad = not all(fits(o) for o in objs)
                    expected[(row.path, row.landed_at, number)] = [bad] * len(objs)
            elif vals is not None and len(vals) == 1 and isinstance(vals[0], dict):
                expected[(row.path, row.landed_at, number)] = [not fits(vals[0])]
            else:
                expected[(row.path, row.landed_at, number)] = [True]
    got = {}
    for r in json_line_records(files).collect():
        got.setdefault((r.path, r.landed_at, r.line), []).append(r.corrupt)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_key_inventory_lists_every_key(spark, data_dir, scale):
    folder, last = os.path.join(data_dir, scale), {}
    for r in read_table(spark, folder, "bulletin_json_files").collect():
        if os.path.basename(r.path)[:1] not in ("_", "."):
            last[r.path] = max(last.get(r.path, (r.landed_at, r.content)), (r.landed_at, r.content))
    types = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    seen = {}
    for path, (landed, text) in last.items():
        held = values(text) or []
        for value in held[0] if len(held) == 1 and isinstance(held[0], list) else held:
            for key, own in value.items() if isinstance(value, dict) else ():
                seen.setdefault((key, types.get(type(own), "number")), []).append((path, landed))
    want = {(*k, k[0] in dict(JSON_FIELDS), len(v), len({p for p, _ in v}), min(t for _, t in v)) for k, v in seen.items()}
    assert {tuple(r) for r in jobs.json_key_inventory(spark, folder).collect()} == want
