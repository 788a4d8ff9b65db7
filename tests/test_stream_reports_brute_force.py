"""Per-trigger stream reports against a day-by-day Python replay of the logs."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from test_extraction_brute_force import fields
from test_json_brute_force import fits
from typedocs.plans import jobs
from typedocs.sources.landing import read_table
from typedocs.sources.schemas import JSON_FIELDS, RECORD_COLUMNS
from typedocs.streaming.replay import BulletinStreams

AGE = dt.timedelta(days=7)
DAY = dt.timedelta(days=1)


def hidden(path):
    return path.rsplit("/", 1)[-1][:1] in ("_", ".")


def replay(rows):
    """Yield (day, visible rows, taken rows) per landing day, keeping stream state."""
    distinct = {(r["path"], r["landed_at"]): r for r in rows}
    by_day = defaultdict(list)
    for r in distinct.values():
        by_day[r["landed_at"].date()].append(r)
    taken_paths, newest = set(), None
    for day in sorted(by_day):
        visible = {}
        for r in sorted(by_day[day], key=lambda r: r["landed_at"]):
            visible[r["path"]] = r
        taken, late = [], []
        for r in visible.values():
            if hidden(r["path"]) or r["path"] in taken_paths:
                continue
            if newest is not None and r["modified_at"] < newest - AGE:
                late.append((r, newest))
                continue
            taken.append(r)
        for r in taken:
            taken_paths.add(r["path"])
        if taken:
            m = max(r["modified_at"] for r in taken)
            newest = m if newest is None else max(newest, m)
        yield day, by_day[day], taken, late


def json_record_count(text):
    if text is None or not text.strip():
        return 0
    try:
        value, _ = json.JSONDecoder().raw_decode(text.strip())
    except ValueError:
        return 1
    return len(value) if isinstance(value, list) else 1


def _logs(data_dir, scale):
    cols = ["path", "landed_at", "modified_at", "size_bytes", "content"]
    text = pq.read_table(os.path.join(data_dir, scale, "bulletin_files.parquet"), columns=cols).to_pylist()
    js = pq.read_table(os.path.join(data_dir, scale, "bulletin_json_files.parquet"), columns=cols).to_pylist()
    for r in text + js:
        r["landed_at"] = r["landed_at"].replace(tzinfo=None)
        r["modified_at"] = r["modified_at"].replace(tzinfo=None)
    return text, js


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def streams(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    text, js = _logs(data_dir, request.param)
    s = BulletinStreams(read_table(spark, folder, "bulletin_files"), read_table(spark, folder, "bulletin_json_files"))
    return s, text, js, folder


def test_late_files(streams):
    s, text, js, _ = streams
    expected = set()
    for folder, rows in (("text", text), ("json", js)):
        for _, _, _, late in replay(rows):
            for r, newest in late:
                expected.add((folder, r["path"], r["landed_at"], r["modified_at"], newest))
    got = {(r.folder, r.path, r.landed_at, r.modified_at, r.newest) for r in s.late_files().collect()}
    assert got == expected


def test_arrivals_and_console_batches(spark, streams, capsys):
    _, text, js, tables = streams
    per_day = defaultdict(lambda: [0, set(), set(), 0])
    for folder, rows in (("text", text), ("json", js)):
        for day, landed, taken, _ in replay(rows):
            entry = per_day[day]
            entry[0] += len(taken)
            entry[1].update(r["path"] for r in landed)
            entry[2].update(r["path"] for r in taken)
            for r in taken:
                if folder == "text":
                    entry[3] += 1 if r["size_bytes"] > 0 else 0
                else:
                    entry[3] += json_record_count(r["content"])
    expected = {d: (e[0], len(e[1] - e[2]), e[3]) for d, e in per_day.items()}
    got = {r.day: (r.new_files, r.skipped_files, r.new_records) for r in jobs.stream_incremental_arrivals(spark, tables).collect()}
    assert got == expected
    capsys.readouterr()
    console = {r.day: (r.records, r.shown) for r in jobs.bulletin_console_watch(spark, tables).collect()}
    assert console == {d: (e[2], min(e[2], 20)) for d, e in expected.items() if e[0] > 0}
    printed = capsys.readouterr().out
    assert printed.count("\nBatch: ") + printed.startswith("Batch: ") == sum(e[2] > 0 for e in expected.values())
    assert printed.count("Mail or In Person\n") + printed.count("Online\n") + printed.count("None\n") >= sum(min(e[2], 20) for e in expected.values())


def test_windows_with_watermark(streams):
    s, text, *_ = streams
    counts = defaultdict(lambda: [0, 0])
    watermark = None
    for _, _, taken, _ in replay(text):
        files = [r for r in taken if r["size_bytes"] > 0]
        for r in files:
            start = dt.datetime.combine(r["modified_at"].date(), dt.time())
            if watermark is not None and start + DAY <= watermark:
                continue
            counts[start][0] += 1
            counts[start][1] += r["size_bytes"]
        if files:
            m = max(r["modified_at"] for r in files) - dt.timedelta(days=3)
            watermark = m if watermark is None else max(watermark, m)
    got = {r.window_start: (r.files, r.bytes) for r in s.text_windows().collect()}
    assert got == {k: tuple(v) for k, v in counts.items()}


def test_documents_and_quarantine(spark, streams):
    s, text, js, tables = streams
    docs = {}
    for _, _, taken, _ in replay(text):
        for r in taken:
            if r["size_bytes"] > 0:
                docs[r["path"]] = bytes(r["content"]).decode("utf-8", "replace")
    assert {r.path: r.value for r in s.text_documents().collect()} == docs
    bad = {}
    for _, _, taken, _ in replay(js):
        for r in taken:
            n, corrupt = json_file_records(r["content"])
            if corrupt:
                bad[r["path"]] = (r["content"], n)
    assert {r.path: (r.content, r.records) for r in jobs.json_corrupt_quarantine(spark, tables).collect()} == bad


def json_file_records(text):
    """Records a JSON file gives and whether any is corrupt, read as a whole file."""
    if text is None or not text.strip():
        return 0, False
    try:
        value, _ = json.JSONDecoder().raw_decode(text.strip())
    except ValueError:
        return 1, True
    if isinstance(value, list):
        return len(value), not all(fits(o) for o in value)
    return 1, not fits(value)


def typed_record(obj):
    """A JSON object typed by the record schema: strings as written, other
    values as compact JSON text, numbers as doubles, yyyy-MM-dd dates."""
    out = {}
    for name, dtype in JSON_FIELDS:
        v = obj.get(name) if isinstance(obj, dict) else None
        kind = dtype.typeName()
        if v is None:
            out[name] = None
        elif kind == "string":
            out[name] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        elif kind == "double":
            out[name] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            try:
                out[name] = dt.date.fromisoformat(v) if isinstance(v, str) and len(v) == 10 else None
            except ValueError:
                out[name] = None
    return out


def json_file_typed(text):
    if text is None or not text.strip():
        return []
    try:
        value, _ = json.JSONDecoder().raw_decode(text.strip())
    except ValueError:
        return [typed_record({})]
    objs = value if isinstance(value, list) else [value]
    return [typed_record(o) for o in objs]


def test_ingest_records_match_plain_python(streams):
    s, text, js, _ = streams
    expected = []
    for _, _, taken, _ in replay(text):
        for r in taken:
            if r["size_bytes"] > 0:
                f = fields(bytes(r["content"]).decode("utf-8", "replace"))
                if f["selection"] is not None:
                    f["selection"] = "[" + ", ".join(f["selection"]) + "]"
                expected.append(tuple(f[c] for c in RECORD_COLUMNS))
    for _, _, taken, _ in replay(js):
        for r in taken:
            for rec in json_file_typed(r["content"]):
                expected.append(tuple(rec[c] for c in RECORD_COLUMNS))
    got = [tuple(r) for r in s.records().collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
