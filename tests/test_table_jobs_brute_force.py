"""Upsert, first postings, text/JSON reconciliation and chains against plain Python
over the records the library extracts (whose extraction is checked elsewhere)."""

import os
from collections import defaultdict

import pytest

from typedocs.operators import extract as ex
from typedocs.operators.chains import connected_chains
from typedocs.sources.landing import read_table
from typedocs.sources.schemas import RECORD_COLUMNS
from typedocs.streaming.replay import BulletinStreams


def _as_rows(rows):
    return sorted((tuple(r[c] for c in RECORD_COLUMNS) for r in rows), key=repr)


def hidden(path):
    return path.rsplit("/", 1)[-1][:1] in ("_", ".")


def title_key(name):
    return None if name is None else " ".join(name.strip().split()).upper() if name.strip() else ""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_first_postings(spark, folder):
    streams = BulletinStreams(read_table(spark, folder, "bulletin_files"), read_table(spark, folder, "bulletin_json_files"))
    recs = streams.json_records().collect()
    groups = defaultdict(list)
    for r in recs:
        groups[(r.classcode, r.start_date, title_key(r.file_name))].append((r.landed_at, r.path))
    expected = {k: (min(v)[1], min(v)[0], len(v)) for k, v in groups.items()}
    got = {(r.classcode, r.start_date, r.title): (r.first_path, r.first_landed_at, r.copies)
           for r in streams.first_postings().collect()}
    assert got == expected


def test_chains_on_first_versions(spark, folder):
    log = read_table(spark, folder, "bulletin_files")
    fields = ex.landing_fields(log, ["file_name", "classcode"]).collect()
    meta = {(r.path, r.landed_at): r.size_bytes for r in log.select("path", "landed_at", "size_bytes").collect()}
    first = {}
    for (p, la) in meta:
        if not hidden(p) and (p not in first or la < first[p]):
            first[p] = la
    links = []
    for r in fields:
        if first.get(r.path) == r.landed_at and meta[(r.path, r.landed_at)] > 0:
            t = title_key(r.file_name)
            links.append((r.path, f"c:{r.classcode}" if r.classcode is not None else None))
            links.append((r.path, f"t:{t}" if t else None))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, k in links:
        find(p)
        if k:
            a, b = find(p), find(("k", k))
            if a != b:
                parent[a] = b
    members = defaultdict(set)
    for p, _ in links:
        members[find(p)].add(p)
    expected = {p: (min(m), len(m)) for m in members.values() for p in m}
    got = {r.path: (r.chain, r.chain_size)
           for r in connected_chains(spark.createDataFrame(links, "path string, key string")).collect()}
    assert got == expected
