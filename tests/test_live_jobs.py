"""Live posting jobs against plain Python that goes through the landings one by one."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from typedocs.operators.extract import json_records, landing_fields, text_records
from typedocs.operators.postings import HAS_KEY, KEY, with_title
from typedocs.plans import live_jobs
from typedocs.plans.jobs import appended
from typedocs.sources.landing import read_table
from typedocs.streaming import change_feed, open_periods
from typedocs.streaming.landings import tick, with_clock
from typedocs.streaming.open_periods import advance

WEEK, DAY = dt.timedelta(days=7), dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def landings(spark, tables):
    """(folder, path, landed_at) of every visible landing, to its records as (posting, values) in file order."""
    logs = {folder: read_table(spark, tables, name) for folder, name in (("text", "bulletin_files"), ("json", "bulletin_json_files"))}
    found = {}
    for folder, log in logs.items():
        for r in log.select("path", "landed_at").distinct().collect():
            if os.path.basename(r.path)[:1] not in ("_", "."):
                found[folder, r.path, r.landed_at] = []
    rows = with_title(text_records(logs["text"]), json_records(logs["json"])).where(HAS_KEY)
    for r in rows.collect():
        if (r.folder, r.path, r.landed_at) in found:
            found[r.folder, r.path, r.landed_at].append((tuple(r[c] for c in KEY), tuple(r[c] for c in change_feed.VALUES)))
    return found


def test_alerts_name_every_delivery_without_an_answer(spark, tables, landings):
    times = defaultdict(list)
    for (folder, _, landed), records in landings.items():
        for posting, _ in records:
            times[folder, posting].append(landed)
    want = {
        (*landing, *posting) for landing, records in landings.items() for posting, _ in records
        if not any(abs(other - landing[2]) <= WEEK for other in times["json" if landing[0] == "text" else "text", posting])
    }
    got = [tuple(r) for r in live_jobs.missing_counterpart_alerts(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_open_periods_follow_every_version(spark, tables):
    fields = landing_fields(read_table(spark, tables, "bulletin_files"), ["end_date"])
    by_path = defaultdict(list)
    for r in fields.where("end_date IS NOT NULL").collect():
        if os.path.basename(r.path)[:1] not in ("_", "."):
            by_path[r.path].append((r.landed_at, dt.datetime.combine(r.end_date, dt.time()) + DAY))
    want = set()
    for path, versions in by_path.items():
        versions.sort()
        ends = [min([deadline, *[t for t, _ in versions[k + 1 : k + 2]]]) for k, (_, deadline) in enumerate(versions)]
        spans = [[landed, end, 1] for (landed, _), end in zip(versions, ends, strict=True) if end > landed]
        joined = spans[:1]
        for landed, end, _ in spans[1:]:
            if landed == joined[-1][1]:
                joined[-1][1:] = [end, joined[-1][2] + 1]
            else:
                joined.append([landed, end, 1])
        want |= {(path, *span) for span in joined}
    got = [tuple(r) for r in live_jobs.bulletin_open_periods(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want


def test_a_period_waits_for_its_turn_and_its_deadline():
    # Made-up times: a version that comes late, an extension, a reopening, and a revision that closes at once.
    waiting = {10: 20, 15: 30, 40: 50, 45: 44}
    assert advance(None, waiting, 9) == (None, waiting, [])
    open_now, waiting, closed = advance(None, waiting, 30)
    assert (open_now, waiting, closed) == ((10, 30, 2), {40: 50, 45: 44}, [])
    assert advance(open_now, waiting, 60) == (None, {}, [(10, 30, 2), (40, 45, 1)])


def changes_by_hand(landings):
    """The feed and the last table, by keeping the folders day by day."""
    days, newest, table, feed = defaultdict(list), {}, {}, set()
    for (folder, path, landed), records in landings.items():
        days[landed.date()].append((landed, folder, path, records))
    for day in sorted(days):
        for landed, folder, path, records in sorted(days[day], key=lambda x: x[:3]):
            newest[folder, path] = (landed, records)
        ranked = sorted(((-landed.timestamp(), path, k, *r) for (_, path), (landed, records) in newest.items() for k, r in enumerate(records)), key=lambda x: x[:3])
        now = {}
        for *_, posting, values in ranked:
            now.setdefault(posting, values)
        for posting in now.keys() | table.keys():
            before, after = table.get(posting), now.get(posting)
            if before != after:
                change = "insert" if before is None else "delete" if after is None else "update"
                feed.add((day, *posting, change, *(after or [None] * len(change_feed.VALUES))))
        table = now
    return feed, {(*posting, *values) for posting, values in table.items()}


def test_change_feed_gives_every_day(spark, tables, landings):
    got = [tuple(r) for r in live_jobs.posting_change_feed(spark, tables).collect()]
    want, _ = changes_by_hand(landings)
    assert len(got) == len(want) and set(got) == want


def test_change_feed_in_batches_that_repeat(spark, scratch):
    # Made-up landings: a posting with a copy, a file that changes its posting, one that goes empty, and an old version logged late.
    record = lambda title, notes: {"title": title, "classcode": "1", "start_date": dt.date(2020, 1, 1), "notes": notes}
    at = lambda day, hour=0: dt.datetime(2020, 1, day, hour)
    days = [
        [("text", "a", at(1), [record("COOK", "old")]), ("json", "b", at(1, 5), [record("COOK", "new"), record("COOK", "second")])],
        [("json", "b", at(2), [record("BAKER", None)]), ("text", "a", at(1), [record("COOK", "old")])],
        [("text", "a", at(4), []), ("text", "a", at(3), [record("PILOT", "for one day")]), ("json", "c", at(4), [record("BAKER", None)])],
    ]
    values = ", ".join(f"{c}: {'date' if c == 'end_date' else 'double' if c.startswith('salary') else 'string'}" for c in change_feed.VALUES)
    schema = f"folder string, path string, landed_at timestamp, records array<struct<title: string, classcode: string, start_date: date, {values}>>"
    folder, landings = f"{scratch}/feed", {}
    for batch, rows in enumerate(days):
        frame = spark.createDataFrame([(*r[:3], [{**dict.fromkeys(change_feed.VALUES), **x} for x in r[3]]) for r in rows], schema)
        for _ in range(2):
            change_feed.publish(folder, frame, batch)
        landings |= {r[:3]: [(tuple(x[c] for c in KEY), tuple(x.get(c) for c in change_feed.VALUES)) for x in r[3]] for r in rows}
    want, table = changes_by_hand(landings)
    got = [tuple(r) for r in change_feed.feed(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {tuple(r) for r in change_feed.postings(spark, folder).collect()} == table
    assert change_feed.batches(spark, folder).agg(F.count("*")).first()[0] == 3


def test_paths_share_groups(spark, scratch, monkeypatch):
    """Made-up versions of 300 paths in two groups: some wait, some are open, and all close in time."""
    monkeypatch.setattr(open_periods, "GROUPS", 2)
    day = dt.datetime(2020, 1, 1)
    rows = [(f"p{k}", day + k % 5 * DAY, (day + (9 + k % 3) * DAY).date()) for k in range(300)]
    spark.createDataFrame(rows, "path string, landed_at timestamp, end_date date").write.parquet(f"{scratch}/log")
    tick(spark, f"{scratch}/clock", dt.datetime(2020, 1, 4, tzinfo=dt.timezone.utc))
    log = spark.readStream.schema("path string, landed_at timestamp, end_date date").parquet(f"{scratch}/log")
    periods = open_periods.open_periods(with_clock(log, f"{scratch}/clock"))
    assert appended(periods, f"{scratch}/out", f"{scratch}/checkpoint").count() == 0
    tick(spark, f"{scratch}/clock", live_jobs.END)
    closed = appended(periods, f"{scratch}/out", f"{scratch}/checkpoint").collect()
    assert sorted(tuple(r) for r in closed) == sorted((p, t, dt.datetime.combine(e, dt.time()) + DAY, 1) for p, t, e in rows)
    state = spark.read.format("statestore").load(f"{scratch}/checkpoint", batchId=0)
    assert 0 < state.count() <= 2
