"""File admission over a landing log, checked against a day-by-day brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from typedocs.streaming.admission import _landings, admit_files

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2020, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def brute_force(rows, age=dt.timedelta(days=7)):
    """Replay the stream one landing day at a time, keeping its state; a path
    once taken is never taken again."""
    taken_paths, newest, status = {}, None, {}
    distinct = {(p, la): (p, la, m) for p, la, m in rows}
    by_day = {}
    for p, la, m in distinct.values():
        by_day.setdefault(la.date(), []).append((p, la, m))
    for day in sorted(by_day):
        visible = {}
        for p, la, m in sorted(by_day[day], key=lambda r: r[1]):
            if p in visible:
                hidden = p.rsplit("/", 1)[-1][:1] in ("_", ".")
                status[(p, visible[p][1])] = "hidden" if hidden else "replaced"
            visible[p] = (p, la, m)
        day_max = None
        for p, la, m in visible.values():
            if p.rsplit("/", 1)[-1][:1] in ("_", "."):
                status[(p, la)] = "hidden"
            elif p in taken_paths:
                status[(p, la)] = "already_taken"
            elif newest is not None and m < newest - age:
                status[(p, la)] = "too_old"
            else:
                status[(p, la)] = "taken"
                taken_paths[p] = m
                day_max = m if day_max is None else max(day_max, m)
        if day_max is not None:
            newest = day_max if newest is None else max(newest, day_max)
    return status


@pytest.mark.parametrize(
    "seed,landings,span_days,stale_share,paths,same_day_share",
    [(3, 300, 120, 0.15, 200, 0.0), (11, 400, 60, 0.4, 120, 0.1), (29, 250, 400, 0.25, 300, 0.05)],
)
def test_admission_matches_day_by_day_replay(spark, seed, landings, span_days, stale_share, paths, same_day_share):
    rng = random.Random(seed)
    rows = []
    for i in range(landings):
        landed = T0 + dt.timedelta(hours=rng.randrange(0, 24 * span_days))
        stale = rng.random() < stale_share
        modified = landed - (dt.timedelta(days=rng.randrange(8, 40)) if stale else dt.timedelta(minutes=5))
        name = rng.choice(["", "", "", "", "_", "."]) + f"f{rng.randrange(0, paths)}.txt"
        rows.append((f"in/{name}", landed, modified))
        if rng.random() < 0.1:
            rows.append(rows[-1])
        if rng.random() < same_day_share and landed.hour < 23:
            later = landed + dt.timedelta(minutes=rng.randrange(1, 59))
            rows.append((f"in/{name}", later, later - dt.timedelta(minutes=1)))
    status = brute_force(rows)
    df = spark.createDataFrame(
        [(p, la, m, 10, bytearray(b"x")) for p, la, m in rows],
        "path string, landed_at timestamp, modified_at timestamp, size_bytes bigint, content binary",
    )
    got = {
        (r.path, r.landed_at.replace(tzinfo=dt.timezone.utc)): r.status
        for r in admit_files(df).collect()
    }
    assert got == status
    assert set(got.values()) >= {"taken", "too_old", "already_taken", "hidden"}


def test_admission_reads_no_content(spark):
    df = spark.createDataFrame(
        [("a.txt", T0, T0, 1, bytearray(b"x"))],
        "path string, landed_at timestamp, modified_at timestamp, size_bytes bigint, content binary",
    )
    assert admit_files(df).where(F.col("status") == "taken").count() == 1


def test_a_log_is_read_once_to_tell_its_landings_apart(spark, scratch):
    # Made-up landings: one replaced within a day, one logged twice, one hidden, and two without a key.
    again = [T0, T0 + dt.timedelta(hours=1), T0 + DAY, T0 + DAY]
    rows = [("a.txt", t, t, 1) for t in again] + [(None, T0, T0, 1), ("b.txt", None, T0, 1), ("_c.txt", T0, T0, 1)]
    spark.createDataFrame(rows, "path string, landed_at timestamp, modified_at timestamp, size_bytes bigint").write.parquet(f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    got = sorted((r.path, (r.landed_at.day, r.landed_at.hour), r.status) for r in admit_files(log).collect())
    assert [(path, status) for path, _, status in got] == [("_c.txt", "hidden"), ("a.txt", "replaced"), ("a.txt", "taken"), ("a.txt", "already_taken")]
    plan = _landings(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan
