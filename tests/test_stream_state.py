"""Live windowed counts and posting de-duplication on real folders.

All files and records below are invented for the test.
"""

import datetime as dt
import os

import pytest
from typedocs.streaming.windows import file_arrivals, file_windows, first_postings

DAY0 = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)


def _put(folder, name, day, size=3):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(b"x" * size)
    t = (DAY0 + dt.timedelta(days=day)).timestamp()
    os.utime(path, (t, t))


def _day(n):
    return (DAY0 + dt.timedelta(days=n)).date()


def _drain(df, output, checkpoint):
    q = (
        df.writeStream.format("parquet").outputMode("append").option("path", output)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return q


def test_windows_drop_files_for_closed_windows(spark, scratch):
    folder, ck = f"{scratch}/in", f"{scratch}/ck"
    os.makedirs(folder)
    arrivals = file_arrivals(spark, folder, maxFileAge="3650d")
    windows = file_windows(arrivals)
    _put(folder, "a.txt", 10.5)
    _put(folder, "b.txt", 10.6, size=5)
    out = f"{scratch}/out"
    _drain(windows, out, ck)
    _put(folder, "late.txt", 5.5)
    _put(folder, "open.txt", 7.5)
    _drain(windows, out, ck)
    _put(folder, "far.txt", 30.5)
    _drain(windows, out, ck)
    _put(folder, "farther.txt", 40.5)
    _drain(windows, out, ck)
    rows = {r.window_start.date(): (r.files, r.bytes) for r in spark.read.parquet(out).collect()}
    assert rows == {_day(7): (1, 3), _day(10): (2, 8), _day(30): (1, 3)}
