"""The ingest job on real folders: restarts, odd files, two sinks.

All bulletins and records below are invented for the test.
"""

import os
import time

import pytest

from typedocs.__main__ import main

BULLETIN = "\r\n".join([
    "HARBOR DATA ANALYST",
    "Class Code:   0742",
    "Open Date:  09-20-19",
    "$61,200 to $84,500",
    "DUTIES: Keeps the berth records.",
    "REQUIREMENTS/MINIMUM QUALIFICATIONS",
    "Two years of full-time work.",
    "PROCESS NOTES",
    "Apply by OCTOBER 3, 2019.",
])
RECORD = (
    '{"file_name": "HARBOR DATA ANALYST", "classcode": "0742", "start_date": "2019-09-20",'
    ' "salary_start": 61200.0, "salary_end": 84500.0}'
)


def _write(path, data, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data.encode("utf-8") if isinstance(data, str) else data)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_command_line_backfill(spark, scratch):
    _write(f"{scratch}/text/a.txt", BULLETIN)
    _write(f"{scratch}/json/r.json", RECORD)
    args = ["ingest", "--text-dir", f"{scratch}/text", "--json-dir", f"{scratch}/json",
            "--output", f"{scratch}/out", "--checkpoint", f"{scratch}/ck", "--once"]
    main(args)
    main(args)
    assert spark.read.parquet(f"{scratch}/out").count() == 2
