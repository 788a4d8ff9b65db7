"""Streams over landing logs take a landing once, however often and in whatever order it was logged.

All bulletins below are invented for the test.
"""

import datetime as dt

from typedocs.operators.extract import text_records
from typedocs.plans.jobs import appended
from typedocs.sources.landing import last_version_keys, stream_table, with_first_rows, with_log_row

DAY = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)


def _log(spark, folder, *landings):
    """Add a log file with a row for each (path, day, title)."""
    rows = [(path, DAY + dt.timedelta(days=day), DAY, 1, title.encode()) for path, day, title in landings]
    schema = "path string, landed_at timestamp, modified_at timestamp, size_bytes bigint, content binary"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/files.parquet")


def _titles(spark, folder):
    """Follow the log from where the last call ended; the titles of the whole table."""
    log = spark.read.parquet(f"{folder}/files.parquet")
    keys = with_first_rows(last_version_keys(log), log)
    records = text_records(with_log_row(stream_table(spark, folder, "files")), keys)
    assert "Deduplicate" not in records._jdf.queryExecution().analyzed().toString()
    return sorted(r.file_name for r in appended(records, f"{folder}/out", f"{folder}/checkpoint").collect())


def test_copies_and_late_log_files(spark, scratch):
    _log(spark, scratch, ("a.txt", 400, "A"), ("a.txt", 400, "A"), ("b.txt", 1, "B"))
    assert _titles(spark, scratch) == ["A", "B"]
    _log(spark, scratch, ("a.txt", 400, "A"), ("c.txt", 0, "C"), ("c.txt", 0, "C"))
    assert _titles(spark, scratch) == ["A", "B", "C"]
    assert _titles(spark, scratch) == ["A", "B", "C"]
