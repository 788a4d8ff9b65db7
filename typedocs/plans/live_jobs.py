"""Ready-to-run stream jobs that follow postings and bulletins over time.

Like :mod:`typedocs.plans.jobs`, each takes ``(spark, tables_dir)``. They read
the landing logs as streams, run until everything that has landed is taken and
all waiting is over, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from typedocs.functions.bulletin import extract_bulletin_fields
from typedocs.functions.text import is_hidden_name
from typedocs.plans.jobs import JSON_LOG, TEXT_LOG, appended
from typedocs.session import scratch_folder
from typedocs.sources.landing import LANDING_KEY, stream_table, with_document
from typedocs.streaming import change_feed
from typedocs.streaming.counterparts import without_counterpart
from typedocs.streaming.landings import json_landings, text_landings, tick, with_clock
from typedocs.streaming.open_periods import open_periods

END = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


def _until_all_is_over(spark: SparkSession, job: Callable[[str], DataFrame]) -> DataFrame:
    """Run the stream that ``job`` makes with a clock, up to the end of time.

    One batch takes all that has landed, and time moves only after a batch, so
    no row comes too late; what still waits is settled in the next one.
    """
    root = scratch_folder(spark, "live")
    tick(spark, f"{root}/clock", END)
    return appended(job(f"{root}/clock"), f"{root}/table", f"{root}/checkpoint")


def missing_counterpart_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings that landed in one folder without a copy in the other within a week."""
    needed = ["file_name", "classcode", "start_date"]
    text = text_landings(stream_table(spark, tables_dir, TEXT_LOG), needed)
    json = json_landings(stream_table(spark, tables_dir, JSON_LOG), needed)
    return _until_all_is_over(spark, lambda clock: without_counterpart(with_clock(text, clock), with_clock(json, clock)))


def bulletin_open_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each text bulletin was open, through extended and shortened deadlines."""
    docs = with_document(stream_table(spark, tables_dir, TEXT_LOG).where(~is_hidden_name("path")))
    versions = extract_bulletin_fields(docs, "value", ["end_date"]).select(*LANDING_KEY, "end_date")
    return _until_all_is_over(spark, lambda clock: open_periods(with_clock(versions, clock)))


def posting_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's inserts, updates and deletes of the table of current postings."""
    folder = scratch_folder(spark, "change-feed")
    landings = text_landings(stream_table(spark, tables_dir, TEXT_LOG)).unionByName(json_landings(stream_table(spark, tables_dir, JSON_LOG)))
    change_feed.start_change_feed(landings, folder, f"{folder}/checkpoint").awaitTermination()
    return change_feed.feed(spark, folder)
