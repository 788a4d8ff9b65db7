"""Landing logs of both folders as streams of typed bulletin records, and a clock for quiet folders.

A row is one landing with all its records, so a file that holds none still
takes the place of its path's earlier versions. Nothing is dropped or
remembered here: what counts as a repeat is up to the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typedocs.functions.bulletin import extract_bulletin_fields, selection_text
from typedocs.functions.text import is_hidden_name, normal_title
from typedocs.operators.extract import JSON, TEXT
from typedocs.sources.json_records import json_values
from typedocs.sources.landing import LANDING_KEY, with_document
from typedocs.sources.schemas import RECORD_COLUMNS, RECORD_FIELDS

FOLDER_KEY = ["folder", *LANDING_KEY]


def text_landings(log: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """``folder, path, landed_at, records`` of a text log: one record for a file with content, none for an empty one.

    A record has its ``title`` and the given ``columns``, ``file_name`` among them.
    """
    docs = with_document(log.where(~is_hidden_name("path")))
    fields = extract_bulletin_fields(docs, "value", columns)
    values = [selection_text(c).alias(c) if c == "selection" else F.col(c) for c in columns]
    record = F.array(F.struct(*values, normal_title("file_name").alias("title")))
    return fields.select(F.lit(TEXT).alias("folder"), *LANDING_KEY, F.when(F.col("size_bytes") > 0, record).otherwise(F.slice(record, 1, 0)).alias("records"))


def json_landings(log: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """The same for a JSON log: the records of each file, in order, corrupt ones included."""
    record = lambda r: F.struct(*[r[name].cast(kind).alias(name) for name, kind in RECORD_FIELDS if name in columns], normal_title(r["file_name"]).alias("title"))
    visible = log.where(~is_hidden_name("path"))
    return visible.select(F.lit(JSON).alias("folder"), *LANDING_KEY, F.transform(json_values(F.col("content")), record).alias("records"))


def tick(spark: SparkSession, clock: str, time: dt.datetime) -> None:
    """Tell the streams that read ``clock`` that ``time`` has come."""
    spark.range(1).select(F.timestamp_micros(F.lit(int(time.timestamp() * 1e6))).alias("landed_at")).write.mode("append").parquet(clock)


def with_clock(landings: DataFrame, clock: str) -> DataFrame:
    """A stream of landings with the times of :func:`tick`, as rows without a path.

    A stream's event time moves with its rows. Without a clock, whatever waits
    for time to pass would wait for the next file.
    """
    ticks = landings.sparkSession.readStream.schema("landed_at timestamp").parquet(clock)
    return landings.unionByName(ticks, allowMissingColumns=True)


def timed(rows: DataFrame, late: str, wanted: str) -> DataFrame:
    """The ``wanted`` rows (a condition) with a watermark on ``landed_at``, ``late`` behind the newest of all rows.

    Spark tests a condition before it notes the time, which loses the ticks,
    unless the condition needs the time itself; so it names ``landed_at`` too.
    """
    return rows.withWatermark("landed_at", late).where(f"({wanted}) OR landed_at IS NULL")
