"""Live stateful stream jobs: event-time window counts and posting de-duplication.

* :func:`file_windows` counts arriving files per event-time window of their
  modification time, with a watermark: a window's count is final (and
  emitted, in append mode) once the watermark passes its end, and a file that
  arrives for a window already closed is dropped, not failed.
* :func:`first_postings` passes on only the first record of each posting
  (class code, opening date, normal title). Its state is one key per posting;
  give a ``watermark`` on ``landed_at`` to bound that state when postings are
  never repeated after a known delay.

Both run on Structured Streaming's state store, so a restart from the
checkpoint resumes the windows and the de-duplication where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typedocs.functions.text import normal_title

POSTING = ["classcode", "start_date", "title"]
# The fixed schema of Spark's binary-file source; only the metadata is read.
BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def file_arrivals(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """``path, modified_at, size_bytes`` per new non-empty, non-hidden file of
    ``folder``, from the file metadata only."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    for k, v in options.items():
        reader = reader.option(k, v)
    files = reader.load(folder)
    return files.where(F.col("length") > 0).select(
        "path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes")
    )


def file_windows(arrivals: DataFrame, width: str = "1 day", delay: str = "3 days") -> DataFrame:
    """``window_start, files, bytes`` per event-time window of ``modified_at``."""
    counted = (
        arrivals.withWatermark("modified_at", delay)
        .groupBy(F.window("modified_at", width).alias("w"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
    )
    return counted.select(F.col("w.start").alias("window_start"), "files", "bytes")


def first_postings(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Records whose posting has not been seen before on the stream.

    ``records`` has ``file_name``, ``classcode`` and ``start_date`` (and
    ``landed_at`` when ``watermark`` is given).
    """
    keyed = records.withColumn("title", normal_title("file_name"))
    if watermark is None:
        return keyed.dropDuplicates(POSTING)
    return keyed.withWatermark("landed_at", watermark).dropDuplicatesWithinWatermark(POSTING)
