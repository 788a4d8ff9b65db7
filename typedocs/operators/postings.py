"""Postings: bulletins told apart by class code, opening date and title, whichever folder they came from."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typedocs.functions.text import normal_title
from typedocs.operators.extract import JSON, TEXT, conform
from typedocs.sources.landing import LANDING_KEY
from typedocs.sources.schemas import RECORD_COLUMNS

KEY = ["classcode", "start_date", "title"]
HAS_KEY = " AND ".join(f"{c} IS NOT NULL" for c in KEY)


def with_title(text: DataFrame, json: DataFrame) -> DataFrame:
    """Both folders' records with ``path, landed_at, folder`` and the posting's ``title``."""
    both = [conform(df, extra=LANDING_KEY).withColumn("folder", F.lit(name)) for df, name in ((text, TEXT), (json, JSON))]
    return both[0].unionByName(both[1]).withColumn("title", normal_title("file_name"))


#: Files whose records are merged in one task.
TASK_FILES = 40_000


def merged(records: DataFrame, files: int) -> DataFrame:
    """One row per posting: every field's newest value that is not null.

    Of equally new values the one from the least path counts, then the least value.
    Spark sorts whole records to merge them, so the number of ``files`` that they
    come from sets the number of tasks, and no task's memory grows with it.
    """
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, math.ceil(files / TASK_FILES))

    def newest(name: str) -> Column:
        ranked = F.struct((-F.unix_micros("landed_at")).alias("age"), "path", F.col(name).alias("value"))
        return F.min(F.when(F.col(name).isNotNull(), ranked))["value"].alias(name)

    return records.repartition(tasks, *KEY).groupBy(*KEY).agg(
        *[newest(c) for c in RECORD_COLUMNS if c not in ("file_name", *KEY)],
        *[F.count_if(F.col("folder") == name).alias(f"{name}_records") for name in (TEXT, JSON)],
    )


def not_landed(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Postings without a row in ``landed``, and the sorted paths of their files."""
    known = landed.select("classcode", "start_date", normal_title("file_name").alias("title")).distinct()
    missing = records.select(*KEY, "path").join(known, KEY, "left_anti")
    return missing.groupBy(*KEY).agg(F.array_sort(F.collect_set("path")).alias("paths"))
