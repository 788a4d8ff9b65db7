"""What each bulletin said over time, from the versions of its file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typedocs.functions.text import is_hidden_name
from typedocs.operators.extract import RECORD_RULES, conform, landing_fields
from typedocs.sources.landing import LANDING_KEY
from typedocs.sources.schemas import RECORD_COLUMNS


def versions(files: DataFrame) -> DataFrame:
    """One row for each run of versions of a path with the same record.

    ``valid_from`` is when the first of them landed, ``valid_to`` when the next
    row begins (null for the last) and ``versions`` their number. An empty file
    is a version too. Only extracted fields are moved, once, to put the versions
    of each path in order.
    """
    records = conform(landing_fields(files.where(~is_hidden_name("path")), RECORD_RULES), extra=LANDING_KEY)
    path = Window.partitionBy("path")
    by_time = path.orderBy("landed_at")
    record = F.struct(*RECORD_COLUMNS)
    numbered = records.select(
        "*", F.row_number().over(by_time).alias("_n"), F.count(F.lit(1)).over(path).alias("_all"),
        F.lag(record).over(by_time).eqNullSafe(record).alias("_same"),
    )
    return numbered.where(~F.col("_same")).select(
        "path", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_time).alias("valid_to"),
        (F.coalesce(F.lead("_n").over(by_time), F.col("_all") + 1) - F.col("_n")).cast("bigint").alias("versions"),
        *RECORD_COLUMNS,
    )
