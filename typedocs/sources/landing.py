"""Landing logs: tables with one row per file that appeared in a watched folder.

A landing log has the columns ``path, landed_at, modified_at, size_bytes,
content``. A path may land more than once (a revised file), and a row may be
repeated exactly (the same landing logged twice). These helpers turn a log
into documents, one per landing or one per path.

Dropping logged copies is a shuffle on ``(path, landed_at)``; callers project
to the columns they need (usually extracted fields, not the raw content)
before calling :func:`distinct_landings`, so the shuffle moves as few bytes as
possible. The de-duplication aggregates map-side first, so a landing logged
many times costs one row per map task, not one per copy. It relies on the log
property that rows equal in ``(path, landed_at)`` are copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typedocs.functions.text import decode_utf8, is_hidden_name

LANDING_KEY = ["path", "landed_at"]
#: Where a row stands in its log: the log file's time and path, and the row's number there.
LOG_ROW = "log_row"
MICROS_PER_DAY = 86_400_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` as a stream of its rows; files added to it later are read by later runs."""
    schema = read_table(spark, tables_dir, name).schema
    # A pattern, as a stream takes a single file only by one.
    return spark.readStream.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def with_log_row(log: DataFrame) -> DataFrame:
    """A log read from Parquet, as a batch or a stream, with :data:`LOG_ROW`."""
    return log.withColumn(LOG_ROW, F.struct(*[F.col(f"_metadata.{c}") for c in ("file_modification_time", "file_path", "row_index")]))


def with_first_rows(keys: DataFrame, log: DataFrame) -> DataFrame:
    """``keys`` with the :data:`LOG_ROW` at which each landing was first logged.

    A stream over the log that picks these keys takes each landing once without
    remembering any. Log files that come later have later times, so a copy of a
    landing there changes nothing.
    """
    rows = with_log_row(log).select(*LANDING_KEY, LOG_ROW)
    return keys.join(rows.groupBy(*LANDING_KEY).agg(F.min(LOG_ROW).alias(LOG_ROW)), LANDING_KEY)


def key_columns(rows: DataFrame) -> list[str]:
    """The columns that tell the landings of ``rows`` apart, and copies of one where these have their place."""
    return [c for c in (*LANDING_KEY, LOG_ROW) if c in rows.columns]


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp as a day number, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")


def day_date(day_number: Column | str) -> Column:
    c = F.col(day_number) if isinstance(day_number, str) else day_number
    return F.date_from_unix_date(c)


def spread(df: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Spread CPU-heavy per-document work over every core.

    A scan gives one task per file split, and a table stored as a few large
    row groups gives fewer tasks than the cluster has cores; then the rows are
    dealt round-robin into one partition per core. When the scan already has
    at least that many tasks (any large input) nothing changes and no shuffle
    is added. A stream shows its splits only as it runs; it is spread if the
    ``table`` that it follows gives few tasks.
    """
    table = df if table is None else table
    if table.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if table.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def with_document(files: DataFrame, binary: bool = True, name: str = "value") -> DataFrame:
    """Add the document text: ``content`` decoded as UTF-8 (bad bytes as U+FFFD)."""
    text = decode_utf8("content") if binary else F.col("content")
    return files.withColumn(name, text)


def distinct_landings(df: DataFrame) -> DataFrame:
    """One row per ``(path, landed_at)``: drops copies of a logged landing.

    A landing logged twice is an exact copy, so every column derived from it
    is equal too and a plain ``distinct`` of the projected row does the job.
    That plans as a hash aggregate on the row (map-side combined); dropping by
    the key alone would need ``first()`` over string columns, which Spark can
    only aggregate after sorting each partition.
    """
    return df.distinct()


def last_version_keys(files: DataFrame, *, include_hidden: bool = True) -> DataFrame:
    """``path, landed_at`` of each path's last landed version (greatest ``landed_at``).

    Reads only the two key columns; the per-path maximum is an aggregate with
    map-side combine, so a path with a third of all rows still sends one
    partial row per map task.
    """
    keys = files.select("path", "landed_at")
    if not include_hidden:
        keys = keys.where(~is_hidden_name("path"))
    return keys.groupBy("path").agg(F.max("landed_at").alias("landed_at"))


def current_versions(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A ``log`` read from Parquet with its :data:`LOG_ROW`, and the rows of each visible path's last version as keys to pick.

    As they name one copy of a landing, and the join holds only them, what was
    extracted from the files streams through: it is neither sorted nor kept.
    """
    return with_log_row(log), with_first_rows(last_version_keys(log, include_hidden=False), log).hint("shuffle_hash")


def first_version_keys(files: DataFrame, *, include_hidden: bool = True) -> DataFrame:
    """``path, landed_at`` of each path's first landed version (least ``landed_at``)."""
    keys = files.select("path", "landed_at")
    if not include_hidden:
        keys = keys.where(~is_hidden_name("path"))
    return keys.groupBy("path").agg(F.min("landed_at").alias("landed_at"))


def pick(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of the landings listed in ``keys`` (one row per landing there),
    with any extra columns of ``keys``, copies dropped.

    Callers pick *after* extracting what they need from each landing, so the
    join and the copy drop move extracted values, not file contents. The
    join partitions by ``(path, landed_at)``, which already groups equal rows,
    so the copy drop adds no second exchange. Keys of :func:`with_first_rows`
    name one copy, so nothing is left to drop.
    """
    picked = rows.join(keys, key_columns(keys), "inner")
    return picked.drop(LOG_ROW) if LOG_ROW in keys.columns else distinct_landings(picked)


def last_versions(files: DataFrame, *, include_hidden: bool = True) -> DataFrame:
    """Each path at its last landed version, whole log rows (contents included)."""
    return pick(files, last_version_keys(files, include_hidden=include_hidden))


def first_versions(files: DataFrame, *, include_hidden: bool = True) -> DataFrame:
    """Each path at its first landed version, whole log rows (contents included)."""
    return pick(files, first_version_keys(files, include_hidden=include_hidden))
