"""Table maintenance: compaction, a month-partitioned layout and table replacement.

Both write a new folder and never touch the folder they read, so a reader
that started before the job keeps seeing the old files and a reader that
starts after it is pointed at the new folder sees only new files; a table
name is switched from one folder to the other in the catalog (see
:func:`publish`), which is a single atomic update.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typedocs.sources.schemas import RECORD_COLUMNS, RECORD_SCHEMA

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(spark: SparkSession, source: str, target: str, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the Parquet table at ``source`` into ``target`` as fewer, larger files.

    The scan packs small files into read splits of about ``file_bytes`` and
    each split is written as one file, so compaction needs no shuffle. Rows,
    repeats and types are unchanged. Returns the new table.
    """
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")
    before = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set(keys[0], str(file_bytes))
    spark.conf.set(keys[1], "0")
    spark.conf.set(keys[2], "1")  # else files are split for as many cores as there are
    try:
        spark.read.parquet(source).write.mode("errorifexists").parquet(target)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    return spark.read.parquet(target)


def write_by_open_month(table: DataFrame, target: str) -> DataFrame:
    """Write the bulletin table partitioned by ``open_month`` (``yyyy-MM`` of
    start_date; one folder for null) and return it read back.

    A ``rebalance`` hint on the month lets adaptive execution split a busy
    month over several tasks and merge quiet ones, so file sizes stay even
    without a task per month. A filter on ``open_month`` reads only its folder.
    """
    out = table.select(*RECORD_COLUMNS).withColumn("open_month", F.date_format("start_date", "yyyy-MM"))
    out.hint("rebalance", "open_month").write.mode("errorifexists").partitionBy("open_month").parquet(target)
    return read_by_open_month(table.sparkSession, target)


def read_by_open_month(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType(RECORD_SCHEMA.fields + [T.StructField("open_month", T.StringType())])
    return spark.read.schema(schema).parquet(target)


def publish(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Point the catalog table ``name`` at ``folder`` in one update that every session sees."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet")
    return spark.table(name)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new, never reused version folder under ``root``."""
    folder = f"{root.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def replace_table(spark: SparkSession, name: str, df: DataFrame, root: str) -> DataFrame:
    """Change the table ``name`` to the rows of ``df``: write them as a new
    version, then switch the name to it. Readers of the name see the old
    version or the new one, never a mix; the old files stay for readers that
    are still scanning them."""
    return publish(spark, name, write_version(df, root))
