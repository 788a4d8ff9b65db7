"""A current table of postings kept from landing files, and a feed of its daily changes.

Each micro-batch brings landings of one day or more. It is joined with the
newest versions of all paths so far, and gives the postings that appeared,
changed or vanished on each of its days. A batch writes into a folder of its
own and counts once its line is in the log of batches, so a batch that is
retried, or killed half-way, changes neither the table nor the feed.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from typedocs.operators.postings import HAS_KEY, KEY
from typedocs.session import scratch_name
from typedocs.sources.landing import day_date, utc_day
from typedocs.sources.schemas import RECORD_COLUMNS

PATH = ["folder", "path"]
#: What a posting says, beside its key.
VALUES = [c for c in RECORD_COLUMNS if c not in ("file_name", *KEY)]
#: The "day" of what was known before a batch.
BEFORE = dt.date(1000, 1, 1)
LOG = "batch bigint, folder string, last_day date"


def versions(known: DataFrame | None, landings: DataFrame) -> DataFrame:
    """Every version that was a path's newest at the end of a day: from the day ``since`` up to, not including, ``until``.

    ``known`` holds the newest versions before these landings. Of several
    versions a day the last counts; one that landed before an already known
    version never does.
    """
    by_day = landings.groupBy(*PATH, "day").agg(F.max(F.struct("landed_at", "records")).alias("v")).select(*PATH, "v.*", F.col("day").alias("since"))
    if known is not None:
        by_day = by_day.unionByName(known.select(*PATH, "landed_at", "records", F.lit(BEFORE).alias("since")))
    in_order = Window.partitionBy(*PATH).orderBy("since")  # at most one version a day
    earlier = F.max("landed_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    newest = by_day.withColumn("_earlier", earlier).where("_earlier IS NULL OR landed_at > _earlier").drop("_earlier")
    return newest.withColumn("until", F.lead("since").over(in_order))


def _records(of: DataFrame) -> DataFrame:
    """Records with a whole key; ``best`` sorts them: newest landing, then path, then place in the file."""
    rows = of.select("path", "landed_at", "since", "until", F.posexplode("records").alias("place", "r"))
    best = F.struct((-F.unix_micros("landed_at")).alias("age"), "path", "place", F.struct(*[F.col(f"r.{c}") for c in VALUES]).alias("values"))
    return rows.select(*[F.col(f"r.{c}").alias(c) for c in KEY], "since", "until", best.alias("best")).where(HAS_KEY)


def current(of: DataFrame) -> DataFrame:
    """One row per posting, from the record that counts among the newest versions."""
    return _records(of.where("until IS NULL")).groupBy(*KEY).agg(F.min("best").alias("b")).select(*KEY, "b.values.*")


def changes(of: DataFrame) -> DataFrame:
    """``day``, the posting, ``change`` ('insert', 'update' or 'delete') and its new values, for all days of ``versions``.

    Records are first reduced to the best of each span of days, so a posting
    with very many copies has few rows when its days are compared.
    """
    records = _records(of)
    touched = records.where((F.col("since") > F.lit(BEFORE)) | F.col("until").isNotNull()).select(*KEY).distinct()
    spans = records.join(touched, KEY, "left_semi").groupBy(*KEY, "since", "until").agg(F.min("best").alias("best"))
    days = spans.select(*KEY, F.explode(F.array("since", "until")).alias("day")).where("day IS NOT NULL").distinct()
    here = [F.col(f"d.{c}") == F.col(f"s.{c}") for c in KEY]
    valid = (F.col("since") <= F.col("day")) & (F.col("until").isNull() | (F.col("until") > F.col("day")))
    on_day = days.alias("d").join(spans.alias("s"), [*here, valid], "left").groupBy(*[f"d.{c}" for c in KEY], "day").agg(F.min("best").alias("b"))
    now = on_day.select(*KEY, "day", F.col("b.values").alias("now"))
    told = now.withColumn("past", F.lag("now").over(Window.partitionBy(*KEY).orderBy("day")))
    change = (
        F.when(F.col("past").isNull() & F.col("now").isNotNull(), "insert").when(F.col("past").isNotNull() & F.col("now").isNull(), "delete")
        .when(F.col("past") != F.col("now"), "update")
    )
    return told.where(F.col("day") > F.lit(BEFORE)).withColumn("change", change).where("change IS NOT NULL").select("day", *KEY, "change", "now.*")


def batches(spark: SparkSession, folder: str) -> DataFrame:
    """The log of finished batches under ``folder``; empty before the first one."""
    try:
        return spark.read.schema(LOG).parquet(f"{folder}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG)


def publish(folder: str, landings: DataFrame, batch: int) -> None:
    """Add one batch of landings to the table and the feed under ``folder``, unless it is there already."""
    spark = landings.sparkSession
    done = batches(spark, folder)
    last = done.orderBy(F.desc("batch")).first()
    if last and last.batch >= batch:
        return
    dated = landings.withColumn("day", day_date(utc_day("landed_at")))
    if last:  # what is logged after its day was published counts from the last published day on
        dated = dated.withColumn("day", F.greatest("day", F.lit(last.last_day)))
    known = spark.read.parquet(f"{last.folder}/versions").where("until IS NULL") if last else None
    own = f"{folder}/{scratch_name('batch')}"
    versions(known, dated).write.parquet(f"{own}/versions")
    written = spark.read.parquet(f"{own}/versions")
    changes(written).write.parquet(f"{own}/changes")
    current(written).write.parquet(f"{own}/postings")
    last_day = written.agg(F.max("since")).first()[0]
    if last_day:
        spark.createDataFrame([(batch, own, last_day)], LOG).coalesce(1).write.mode("append").parquet(f"{folder}/log")


def start_change_feed(landings: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish a stream of landings batch by batch: all that has come, then stop, or live, once a day."""
    writer = landings.writeStream.foreachBatch(partial(publish, folder)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 day")).start()


def _published(spark: SparkSession, folders: list[str], part: str, columns: list[Column]) -> DataFrame:
    return spark.read.parquet(*[f"{folder}/{part}" for folder in folders]).select(*columns)


def feed(spark: SparkSession, folder: str) -> DataFrame:
    """The changes of all finished batches."""
    folders = [row.folder for row in batches(spark, folder).select("folder").collect()]  # one for each batch
    return _published(spark, folders, "changes", ["day", *KEY, "change", *VALUES])


def postings(spark: SparkSession, folder: str) -> DataFrame:
    """The current table after the last finished batch."""
    return _published(spark, [batches(spark, folder).orderBy(F.desc("batch")).first().folder], "postings", [*KEY, *VALUES])
