"""Which landed files a file stream takes, computed from a landing log.

A file stream over a watched folder takes a file once per path: it ignores
base names starting with ``_`` or ``.``, never reads a path again once it has
read it, and skips a new file whose modification time is more than
``max_file_age`` older than the newest file it took in earlier triggers.
Given a landing log and one trigger per UTC landing day (a later landing of a
path on the same day replaces the earlier one before the trigger), this
module computes each landing's fate with Spark jobs, so the records a stream
appended can be audited, replayed or backfilled without re-running it.

The age rule makes the decisions depend on each other through one number per
day, ``newest(d)``: the greatest modification time taken on days before
``d``. Given that per-day table every path is independent, so the job is:

1. guess ``newest`` (at first: no limit);
2. per path, the taken version is its first version that passes the age test
   (for the few paths that landed on several days an aggregate over paths,
   with map-side combine; for the rest a filter);
3. recompute ``newest`` as the running maximum, over days, of the taken
   modification times;
4. repeat until the table does not change.

Step 3 at day ``d`` only depends on step 2 for days before ``d``, so each
round fixes at least the next day and the only fixed point is the stream's
own answer; in practice two or three rounds suffice. The per-day table has
one row per landing day, a size bound set by the calendar rather than by the
data; it is checkpointed every round to cut the lineage, and broadcast only
after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typedocs.functions.text import is_hidden_name
from typedocs.session import checkpoint_root
from typedocs.sources.landing import LANDING_KEY, day_date, utc_day

MICROS_PER_DAY = 86_400_000_000
# A per-day table is broadcast only below this many rows (about 27,000 years of days).
MAX_BROADCAST_DAYS = 10_000_000

TAKEN = "taken"
HIDDEN = "hidden"
ALREADY_TAKEN = "already_taken"
TOO_OLD = "too_old"
REPLACED = "replaced"


def _join_days(big: DataFrame, days: DataFrame, n_days: int, how: str = "left") -> DataFrame:
    """Join a per-day table, broadcast when its checked row count is small."""
    if n_days <= MAX_BROADCAST_DAYS:
        days = F.broadcast(days)
    return big.join(days, "day", how)


def _newest_before(taken: DataFrame, days: DataFrame) -> DataFrame:
    """Per day: the greatest modification time taken on any earlier day."""
    per_day = taken.groupBy("day").agg(F.max("mod_us").alias("day_max"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.join(per_day, "day", "left")
        .select("day", F.max("day_max").over(w).alias("newest_us"))
    )


def _passes(age_us: int):
    return F.col("newest_us").isNull() | (F.col("mod_us") >= F.col("newest_us") - F.lit(age_us))


def _first_passing_day(multi: DataFrame, newest: DataFrame, n_days: int, age_us: int) -> DataFrame:
    """Per path that landed on several days: the first day whose landing passes the age test."""
    judged = _join_days(multi, newest, n_days)
    return judged.where(_passes(age_us)).groupBy("path").agg(F.min("day").alias("taken_day"))


def _multi_status(multi: DataFrame, newest: DataFrame, n_days: int, age_us: int) -> DataFrame:
    """``path, day, mod_us, status, read_day`` of the visible landings of paths
    that landed on several days; ``read_day`` is the run that reads the file."""
    first = _first_passing_day(multi, newest, n_days, age_us)
    status = (
        F.when(F.col("day") == F.col("taken_day"), F.lit(TAKEN))
        .when(F.col("day") > F.col("taken_day"), F.lit(ALREADY_TAKEN))
        .otherwise(F.lit(TOO_OLD))
    )
    return multi.join(first, "path", "left").select(
        "path", "day", "mod_us", status.alias("status"),
        F.when(F.col("day") == F.col("taken_day"), F.col("day")).alias("read_day"),
    )


def _taken_times(single, multi, newest, n_days: int, age_us: int) -> DataFrame:
    """``day, mod_us`` of every file read, by the day it is read, under a given per-day ``newest``."""
    once = _join_days(single, newest, n_days).where(_passes(age_us)).select("day", "mod_us")
    again = _multi_status(multi, newest, n_days, age_us).where(F.col("status") == TAKEN)
    return once.unionByName(again.select(F.col("read_day").alias("day"), "mod_us"))


def _landings(files: DataFrame) -> DataFrame:
    """Each distinct landing with its ``day``, and whether it is ``visible`` (its path's last
    one of that day) and one of ``multi`` days on which the path landed.

    The log is read once. Visible landings are counted for each path, at most one
    per calendar day; replaced ones stand apart, so no path fills a task.
    """
    newest_first = Window.partitionBy("path", "day").orderBy(F.desc("landed_at"))
    landing_days = Window.partitionBy("path", F.when(~F.col("visible"), F.col("landed_at")))
    return (
        files.select("path", "landed_at", "modified_at", "size_bytes")
        .dropna(subset=LANDING_KEY)
        .dropDuplicates(LANDING_KEY)
        .withColumn("day", utc_day("landed_at"))
        .withColumn("mod_us", F.unix_micros("modified_at"))
        .withColumn("hidden", is_hidden_name("path"))
        .withColumn("visible", F.row_number().over(newest_first) == 1)
        .withColumn("multi", (F.count(F.lit(1)).over(landing_days) > 1) & ~F.col("hidden"))
    )


def admit_files(
    files: DataFrame,
    max_file_age_days: float = 7.0,
) -> DataFrame:
    """The fate of every distinct landing of a landing log under a file stream.

    Returns ``path, landed_at, modified_at, size_bytes, day, status, newest,
    read_on``:
    ``day`` is the UTC landing date, ``status`` one of ``taken``, ``hidden``,
    ``already_taken`` (the path was taken on an earlier day), ``too_old``
    (skipped by the age rule) and ``replaced`` (a later landing of the path on
    the same day replaced it), and ``newest`` the greatest modification time
    taken on earlier days, and ``read_on`` the day the stream reads a taken
    file (its landing day). Only key columns are read; contents are not.

    Most paths land on one day only; their landing is taken exactly when it
    passes the age test, with no grouping. Only paths that landed on several
    days are grouped by path, so each round shuffles that minority.
    """
    spark = files.sparkSession
    checkpoint_root(spark)
    age_us = int(max_file_age_days * MICROS_PER_DAY)
    keys = _landings(files).checkpoint()
    candidates = keys.where(F.col("visible") & ~F.col("hidden"))
    single = candidates.where(~F.col("multi")).select("day", "mod_us")
    multi = candidates.where(F.col("multi")).select("path", "day", "mod_us")
    days = keys.select("day").distinct().checkpoint()
    n_days = days.count()

    # Round one, with no age limit yet: every path's first version is taken.
    first_days = multi.groupBy("path").agg(F.min("day").alias("day"))
    first_taken = single.unionByName(multi.join(first_days, ["path", "day"], "left_semi").select("day", "mod_us"))
    newest = _newest_before(first_taken, days).checkpoint()
    while True:  # ends: each round settles at least one more landing day
        updated = _newest_before(
            _taken_times(single, multi, newest, n_days, age_us), days
        ).checkpoint()
        changed = (
            updated.alias("u").join(newest.alias("n"), "day")
            .where(~F.col("u.newest_us").eqNullSafe(F.col("n.newest_us")))
            .limit(1).count()
        )
        newest = updated
        if changed == 0:
            break

    judged = _join_days(keys, newest, n_days)
    once = judged.where(~F.col("multi")).withColumn(
        "status",
        F.when(F.col("hidden"), F.lit(HIDDEN))
        .when(~F.col("visible"), F.lit(REPLACED))
        .when(_passes(age_us), F.lit(TAKEN))
        .otherwise(F.lit(TOO_OLD)),
    )
    decided = _multi_status(multi, newest, n_days, age_us).select(
        "path", "day", F.col("status").alias("_status"), F.col("read_day").alias("_read")
    ).checkpoint()
    several = judged.where(F.col("multi")).join(decided, ["path", "day"], "left").withColumn(
        "status",
        F.when(~F.col("visible"), F.lit(REPLACED)).otherwise(F.col("_status")),
    ).withColumn("read_day", F.when(F.col("status") == TAKEN, F.col("_read")))
    once = once.withColumn("read_day", F.when(F.col("status") == TAKEN, F.col("day")))
    columns = [
        "path", "landed_at", "modified_at", "size_bytes",
        day_date("day").alias("day"), "status", F.timestamp_micros("newest_us").alias("newest"),
        day_date("read_day").alias("read_on"),
    ]
    return once.select(*columns).unionByName(several.select(*columns))
