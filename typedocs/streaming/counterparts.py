"""Alerts for postings that land in one folder without a copy in the other.

A full outer join of the two streams on the posting, within a span of landing
times. Spark keeps each delivery until the watermark shows that no answer can
come any more, and passes it on once, alone, if none did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedocs.operators.postings import HAS_KEY, KEY
from typedocs.streaming.landings import FOLDER_KEY, timed


def _deliveries(landings: DataFrame, late: str, side: str) -> DataFrame:
    """One row per delivery and posting in it, columns marked with ``side``."""
    rows = landings.select(*FOLDER_KEY, F.explode_outer("records").alias("r")).select(*FOLDER_KEY, *[F.col(f"r.{c}") for c in KEY])
    known = timed(rows, late, HAS_KEY)
    repeats = [*FOLDER_KEY, *KEY]
    once = known.dropDuplicatesWithinWatermark(repeats) if rows.isStreaming else known.dropDuplicates(repeats)
    return once.select([F.col(c).alias(f"{side}_{c}") for c in repeats])


def without_counterpart(text: DataFrame, json: DataFrame, within: str = "7 days", late: str = "1 day") -> DataFrame:
    """Each delivery and posting that no delivery of the other folder answers ``within`` this time, before or after.

    ``text`` and ``json`` are landings with their records, as tables or as
    streams; a stream may log a landing ``late`` by this much. A delivery that
    is logged twice, or holds a posting twice, gives one alert.
    """
    one, other = _deliveries(text, late, "t"), _deliveries(json, late, "j")
    same = " AND ".join(f"t_{c} = j_{c}" for c in KEY)
    near = f"j_landed_at BETWEEN t_landed_at - INTERVAL {within} AND t_landed_at + INTERVAL {within}"
    alone = one.join(other, F.expr(f"{same} AND {near}"), "full_outer").where("t_landed_at IS NULL OR j_landed_at IS NULL")
    return alone.select([F.coalesce(f"t_{c}", f"j_{c}").alias(c) for c in [*FOLDER_KEY, *KEY]])
