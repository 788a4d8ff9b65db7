"""When the most bulletins were open at once, by a sweep over the days on which that number changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typedocs.sources.schemas import RECORD_COLUMNS


def peak_open(records: DataFrame) -> DataFrame:
    """Per class code, and with a null code for all bulletins together: the ``peak`` of bulletins open on one day.

    ``first_day`` is the earliest day with that number, ``peak_days`` counts
    them. A bulletin is open from its first to its last day, both included;
    equal records are one bulletin. Openings and closings are summed per day
    before days are put in order, so the order has at most one row per calendar day.
    """
    valid = records.where("start_date <= end_date")
    # Equal records have equal JSON; the digest keeps long sections out of the comparison.
    once = valid.select("classcode", "start_date", "end_date", F.sha2(F.to_json(F.struct(*RECORD_COLUMNS)), 256).alias("_record")).distinct()
    groups = F.array(F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("code")), F.struct(F.lit(False).alias("all"), F.col("classcode").alias("code")))
    steps = F.array(F.struct(F.col("start_date").alias("day"), F.lit(1).alias("step")), F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("step")))
    moves = once.select(F.explode(groups).alias("g"), "start_date", "end_date").where("g.all OR g.code IS NOT NULL").select("g.all", "g.code", F.explode(steps).alias("s"))
    daily = moves.groupBy("all", "code", "s.day").agg(F.sum("s.step").alias("step"))
    by_day = Window.partitionBy("all", "code").orderBy("day")
    levels = daily.select("all", "code", "day", F.sum("step").over(by_day).alias("open"), F.datediff(F.lead("day").over(by_day), "day").alias("days"))
    per_level = levels.groupBy("all", "code", "open").agg(F.min("day").alias("first_day"), F.sum("days").alias("days"))
    best = per_level.groupBy("all", "code").agg(F.max(F.struct("open", "first_day", "days")).alias("p"))
    return best.select(F.col("code").alias("classcode"), F.col("p.open").alias("peak"), F.col("p.first_day").alias("first_day"), F.col("p.days").alias("peak_days"))
