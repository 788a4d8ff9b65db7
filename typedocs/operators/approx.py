"""One-pass estimates over the bulletin table.

* salary percentiles: ``percentile_approx`` (a mergeable quantile summary per
  partition, merged map-side), returning values that occur in the input;
* distinct titles per year: a DataSketches HLL sketch per group, exact while
  the sketch is in its list/set modes (small counts) and about 0.8% relative
  standard error at ``lg_k=14`` beyond that;
* frequent class codes: counts per code with map-side combine, so the shuffle
  carries at most one row per code per map task, then a threshold against
  the total computed as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedocs.operators.bulletin_table import titled

PERCENTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def salary_quantiles(table: DataFrame, ps: list[float] | None = None, accuracy: int = 10_000) -> DataFrame:
    """``p, salary_start`` per requested percentile; rank error about 1/accuracy."""
    ps = ps or PERCENTILES
    est = table.agg(
        F.percentile_approx("salary_start", F.array(*[F.lit(p) for p in ps]), accuracy).alias("v")
    )
    probs = F.array(*[F.lit(float(p)) for p in ps])
    pairs = F.arrays_zip(probs.alias("p"), F.coalesce(F.col("v"), F.array_repeat(F.lit(None).cast("double"), len(ps))).alias("salary_start"))
    return est.select(F.explode(pairs).alias("x")).select(
        F.col("x.p").cast("double").alias("p"), F.col("x.salary_start").cast("double").alias("salary_start")
    )


def distinct_titles_by_year(table: DataFrame, lg_k: int = 14) -> DataFrame:
    """``year, titles``: estimated distinct normal titles per year of opening."""
    rows = titled(table).where(F.col("start_date").isNotNull())
    return rows.groupBy(F.year("start_date").alias("year")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("title", lg_k)).cast("bigint").alias("titles")
    )


def frequent_class_codes(table: DataFrame, share: float = 0.01) -> DataFrame:
    """Class codes holding at least ``share`` of the rows with a class code."""
    coded = table.where(F.col("classcode").isNotNull())
    counts = coded.groupBy("classcode").agg(F.count(F.lit(1)).alias("approx_count"))
    total = coded.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_count") >= F.lit(share) * total)
