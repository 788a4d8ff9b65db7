"""Compaction, the month-partitioned layout and table replacement."""

import os

from pyspark.sql import functions as F
from typedocs.plans import maintenance
from typedocs.sources.landing import read_table
from typedocs.sources.schemas import RECORD_COLUMNS


def _rows(df):
    return sorted(map(tuple, df.select(*RECORD_COLUMNS).collect()), key=repr)


def test_compaction_keeps_rows_and_makes_fewer_files(spark, data_dir, scratch):
    landed = read_table(spark, os.path.join(data_dir, "odd"), "landed_bulletins")
    landed.repartition(40).write.parquet(f"{scratch}/small")
    small = spark.read.parquet(f"{scratch}/small")
    out = maintenance.compact(spark, f"{scratch}/small", f"{scratch}/big")
    assert len(out.inputFiles()) < len(small.inputFiles())
    assert _rows(out) == _rows(landed)
    assert out.schema == small.schema
    assert spark.read.parquet(f"{scratch}/small").count() == landed.count()


def test_month_filter_reads_only_its_folder(spark, data_dir, scratch):
    landed = read_table(spark, os.path.join(data_dir, "odd"), "landed_bulletins")
    out = maintenance.write_by_open_month(landed, f"{scratch}/by_month")
    assert _rows(out) == _rows(landed)
    month = out.where(F.col("open_month").isNotNull()).select("open_month").first()[0]
    one = maintenance.read_by_open_month(spark, f"{scratch}/by_month").where(F.col("open_month") == month)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(open_month" in plan and month in plan
    assert {r[0] for r in one.select(F.input_file_name()).distinct().collect()} <= {
        f for f in out.inputFiles() if f"open_month={month}/" in f
    }
    assert one.count() == landed.where(F.date_format("start_date", "yyyy-MM") == month).count()
    nulls = out.where(F.col("open_month").isNull()).count()
    assert nulls == landed.where(F.col("start_date").isNull()).count()


def test_replace_table_switches_whole_versions(spark, scratch):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(3,)], "x int")
    old = maintenance.replace_table(spark, "t_versions", first, f"{scratch}/t")
    assert sorted(r.x for r in old.collect()) == [1, 2]
    maintenance.replace_table(spark, "t_versions", second, f"{scratch}/t")
    assert [r.x for r in spark.table("t_versions").collect()] == [3]
    assert sorted(r.x for r in old.collect()) == [1, 2]
