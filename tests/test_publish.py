"""Publishing, catalog registration and month-range refreshes."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from commerce_lake.sources.catalog import register_table
from commerce_lake.sources.lake import write_delivery


def _rows(spark, month_rows):
    data = [(i, m, None if m is None else dt.datetime(m // 100, m % 100, 3)) for i, m in month_rows]
    return spark.createDataFrame(data, "id bigint, order_month int, purchased_at timestamp_ntz") \
        .select("id", "purchased_at", "order_month")


def test_registering_again_picks_up_new_partitions_and_drop_keeps_files(spark):
    folder = tempfile.mkdtemp(prefix="register-")
    path = f"{folder}/items"
    _rows(spark, [(1, 202301)]).write.partitionBy("order_month").parquet(path)
    register_table(spark, "items_again", path)
    assert spark.table("items_again").count() == 1
    _rows(spark, [(2, 202302)]).write.mode("append").partitionBy("order_month").parquet(path)
    register_table(spark, "items_again", path)
    assert spark.table("items_again").count() == 2
    # A month filter prunes partitions at the scan.
    plan = spark.table("items_again").where("order_month = 202302")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "202302" in plan
    spark.sql("DROP TABLE items_again")
    assert spark.read.parquet(path).count() == 2


def test_rows_stored_by_month_are_published_without_an_exchange(spark, tmp_path):
    rows = spark.range(0, 2000, 1, 8).select("id", F.expr("cast(if(id % 4 = 3, null, 202301 + id % 4) AS int)").alias("order_month"))
    write_delivery(rows, f"{tmp_path}/stored", ("order_month",))
    stored = spark.read.parquet(f"{tmp_path}/stored")
    sc = spark.sparkContext
    sc.setJobGroup(f"{tmp_path}", "copy of a stored table")
    try:
        write_delivery(stored, f"{tmp_path}/published", ("order_month",), gathered=True)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = sc.statusTracker().getJobIdsForGroup(f"{tmp_path}")
    assert [len(sc.statusTracker().getJobInfo(job).stageIds) for job in jobs] == [1]
    published = spark.read.parquet(f"{tmp_path}/published")
    assert sorted(published.collect(), key=repr) == sorted(rows.collect(), key=repr)
    assert len(published.inputFiles()) <= len(stored.inputFiles())
