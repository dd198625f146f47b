"""Merges the many small files that frequent loads leave in the published table.

Small files make every query on the table pay for opening them. The merged months
go through the same steps as those of a recurring run (see `commerce_lake.plans.recurring`):
they are written aside, noted, and only then put in place. So a stop at any point loses
and repeats no row, and the next compaction or recurring run finishes what was left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.plans.publish import FILE_COLUMN, PARTITION_COLUMN, in_months, rows_per_partition
from commerce_lake.plans.recurring import RecurringRun
from commerce_lake.session import checkpointed
from commerce_lake.sources.catalog import register_table

MB = 1 << 20
#: No month keeps two files below the first size, or any file above the second.
SMALL_FILE, LARGE_FILE = 64 * MB, 256 * MB


def files_per_month(runs: RecurringRun, small: int = SMALL_FILE) -> DataFrame:
    """Data files per month of the published table: their number, bytes, largest size, and how many are small.

    The file contents are not read.
    """
    files = (runs.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .load(runs.lake.path("delivery", runs.table)))
    if PARTITION_COLUMN not in files.columns:
        # A table without a single file has no months either.
        files = files.withColumn(PARTITION_COLUMN, F.lit(None).cast("int")).limit(0)
    return files.groupBy(F.col(PARTITION_COLUMN).cast("int").alias(PARTITION_COLUMN)).agg(
        F.count("length").alias("n_files"), F.sum("length").alias("bytes"), F.max("length").alias("largest"),
        F.count_if(F.col("length") < small).alias("n_small"))


def compact_months(runs: RecurringRun, small: int = SMALL_FILE, large: int = LARGE_FILE) -> DataFrame:
    """Merges the files of months that hold two small files or a too large one; leaves all other months alone.

    A merged month gets files of equal numbers of rows, which by the size of the old
    files lie midway between `small` and `large`, or a single one if it is smaller than that.
    Returns one row per month: its rows, and its files before and after.
    """
    spark = runs.spark
    runs.finish()
    register_table(spark, runs.table, runs.lake.path("delivery", runs.table))
    before = checkpointed(files_per_month(runs, small))
    uneven = before.where((F.col("n_small") > 1) | (F.col("largest") > large))
    target = (small + large) // 2
    # At most one row per month reaches the driver.
    plan, first = [], 0
    for month, size in uneven.select(PARTITION_COLUMN, "bytes").collect():
        count = -(-size // target)
        plan.append((month, first, count))
        first += count
    if plan:
        table = spark.table(runs.table)
        layout = spark.createDataFrame(plan, "month int, first int, files int")
        number = (F.col("first") + F.pmod(F.xxhash64(*table.columns), F.col("files"))).cast("int")
        rows = (table.where(in_months([month for month, _, _ in plan]))
                .join(F.broadcast(layout), F.col(PARTITION_COLUMN).eqNullSafe(F.col("month")))
                .select(*table.columns, number.alias(FILE_COLUMN)))
        runs.set_aside(rows, uneven.select(PARTITION_COLUMN))
        runs.finish()
    after = files_per_month(runs, small).select(F.col(PARTITION_COLUMN).alias("month_after"), F.col("n_files").alias("files_after"))
    counted = rows_per_partition(spark.table(runs.table))
    earlier = before.select(F.col(PARTITION_COLUMN).alias("month_before"), F.col("n_files").alias("files_before"))
    return (counted.join(earlier, F.col(PARTITION_COLUMN).eqNullSafe(F.col("month_before")))
            .join(after, F.col(PARTITION_COLUMN).eqNullSafe(F.col("month_after")))
            .select(PARTITION_COLUMN, "n_lines", "files_before", "files_after"))
