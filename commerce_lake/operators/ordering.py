"""Global ranks and running totals without funnelling rows through one task.

A window with no partition key sends every row to a single task. Instead the
rows are range-partitioned on the sort order and sorted within partitions,
each partition computes local ranks and running sums, and a table with one
row per partition (bounded by the partition count, not by the data) supplies
the offsets. The range-partitioned data is checkpointed to the shared
checkpoint folder so that partition numbers stay fixed between the two uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.session import checkpointed


def ranked_running_sum(df: DataFrame, order: Sequence[Column], value: str,
                       rank_col: str = "rank", cum_col: str = "cum", total_col: str = "total",
                       num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based global rank, the running sum of `value` and its grand total.

    `order` must be a total order (end it with a unique key) so that ranks
    are deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                          .withColumn("_part", F.spark_partition_id()))
    local_w = Window.partitionBy("_part").orderBy(*order)
    local = (ranged.withColumn("_rn", F.row_number().over(local_w))
             .withColumn("_cum", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, 0))))
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    # One row per partition: a window with no key is bounded by the partition count here.
    prefix_w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(prefix_w), F.lit(0)).alias("_n_before"),
        F.sum("_s").over(prefix_w).alias("_s_before"),
        F.sum("_s").over(Window.partitionBy()).alias(total_col))
    zero = F.lit(0).cast(df.schema[value].dataType)
    return (local.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(rank_col, (F.col("_n_before") + F.col("_rn")).cast("int"))
            .withColumn(cum_col, F.coalesce(F.col("_s_before"), zero) + F.col("_cum"))
            .drop("_part", "_rn", "_cum", "_n_before", "_s_before"))


def previous_in_order(df: DataFrame, group: str, order: Sequence[Column], value: str,
                      prev_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add the `value` of the previous row of the same `group` under `order` (NULL for the first).

    This is `lag(value)` over a window partitioned by `group`, computed
    without sending a whole group to one task: rows are range-partitioned on
    (group, order), so a very large group spreads over several partitions.
    Each partition takes its own lag; the first row of a partition takes the
    last row of the nearest non-empty partition before it, when both belong
    to the same group. The table of partition ends has one row per
    partition. `order` must make rows of a group totally ordered.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc(), *order]
    ranged = checkpointed(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                          .withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part").orderBy(*keys)
    local = (ranged.withColumn("_rn", F.row_number().over(w))
             .withColumn("_lag", F.lag(value).over(w))
             .withColumn("_lag_group", F.lag(group).over(w)))
    end = F.max_by(F.struct(F.col(group).alias("g"), F.col(value).alias("v")), F.col("_rn"))
    ends = local.groupBy("_part").agg(end.alias("_end"))
    # One row per non-empty partition: a window with no key is bounded by the partition count.
    before = ends.select("_part", F.lag("_end").over(Window.orderBy("_part")).alias("_before"))
    prev = (F.when(F.col("_rn") > 1, F.when(F.col("_lag_group") == F.col(group), F.col("_lag")))
            .otherwise(F.when(F.col("_before.g") == F.col(group), F.col("_before.v"))))
    return (local.join(F.broadcast(before), "_part", "left")
            .withColumn(prev_col, prev)
            .drop("_part", "_rn", "_lag", "_lag_group", "_before"))
