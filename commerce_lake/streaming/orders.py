"""Streaming jobs over landed order snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.functions.time import as_instant, as_wall_clock
from commerce_lake.operators.treatment import ORDER_COLUMNS, normalise_orders, snapshot_order
from commerce_lake.plans.merge import merge_units, read_current
from commerce_lake.sources.tables import SHOP_ORDERS
from commerce_lake.streaming.sinks import changelog_writer, landing_stream, latest_per_key, run_available

# Snapshots whose purchase time is older than the latest one seen minus this are dropped.
LATE_WATERMARK = "2 days"
WINDOW = "1 hour"


def _purchases(snapshots: DataFrame) -> DataFrame:
    return (normalise_orders(snapshots).where(F.col("purchased_at").isNotNull())
            .select("order_id", "purchased_at"))


def hourly_counts(snapshots: DataFrame) -> DataFrame:
    """Distinct orders per one-hour window of purchase time; no row is dropped for lateness.

    Without a watermark the de-duplication state keeps every (order, window)
    seen, which is what counting each order once over the whole stream needs.
    """
    p = _purchases(snapshots).withColumn("window_start", F.window("purchased_at", WINDOW).start)
    return (p.dropDuplicates(["order_id", "window_start"])
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("n_orders")))


def stream_hourly_order_counts(spark: SparkSession, landing: str, checkpoint: str, result: str,
                               max_files_per_trigger: int | None = None,
                         state_partitions: int | None = None) -> DataFrame:
    stream = landing_stream(spark, landing, SHOP_ORDERS, max_files_per_trigger)
    run_available(hourly_counts(stream), checkpoint, changelog_writer(result),
                  state_partitions=state_partitions)
    return latest_per_key(spark, result, ["window_start"]).select("window_start", "n_orders")


def hourly_counts_with_watermark(snapshots: DataFrame, delay: str = LATE_WATERMARK) -> DataFrame:
    """Hourly distinct orders, dropping snapshots whose purchase time is behind the watermark.

    The watermark trails the latest purchase time seen by `delay`; state for
    windows and de-duplication older than it is evicted, so state stays
    bounded however long the stream runs.
    """
    p = (_purchases(snapshots).withColumn("event_time", as_instant(F.col("purchased_at")))
         .withWatermark("event_time", delay))
    return (p.dropDuplicates(["order_id", "event_time"])
            .groupBy(F.window("event_time", WINDOW).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_orders"))
            .select(as_wall_clock(F.col("w.start")).alias("window_start"), "n_orders"))


def stream_late_order_drop(spark: SparkSession, landing: str, checkpoint: str, result: str,
                           max_files_per_trigger: int | None = None,
                         state_partitions: int | None = None) -> DataFrame:
    stream = landing_stream(spark, landing, SHOP_ORDERS, max_files_per_trigger)
    run_available(hourly_counts_with_watermark(stream), checkpoint, changelog_writer(result),
                  state_partitions=state_partitions)
    return latest_per_key(spark, result, ["window_start"]).select("window_start", "n_orders")


def stream_upsert_orders(spark: SparkSession, landing: str, checkpoint: str, target: str,
                         max_files_per_trigger: int | None = None,
                         state_partitions: int | None = None) -> DataFrame:
    """Merge each micro-batch of snapshots into the keyed orders table; return its content."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_units(normalise_orders(batch), target, ["order_id"], snapshot_order(), "min",
                    F.lit(batch_id))

    stream = landing_stream(spark, landing, SHOP_ORDERS, max_files_per_trigger)
    run_available(stream, checkpoint, merge, output_mode="append", state_partitions=state_partitions)
    return read_current(spark, target, ["order_id"], snapshot_order(), "min").select(*ORDER_COLUMNS)


def stream_status_counts(spark: SparkSession, landing: str, checkpoint: str, target: str,
                         max_files_per_trigger: int | None = None,
                         state_partitions: int | None = None) -> DataFrame:
    """Merge the landed snapshots into the keyed orders table; return orders per current status."""
    current = stream_upsert_orders(spark, landing, checkpoint, target, max_files_per_trigger, state_partitions)
    return current.groupBy("order_status").agg(F.count(F.lit(1)).alias("n_orders"))
