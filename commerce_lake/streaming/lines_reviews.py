"""Streaming jobs over landed order lines and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.functions.time import as_instant
from commerce_lake.operators.treatment import LINE_COLUMNS
from commerce_lake.sources.tables import ORDER_LINES, REVIEWS
from commerce_lake.streaming.sinks import (
    await_available, changelog_writer, landing_stream, latest_per_key, run_available, start_with_state_partitions)


def distinct_lines(lines: DataFrame, state_horizon: str | None = None) -> DataFrame:
    """Drop every line row equal in all columns to one seen before (state kept in the checkpoint).

    Without `state_horizon` every distinct row is remembered, which is exact
    for any arrival order. Repeated rows are whole-row copies and so share
    their ingestion time; when files land in ingestion order, a horizon such
    as "2 days" lets Spark forget rows that many days behind the newest one,
    keeping state bounded. Rows arriving later than the horizon are dropped,
    so use it only when landing order is guaranteed.
    """
    rows = lines.select(*LINE_COLUMNS)
    if state_horizon is None:
        return rows.dropDuplicates()
    timed = rows.withColumn("_landed", as_instant(F.col("ingested_at"))).withWatermark("_landed", state_horizon)
    return timed.dropDuplicates([*LINE_COLUMNS, "_landed"]).drop("_landed")


def stream_dedupe_lines(spark: SparkSession, landing: str, checkpoint: str, table: str,
                        max_files_per_trigger: int | None = None,
                        state_horizon: str | None = None,
                        state_partitions: int | None = None) -> DataFrame:
    """Append the distinct landed lines to a Parquet table; the file sink is exactly-once."""
    stream = landing_stream(spark, landing, ORDER_LINES, max_files_per_trigger)
    writer = (distinct_lines(stream, state_horizon).writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    await_available(start_with_state_partitions(writer, state_partitions))
    return spark.read.parquet(table).select(*LINE_COLUMNS)


def daily_scores(reviews: DataFrame) -> DataFrame:
    """Running review count and score total per day of creation.

    A review is one (review_id, order_id); repeated copies are dropped first,
    so a review attached to two orders counts twice, as in the cleaned table.
    """
    return (reviews.dropDuplicates(["review_id", "order_id"])
            .where(F.col("score").isNotNull())
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("score").alias("score_sum")))


def stream_daily_review_scores(spark: SparkSession, landing: str, checkpoint: str, result: str,
                               max_files_per_trigger: int | None = None,
                               state_partitions: int | None = None) -> DataFrame:
    stream = landing_stream(spark, landing, REVIEWS, max_files_per_trigger)
    run_available(daily_scores(stream), checkpoint, changelog_writer(result), state_partitions=state_partitions)
    return (latest_per_key(spark, result, ["day"])
            .select("day", "n_reviews", (F.col("score_sum") / F.col("n_reviews")).alias("avg_score")))
