"""Marketplace settlement: what was paid for each order, shared among its sellers to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.operators.sales import billed_amount
from commerce_lake.operators.treatment import CLEAN_ORDER_LINES_SQL
from commerce_lake.sources.payments import LAND_PAYMENT_RECORDS_SQL


def _whole(value: Column) -> Column:
    """As a whole number wide enough to be multiplied with another one exactly."""
    return value.cast("decimal(19,0)")


def split_payments_by_seller(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per paid order and seller: what the seller billed, and its share of the payments.

    Shares follow the billed amounts (a line below zero counts as zero), or are equal
    if nothing was billed. They are rounded down to cents; the cents left over go one
    each to the sellers with the largest cut-off fractions, smaller ids first, so the
    shares of an order always add up to what was paid. An order without lines keeps
    its whole sum in a row without a seller.

    Payments and lines are summed per order and per order and seller before they meet.
    """
    paid = payments.groupBy("order_id").agg(_whole(F.sum("payment_value") * 100).alias("paid"))
    positive = F.greatest(billed_amount(), F.lit(0).cast("decimal(13,2)"))
    billed = lines.groupBy("order_id", "seller_id").agg(F.sum(positive).cast("decimal(23,2)").alias("billed"))
    order = Window.partitionBy("order_id")
    weighed = (paid.join(billed, "order_id", "left")
               .withColumn("billed", F.coalesce("billed", F.lit(0).cast("decimal(23,2)")))
               .withColumn("weight", F.when(F.max("billed").over(order) > 0, _whole(F.col("billed") * 100))
                           .otherwise(_whole(F.lit(1))))
               .withColumn("all_weights", _whole(F.sum("weight").over(order))))
    product = F.col("paid") * F.col("weight")
    # The fractions cut off have one denominator per order, so their numerators rank them.
    shared = (weighed.withColumn("cut_off", product % F.col("all_weights"))
              .withColumn("cents", _whole((product - F.col("cut_off")) / F.col("all_weights"))))
    left_over = F.col("paid") - F.sum("cents").over(order)
    turn = F.row_number().over(order.orderBy(F.desc("cut_off"), "seller_id"))
    cents = F.col("cents") + F.when(turn <= left_over, 1).otherwise(0)
    return shared.select("order_id", "seller_id", "billed", (cents / 100).cast("decimal(22,2)").alias("share"))


# Reference SQL (DuckDB) over the raw tables.
SPLIT_PAYMENTS_BY_SELLER_SQL = f"""WITH paid AS (
  SELECT order_id, CAST(sum(payment_value) * 100 AS HUGEINT) AS paid FROM ({LAND_PAYMENT_RECORDS_SQL}) p GROUP BY order_id),
billed AS (
  SELECT order_id, seller_id, CAST(sum(greatest(coalesce(price, 0) + freight, 0)) AS DECIMAL(23,2)) AS billed
  FROM ({CLEAN_ORDER_LINES_SQL}) l GROUP BY order_id, seller_id),
weighed AS (
  SELECT order_id, seller_id, paid, coalesce(billed, 0) AS billed,
    CASE WHEN max(coalesce(billed, 0)) OVER o > 0 THEN CAST(coalesce(billed, 0) * 100 AS HUGEINT) ELSE 1 END AS weight
  FROM paid LEFT JOIN billed USING (order_id) WINDOW o AS (PARTITION BY order_id)),
totals AS (SELECT *, CAST(sum(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS total FROM weighed),
shared AS (SELECT *, paid * weight // total AS cents, paid * weight % total AS cut_off FROM totals),
turns AS (
  SELECT *, paid - sum(cents) OVER (PARTITION BY order_id) AS left_over,
    row_number() OVER (PARTITION BY order_id ORDER BY cut_off DESC, seller_id) AS turn FROM shared)
SELECT order_id, seller_id, CAST(billed AS DECIMAL(23,2)) AS billed,
  CAST(CAST(cents + CASE WHEN turn <= left_over THEN 1 ELSE 0 END AS DECIMAL(24,2)) / 100 AS DECIMAL(22,2)) AS share
FROM turns"""
