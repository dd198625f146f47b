"""Buyer reports: repeat buyers, monthly cohorts and recency / frequency / monetary value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.operators.sales import billed_amount

# The day recency is measured to: the first day after the data span.
RFM_AS_OF = "2024-01-01"


def _with_buyer(sold: DataFrame) -> DataFrame:
    return sold.where(F.col("buyer_uid").isNotNull() & F.col("purchased_at").isNotNull())


def repeat_buyers(sold: DataFrame) -> DataFrame:
    """Buyers with two or more orders: count, first and last purchase, amount spent."""
    return (_with_buyer(sold).groupBy("buyer_uid")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.min("purchased_at").alias("first_purchase"),
                 F.max("purchased_at").alias("last_purchase"),
                 F.sum(billed_amount()).cast("decimal(23,2)").alias("spent"))
            .where(F.col("n_orders") >= 2))


def buyer_rfm(sold: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency (days to `as_of`), frequency (orders) and monetary value per buyer."""
    return (_with_buyer(sold).groupBy("buyer_uid")
            .agg(F.datediff(F.lit(as_of).cast("date"), F.to_date(F.max("purchased_at"))).alias("recency_days"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.sum(billed_amount()).cast("decimal(23,2)").alias("monetary")))


def buyer_cohort_retention(sold: DataFrame) -> DataFrame:
    """Distinct buyers per (first-purchase month, months since it).

    Rows are first reduced to distinct (buyer, month) pairs; the cohort month is
    a window minimum per buyer over those pairs, so each window partition
    holds at most one row per calendar month.
    """
    active = (sold.where(F.col("buyer_uid").isNotNull() & F.col("order_month").isNotNull())
              .select("buyer_uid", "order_month").distinct())
    cohort = F.min("order_month").over(Window.partitionBy("buyer_uid"))
    df = active.withColumn("cohort", cohort)
    months_since = ((F.floor(F.col("order_month") / 100) - F.floor(F.col("cohort") / 100)) * 12
                    + (F.col("order_month") % 100 - F.col("cohort") % 100)).cast("int")
    return (df.groupBy("cohort", months_since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("n_buyers")))


# Lower bounds (days) of the bands of time between a buyer's consecutive orders.
GAP_BANDS = (0, 7, 30, 90, 180)


def _band(days: F.Column) -> tuple[F.Column, F.Column]:
    lower = F.lit(GAP_BANDS[0])
    for b in GAP_BANDS[1:]:
        lower = F.when(days >= b, F.lit(b)).otherwise(lower)
    label = F.lit(f"{GAP_BANDS[-1]}+")
    for lo, hi in reversed(list(zip(GAP_BANDS, GAP_BANDS[1:]))):
        label = F.when(days < hi, F.lit(f"{lo}-{hi - 1}")).otherwise(label)
    return label, lower


def repeat_purchase_gaps(sold: DataFrame) -> DataFrame:
    """Days since the buyer's previous order, for every order after a buyer's first, in bands.

    The previous order comes from a range-partitioned lag (see
    `previous_in_order`), so a buyer with a very long history is spread over
    several tasks.
    """
    from commerce_lake.operators.ordering import previous_in_order

    purchases = _with_buyer(sold).select("buyer_uid", "order_id", "purchased_at").distinct()
    prev = previous_in_order(purchases, "buyer_uid", [F.col("purchased_at").asc(), F.col("order_id").asc()],
                             "purchased_at", "prev_at")
    gaps = prev.where(F.col("prev_at").isNotNull()).withColumn(
        "gap_days", F.datediff(F.to_date("purchased_at"), F.to_date("prev_at")))
    label, lower = _band(F.col("gap_days"))
    return (gaps.groupBy(label.alias("band"), lower.cast("int").alias("min_days"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.avg("gap_days").alias("avg_gap_days")))


def _sql():
    from commerce_lake.operators.joins import SOLD_LINES_SQL as s
    base = f"({s}) s WHERE buyer_uid IS NOT NULL AND purchased_at IS NOT NULL"
    repeat = f"""SELECT buyer_uid, count(DISTINCT order_id) AS n_orders, min(purchased_at) AS first_purchase,
  max(purchased_at) AS last_purchase, CAST(sum(coalesce(price, 0) + freight) AS DECIMAL(23,2)) AS spent
FROM {base} GROUP BY buyer_uid HAVING count(DISTINCT order_id) >= 2"""
    rfm = f"""SELECT buyer_uid, CAST(date_diff('day', CAST(max(purchased_at) AS DATE), DATE '2024-01-01') AS INTEGER) AS recency_days,
  count(DISTINCT order_id) AS frequency, CAST(sum(coalesce(price, 0) + freight) AS DECIMAL(23,2)) AS monetary
FROM {base} GROUP BY buyer_uid"""
    cohort = f"""WITH a AS (SELECT DISTINCT buyer_uid, order_month FROM ({s}) s
                WHERE buyer_uid IS NOT NULL AND order_month IS NOT NULL),
c AS (SELECT buyer_uid, order_month, min(order_month) OVER (PARTITION BY buyer_uid) AS cohort FROM a)
SELECT cohort, CAST((order_month // 100 - cohort // 100) * 12 + (order_month % 100 - cohort % 100) AS INTEGER) AS months_since,
  count(*) AS n_buyers
FROM c GROUP BY 1, 2"""
    gaps = f"""WITH o AS (SELECT DISTINCT buyer_uid, order_id, purchased_at FROM {base}),
g AS (SELECT date_diff('day', CAST(lag(purchased_at) OVER (PARTITION BY buyer_uid ORDER BY purchased_at, order_id) AS DATE),
                       CAST(purchased_at AS DATE)) AS gap FROM o)
SELECT CASE WHEN gap < 7 THEN '0-6' WHEN gap < 30 THEN '7-29' WHEN gap < 90 THEN '30-89'
            WHEN gap < 180 THEN '90-179' ELSE '180+' END AS band,
       CAST(CASE WHEN gap >= 180 THEN 180 WHEN gap >= 90 THEN 90 WHEN gap >= 30 THEN 30 WHEN gap >= 7 THEN 7 ELSE 0 END AS INTEGER) AS min_days,
       count(*) AS n_orders, avg(gap) AS avg_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2"""
    return repeat, rfm, cohort, gaps


REPEAT_BUYERS_SQL, BUYER_RFM_SQL, BUYER_COHORT_RETENTION_SQL, REPEAT_PURCHASE_GAPS_SQL = _sql()
