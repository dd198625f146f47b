"""Order lifecycle reports over cleaned orders and raw status snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions.lifecycle import UNSOLD_STATUSES, status_rank
from commerce_lake.functions.time import hours_between, month_key
from commerce_lake.operators.cleaning import time_slice, winner_per_key
from commerce_lake.operators.ordering import previous_in_order
from commerce_lake.operators.treatment import normalise_orders, snapshot_order


def approval_latency(orders: DataFrame) -> DataFrame:
    """Hours from purchase to payment approval, per purchase month."""
    hours = hours_between(F.col("purchased_at"), F.col("approved_at"))
    return (orders.where(F.col("purchased_at").isNotNull() & F.col("approved_at").isNotNull())
            .groupBy(month_key(F.col("purchased_at")).alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n_approved"), F.avg(hours).alias("avg_hours"),
                 F.max(hours).alias("max_hours")))


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per final status and purchase month."""
    return (orders.where(F.col("purchased_at").isNotNull())
            .groupBy(month_key(F.col("purchased_at")).alias("order_month"), "order_status")
            .agg(F.count(F.lit(1)).alias("n_orders")))


def weekday_hour_orders(orders: DataFrame) -> DataFrame:
    """Orders per weekday (1 = Monday .. 7 = Sunday) and hour of purchase, as stored."""
    return (orders.where(F.col("purchased_at").isNotNull())
            .groupBy((F.weekday("purchased_at") + 1).cast("int").alias("weekday"),
                     F.hour("purchased_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_orders")))


def status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive snapshots of one order.

    Snapshots are ordered by ingestion time, then lifecycle rank, then status
    text. The previous snapshot is found with a range-partitioned lag, so an
    order with very many snapshots is spread over several tasks.
    """
    snaps = (normalise_orders(raw_orders).select("order_id", "ingested_at", "order_status").distinct()
             .withColumn("_rank", status_rank(F.col("order_status"))))
    order = [F.col(c).asc() for c in ("ingested_at", "_rank", "order_status")]
    with_prev = previous_in_order(snaps, "order_id", order, "order_status", "from_status")
    return (with_prev
            .where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("order_status")))
            .groupBy("from_status", F.col("order_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("n")))


def order_status_history(raw_orders: DataFrame) -> DataFrame:
    """One row per period in which an order kept its status: valid from valid_from, no longer at valid_to.

    Of snapshots that landed at the same time one counts, chosen as for the
    cleaned orders. The last period of each order has no valid_to. An order with
    very many snapshots is spread over several tasks.
    """
    snaps = winner_per_key(normalise_orders(raw_orders).select("order_id", "ingested_at", "order_status"),
                           ["order_id", "ingested_at"], snapshot_order(), pick="min")
    # A struct tells a NULL status from no earlier snapshot.
    snaps = snaps.select("order_id", "order_status", F.col("ingested_at").alias("valid_from"),
                         F.struct("order_status").alias("_status"))
    linked = previous_in_order(snaps, "order_id", [F.col("valid_from").asc()], "_status", "_before")
    periods = (linked.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_status")))
               .select("order_id", "order_status", "valid_from"))
    return (previous_in_order(periods, "order_id", [F.col("valid_from").desc()], "valid_from", "valid_to")
            .select("order_id", "order_status", "valid_from", "valid_to"))


def seller_cancellations(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller, the share of its orders that ended canceled or unavailable.

    An order counts once for each seller with lines in it.
    """
    dropped = F.col("order_status").isin(*UNSOLD_STATUSES)
    return (lines.select("order_id", "seller_id").distinct()
            .join(orders.select("order_id", "order_status"), "order_id")
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(dropped).cast("bigint").alias("n_canceled"))
            .withColumn("canceled_share", F.col("n_canceled") / F.col("n_orders")))


def cancellation_rate_by_state(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Share of orders that ended canceled or unavailable, per buyer state and purchase month.

    Orders whose customer is unknown keep a NULL state as their own group.
    """
    states = buyers.select("customer_id", F.col("state").alias("buyer_state"))
    dropped = F.col("order_status").isin("canceled", "unavailable")
    return (orders.where(F.col("purchased_at").isNotNull())
            .join(states, "customer_id", "left")
            .groupBy("buyer_state", month_key(F.col("purchased_at")).alias("order_month"))
            .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(dropped).cast("bigint").alias("n_canceled"))
            .withColumn("cancel_rate", F.col("n_canceled") / F.col("n_orders")))


def time_slice_orders(orders: DataFrame, start: str, end: str) -> DataFrame:
    """Cleaned orders purchased in the half-open range [start, end)."""
    return time_slice(orders, "purchased_at", start, end)


def _sql():
    from commerce_lake.operators.treatment import CLEAN_ORDERS_SQL as o, NORMALISED_ORDERS_SQL, STATUS_RANK_SQL
    month = "CAST(year(purchased_at) * 100 + month(purchased_at) AS INTEGER)"
    hours = "(epoch_us(approved_at) - epoch_us(purchased_at)) / 3600000000.0"
    approval = f"""SELECT {month} AS order_month, count(*) AS n_approved, avg({hours}) AS avg_hours,
  max({hours}) AS max_hours
FROM ({o}) o WHERE purchased_at IS NOT NULL AND approved_at IS NOT NULL GROUP BY 1"""
    funnel = f"""SELECT {month} AS order_month, order_status, count(*) AS n_orders
FROM ({o}) o WHERE purchased_at IS NOT NULL GROUP BY 1, 2"""
    weekday = f"""SELECT CAST(isodow(purchased_at) AS INTEGER) AS weekday, CAST(hour(purchased_at) AS INTEGER) AS hour,
  count(*) AS n_orders
FROM ({o}) o WHERE purchased_at IS NOT NULL GROUP BY 1, 2"""
    transitions = f"""SELECT from_status, order_status AS to_status, count(*) AS n FROM (
  SELECT order_status, lag(order_status) OVER (PARTITION BY order_id ORDER BY ingested_at,
    ({STATUS_RANK_SQL}), order_status) AS from_status
  FROM (SELECT DISTINCT * FROM ({NORMALISED_ORDERS_SQL}) n) d) t
WHERE from_status IS NOT NULL AND from_status <> order_status GROUP BY 1, 2"""
    sliced = f"""SELECT * FROM ({o}) o
WHERE purchased_at >= TIMESTAMP '2022-01-01 00:00:00' AND purchased_at < TIMESTAMP '2022-07-01 00:00:00'"""
    from commerce_lake.operators.treatment import CLEAN_BUYERS_SQL, CLEAN_ORDER_LINES_SQL
    cancel = f"""SELECT b.state AS buyer_state, CAST(year(o.purchased_at) * 100 + month(o.purchased_at) AS INTEGER) AS order_month,
  count(*) AS n_orders, count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS n_canceled,
  CAST(count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS DOUBLE) / count(*) AS cancel_rate
FROM ({o}) o LEFT JOIN ({CLEAN_BUYERS_SQL}) b ON o.customer_id = b.customer_id
WHERE o.purchased_at IS NOT NULL GROUP BY 1, 2"""
    history = f"""WITH s AS (SELECT order_id, order_status, ingested_at FROM ({NORMALISED_ORDERS_SQL}) n
  QUALIFY row_number() OVER (PARTITION BY order_id, ingested_at ORDER BY ({STATUS_RANK_SQL}) DESC, order_status) = 1),
p AS (SELECT * FROM s WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
  QUALIFY row_number() OVER w = 1 OR lag(order_status) OVER w IS DISTINCT FROM order_status)
SELECT order_id, order_status, ingested_at AS valid_from,
  lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at) AS valid_to FROM p"""
    by_seller = f"""SELECT l.seller_id, count(DISTINCT l.order_id) AS n_orders,
  count(DISTINCT l.order_id) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS n_canceled,
  CAST(n_canceled AS DOUBLE) / n_orders AS canceled_share
FROM ({CLEAN_ORDER_LINES_SQL}) l JOIN ({o}) o ON l.order_id = o.order_id GROUP BY l.seller_id"""
    return approval, funnel, weekday, transitions, sliced, cancel, history, by_seller


(APPROVAL_LATENCY_SQL, ORDER_STATUS_FUNNEL_SQL, WEEKDAY_HOUR_ORDERS_SQL, STATUS_TRANSITIONS_SQL,
 TIME_SLICE_ORDERS_SQL, CANCELLATION_RATE_BY_STATE_SQL, ORDER_STATUS_HISTORY_SQL, SELLER_CANCELLATIONS_SQL) = _sql()
