"""Payment reports and the referential-integrity checks between cleaned datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.functions.time import month_key
from commerce_lake.operators.sales import billed_amount

# Statuses of orders that are not expected to carry a payment yet, or ever.
UNPAID_STATUSES = ("created", "canceled", "unavailable")


def payment_mix_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments per payment type and purchase month; payments of unknown orders are left out."""
    months = (orders.where(F.col("purchased_at").isNotNull())
              .select("order_id", month_key(F.col("purchased_at")).alias("order_month")))
    return (payments.join(months, "order_id", "inner")
            .groupBy("order_month", "payment_type")
            .agg(F.count(F.lit(1)).alias("n_payments"), F.count_distinct("order_id").alias("n_orders"),
                 F.sum("payment_value").cast("decimal(22,2)").alias("amount")))


def payment_type_by_state(payments: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Payments per buyer state, purchase month and payment type, with the type's share of the amount.

    Orders of unknown customers form a NULL state of their own; payments of
    unknown orders are left out. The share is NULL where a state's month sums to 0.
    """
    states = buyers.select("customer_id", F.col("state").alias("buyer_state"))
    placed = (orders.where(F.col("purchased_at").isNotNull())
              .select("order_id", "customer_id", month_key(F.col("purchased_at")).alias("order_month"))
              .join(states, "customer_id", "left").drop("customer_id"))
    all_types = F.sum("amount").over(Window.partitionBy("buyer_state", "order_month")).cast("double")
    return (payments.join(placed, "order_id")
            .groupBy("buyer_state", "order_month", "payment_type")
            .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").cast("decimal(22,2)").alias("amount"))
            .withColumn("amount_share", F.try_divide(F.col("amount").cast("double"), all_types)))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Card payments by number of installments: count, total and average value."""
    return (payments.where(F.col("payment_type") == "credit_card")
            .groupBy("payment_installments")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.sum("payment_value").cast("decimal(22,2)").alias("total"))
            .withColumn("avg_value", F.col("total").cast("double") / F.col("n_payments")))


def payment_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: billed (lines plus freight) against paid, with a match state.

    Both sides are reduced to one row per order before they meet, so the
    join is between two order-keyed aggregates.
    """
    billed = lines.groupBy("order_id").agg(F.sum(billed_amount()).alias("billed"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    either = billed.join(paid, "order_id", "full_outer")
    known = orders.select("order_id")
    diff = F.col("paid") - F.col("billed")
    return (either.join(known, "order_id", "left_semi")
            .select("order_id",
                    F.coalesce(F.col("billed"), F.lit(0)).cast("decimal(23,2)").alias("billed"),
                    F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(22,2)").alias("paid"))
            .withColumn("diff", diff.cast("decimal(24,2)"))
            .withColumn("state", F.when(F.col("diff") == 0, "match")
                        .when(F.col("diff") > 0, "overpaid").otherwise("underpaid")))


def orders_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders past creation, not canceled or unavailable, with no parsed payment at all."""
    return (orders.where(~F.col("order_status").isin(*UNPAID_STATUSES))
            .join(payments.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_status", "purchased_at"))


def orphan_lines(lines: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Cleaned lines whose order_id occurs in no order snapshot at all."""
    return lines.join(raw_orders.select("order_id"), "order_id", "left_anti").select(*lines.columns)


def integrity_report(orders: DataFrame, lines: DataFrame, reviews: DataFrame, payments: DataFrame,
                     buyers: DataFrame, products: DataFrame, merchants: DataFrame) -> DataFrame:
    """Counts of broken references, one row per check (eight rows, zero allowed)."""
    def n(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check_name"), "n")

    order_ids = orders.select("order_id")
    checks = [
        n("lines_without_order", lines.join(order_ids, "order_id", "left_anti")),
        n("orders_without_lines", orders.join(lines.select("order_id"), "order_id", "left_anti")),
        n("orders_unknown_customer",
          orders.join(buyers.select("customer_id"), "customer_id", "left_anti")),
        n("lines_unknown_product", lines.join(products.select("product_id"), "product_id", "left_anti")),
        n("lines_unknown_seller", lines.join(merchants.select("seller_id"), "seller_id", "left_anti")),
        n("reviews_without_order", reviews.join(order_ids, "order_id", "left_anti")),
        n("payments_without_order", payments.join(order_ids, "order_id", "left_anti")),
        n("orders_without_payment", orders_without_payment(orders, payments)),
    ]
    return reduce(DataFrame.unionByName, checks)


def _sql():
    from commerce_lake.operators.treatment import (CLEAN_BUYERS_SQL, CLEAN_ORDERS_SQL, CLEAN_ORDER_LINES_SQL,
                                                   CLEAN_REVIEWS_SQL)
    from commerce_lake.sources.payments import LAND_PAYMENT_RECORDS_SQL as P
    o, l_, r = CLEAN_ORDERS_SQL, CLEAN_ORDER_LINES_SQL, CLEAN_REVIEWS_SQL
    mix = f"""SELECT CAST(year(o.purchased_at) * 100 + month(o.purchased_at) AS INTEGER) AS order_month,
  p.payment_type, count(*) AS n_payments, count(DISTINCT p.order_id) AS n_orders,
  CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS amount
FROM ({P}) p JOIN ({o}) o ON p.order_id = o.order_id
WHERE o.purchased_at IS NOT NULL GROUP BY 1, 2"""
    by_state = f"""SELECT *, CAST(amount AS DOUBLE) / nullif(CAST(sum(amount) OVER (PARTITION BY buyer_state, order_month) AS DOUBLE), 0)
  AS amount_share
FROM (SELECT b.state AS buyer_state, CAST(year(o.purchased_at) * 100 + month(o.purchased_at) AS INTEGER) AS order_month,
    p.payment_type, count(*) AS n_payments, CAST(sum(p.payment_value) AS DECIMAL(22,2)) AS amount
  FROM ({P}) p JOIN ({o}) o ON p.order_id = o.order_id LEFT JOIN ({CLEAN_BUYERS_SQL}) b ON o.customer_id = b.customer_id
  WHERE o.purchased_at IS NOT NULL GROUP BY 1, 2, 3) m"""
    inst = f"""SELECT payment_installments, count(*) AS n_payments,
  CAST(sum(payment_value) AS DECIMAL(22,2)) AS total, CAST(sum(payment_value) AS DOUBLE) / count(*) AS avg_value
FROM ({P}) p WHERE payment_type = 'credit_card' GROUP BY payment_installments"""
    recon = f"""WITH b AS (SELECT order_id, sum(coalesce(price, 0) + freight) AS billed FROM ({l_}) l GROUP BY order_id),
pd AS (SELECT order_id, sum(payment_value) AS paid FROM ({P}) p GROUP BY order_id),
e AS (SELECT coalesce(b.order_id, pd.order_id) AS order_id, b.billed, pd.paid FROM b FULL OUTER JOIN pd ON b.order_id = pd.order_id)
SELECT e.order_id, CAST(coalesce(billed, 0) AS DECIMAL(23,2)) AS billed, CAST(coalesce(paid, 0) AS DECIMAL(22,2)) AS paid,
  CAST(coalesce(paid, 0) - coalesce(billed, 0) AS DECIMAL(24,2)) AS diff,
  CASE WHEN coalesce(paid, 0) = coalesce(billed, 0) THEN 'match'
       WHEN coalesce(paid, 0) > coalesce(billed, 0) THEN 'overpaid' ELSE 'underpaid' END AS state
FROM e WHERE e.order_id IN (SELECT order_id FROM ({o}) o)"""
    owp = f"""SELECT order_id, order_status, purchased_at FROM ({o}) o
WHERE order_status NOT IN ('created', 'canceled', 'unavailable')
  AND order_id NOT IN (SELECT order_id FROM ({P}) p)"""
    orphan = f"""SELECT * FROM ({l_}) l WHERE order_id NOT IN (SELECT order_id FROM shop_orders)"""
    integ = f"""WITH o AS ({o}), l AS ({l_}), r AS ({r}), p AS ({P})
SELECT 'lines_without_order' AS check_name, count(*) AS n FROM l WHERE order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'orders_without_lines', count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM l)
UNION ALL SELECT 'orders_unknown_customer', count(*) FROM o
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM buyers)
UNION ALL SELECT 'lines_unknown_product', count(*) FROM l WHERE product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'lines_unknown_seller', count(*) FROM l WHERE seller_id NOT IN (SELECT seller_id FROM merchants)
UNION ALL SELECT 'reviews_without_order', count(*) FROM r WHERE order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'payments_without_order', count(*) FROM p WHERE order_id NOT IN (SELECT order_id FROM o)
UNION ALL SELECT 'orders_without_payment', count(*) FROM ({owp}) w"""
    return mix, by_state, inst, recon, owp, orphan, integ


(PAYMENT_MIX_BY_MONTH_SQL, PAYMENT_TYPE_BY_STATE_SQL, INSTALLMENT_PROFILE_SQL, PAYMENT_RECONCILIATION_SQL,
 ORDERS_WITHOUT_PAYMENT_SQL, ORPHAN_LINES_SQL, INTEGRITY_REPORT_SQL) = _sql()
