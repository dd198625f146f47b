"""The join stage: one wide order-item table from the cleaned datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions.lifecycle import UNSOLD_STATUSES
from commerce_lake.functions.time import month_key

Lookup = tuple[DataFrame, Sequence[str], Sequence[str]]

WIDE_COLUMNS = [
    "order_id", "line_no", "product_id", "seller_id", "customer_id", "buyer_uid", "order_status",
    "purchased_at", "approved_at", "carrier_at", "delivered_at", "estimated_at", "ship_limit_at",
    "price", "freight", "category_en", "seller_state", "seller_zip", "buyer_state", "buyer_zip",
    "order_month",
]


def join_wide(items: DataFrame, orders: DataFrame, on: Sequence[str],
              lookups: Sequence[Lookup]) -> DataFrame:
    """Items inner-joined to their orders, then left lookups applied in order.

    Each lookup is (table, keys, columns to add) and must be unique on its
    keys. A later lookup may join on a column an earlier one added. A missing
    or NULL key leaves the added columns NULL and keeps the item. Clashing
    output names are an error rather than a silent duplicate.
    """
    wide = items.join(orders, list(on), "inner")
    for table, keys, columns in lookups:
        clash = set(columns) & set(wide.columns)
        if clash:
            raise ValueError(f"lookup columns {sorted(clash)} already exist in the joined table")
        wide = wide.join(table.select(*keys, *columns), list(keys), "left")
    return wide


def join_order_items(lines: DataFrame, orders: DataFrame, products: DataFrame,
                     merchants: DataFrame | None, buyers: DataFrame) -> DataFrame:
    """One row per cleaned line that has an order, with product, seller and buyer attributes.

    Buyer attributes depend only on the order, so buyers are joined to the
    orders first, at order grain. Product and seller are looked up for the lines (the
    largest table) while these are narrow: products outgrow a broadcast, and then every
    line is exchanged by product. The lines then meet the enriched orders once, keyed by order_id. No side is forced to broadcast: buyers grow
    with orders, so Spark chooses by measured size, and adaptive execution
    splits a hot seller's partition if a shuffle join is picked and merchants
    come without an aggregate of their own. Products and buyers are unique per key by
    an aggregate, so a report that uses none of their columns does not join them at
    all. Merchants are not; a report that needs none of their columns passes None,
    and the result comes without `seller_state` and `seller_zip`.
    """
    people = buyers.select("customer_id", "buyer_uid", F.col("state").alias("buyer_state"),
                           F.col("zip_prefix").alias("buyer_zip"))
    orders = (orders.select("order_id", "customer_id", "order_status", "purchased_at", "approved_at",
                            "carrier_at", "delivered_at", "estimated_at")
              .join(people, "customer_id", "left"))
    lines = lines.select("order_id", "line_no", "product_id", "seller_id", "ship_limit_at",
                         "price", "freight")
    products = products.select("product_id", "category_en")
    lines = lines.join(products, "product_id", "left")
    if merchants is not None:
        sellers = merchants.select("seller_id", F.col("state").alias("seller_state"),
                                   F.col("zip_prefix").alias("seller_zip"))
        lines = lines.join(sellers, "seller_id", "left")
    wide = join_wide(lines, orders, ["order_id"], []).withColumn("order_month", month_key(F.col("purchased_at")))
    return wide.select(*[name for name in WIDE_COLUMNS if name in wide.columns])


def sold_lines(wide: DataFrame) -> DataFrame:
    """Rows of the wide table whose order was neither canceled nor unavailable."""
    return wide.where(F.col("order_status").isNull() | ~F.col("order_status").isin(*UNSOLD_STATUSES))


def _wide_sql() -> str:
    from commerce_lake.operators import treatment as t
    return f"""SELECT l.order_id, l.line_no, l.product_id, l.seller_id, o.customer_id, b.buyer_uid,
  o.order_status, o.purchased_at, o.approved_at, o.carrier_at, o.delivered_at, o.estimated_at,
  l.ship_limit_at, l.price, l.freight, p.category_en, m.state AS seller_state,
  m.zip_prefix AS seller_zip, b.state AS buyer_state, b.zip_prefix AS buyer_zip,
  CAST(year(o.purchased_at) * 100 + month(o.purchased_at) AS INTEGER) AS order_month
FROM ({t.CLEAN_ORDER_LINES_SQL}) l
JOIN ({t.CLEAN_ORDERS_SQL}) o ON l.order_id = o.order_id
LEFT JOIN ({t.CLEAN_PRODUCTS_SQL}) p ON l.product_id = p.product_id
LEFT JOIN ({t.CLEAN_MERCHANTS_SQL}) m ON l.seller_id = m.seller_id
LEFT JOIN ({t.CLEAN_BUYERS_SQL}) b ON o.customer_id = b.customer_id"""


# Reference SQL (DuckDB): the wide table and the sold lines, over the raw tables.
JOIN_ORDER_ITEMS_SQL = _wide_sql()
SOLD_LINES_SQL = f"""SELECT * FROM ({JOIN_ORDER_ITEMS_SQL}) w
WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')"""
