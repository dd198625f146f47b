"""Basket analysis: products bought together and frequent category sets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum number of orders a product pair must share to be reported.
MIN_PAIR_ORDERS = 2
# Orders with more distinct products than this have their pairs spread over buckets.
BIG_ORDER_PRODUCTS = 1_000
# Number of buckets a big order's products are spread over before pairing.
PAIR_BUCKETS = 16


def product_pairs(sold: DataFrame, min_orders: int = MIN_PAIR_ORDERS,
                  big_order: int = BIG_ORDER_PRODUCTS, buckets: int = PAIR_BUCKETS) -> DataFrame:
    """Unordered pairs of distinct products bought together in at least `min_orders` orders.

    1. Each order contributes each product once.
    2. A pair can only reach `min_orders` if both of its products occur in that
       many orders, so rarer products are dropped before pairing.
    3. Pairs come from a self-join on (order_id, low bucket, high bucket). A
       normal order has one bucket. The products of a big order are hashed
       into `buckets` buckets and each row is copied to the bucket pairs it
       takes part in, so that order's pairs are produced by buckets^2 tasks
       instead of one, each pair exactly once.
    """
    return pairs_from_items(order_products(sold), min_orders, big_order, buckets)


def order_products(sold: DataFrame) -> DataFrame:
    """Each order's distinct products."""
    return sold.select("order_id", "product_id").distinct()


def pairs_from_items(items: DataFrame, min_orders: int = MIN_PAIR_ORDERS,
                     big_order: int = BIG_ORDER_PRODUCTS, buckets: int = PAIR_BUCKETS) -> DataFrame:
    """Product pairs from distinct (order_id, product_id) rows; see `product_pairs`."""
    popular = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") >= min_orders).select("product_id"))
    kept = items.join(popular, "product_id", "left_semi")
    sizes = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    n_buckets = F.when(F.col("_size") > big_order, F.lit(buckets)).otherwise(F.lit(1))
    kept = (kept.join(sizes, "order_id", "inner")
            .withColumn("_nb", n_buckets)
            .withColumn("_b", F.pmod(F.xxhash64("product_id"), F.col("_nb")).cast("int")))
    others = F.sequence(F.lit(0), F.col("_nb") - 1)
    # Left copy: the product as the lower bucket of each pair (b, h) with h >= b.
    left = kept.select("order_id", F.col("product_id").alias("_pa"), F.col("_b").alias("_lo"),
                       F.explode(F.filter(others, lambda x: x >= F.col("_b"))).alias("_hi"))
    # Right copy: the product as the higher bucket of each pair (l, b) with l <= b.
    right = kept.select("order_id", F.col("product_id").alias("_pb"), F.col("_b").alias("_hi"),
                        F.explode(F.filter(others, lambda x: x <= F.col("_b"))).alias("_lo"))
    # Within one bucket both orientations meet; keep the one in string order.
    pairs = (left.join(right, ["order_id", "_lo", "_hi"], "inner")
             .where((F.col("_lo") < F.col("_hi")) | (F.col("_pa") < F.col("_pb"))))
    return (pairs.groupBy(F.least("_pa", "_pb").alias("product_a"),
                          F.greatest("_pa", "_pb").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("n_orders"))
            .where(F.col("n_orders") >= min_orders))


def category_baskets(sold: DataFrame) -> DataFrame:
    """One basket per buyer: the set of English categories of its sold lines.

    Distinct (buyer, category) pairs come first, so a basket never holds more
    entries than there are categories.
    """
    return (sold.where(F.col("buyer_uid").isNotNull() & F.col("category_en").isNotNull())
            .select("buyer_uid", "category_en").distinct()
            .groupBy("buyer_uid").agg(F.collect_set("category_en").alias("items")))


def min_basket_count(n_baskets: int, share: float = 0.001, floor: int = 2) -> int:
    return max(floor, math.ceil(share * n_baskets))


def frequent_category_sets(baskets: DataFrame, n_baskets: int, share: float = 0.001) -> DataFrame:
    """Every category set contained in at least max(2, ceil(share * baskets)) baskets.

    Mined with Spark ML's parallel FP-growth. Its support threshold is a
    fraction; it is set half a basket below the wanted count so that the
    count Spark derives from it is exactly the wanted one, and the result is
    filtered on the exact count again.
    """
    from pyspark.ml.fpm import FPGrowth

    min_count = min_basket_count(n_baskets, share)
    support = (min_count - 0.5) / max(n_baskets, 1)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
    return (model.freqItemsets.where(F.col("freq") >= min_count)
            .select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                    F.col("freq").alias("n_buyers")))


def _pairs_sql() -> str:
    from commerce_lake.operators.joins import SOLD_LINES_SQL
    return f"""WITH i AS (SELECT DISTINCT order_id, product_id FROM ({SOLD_LINES_SQL}) s)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""


PRODUCT_PAIRS_SQL = _pairs_sql()
