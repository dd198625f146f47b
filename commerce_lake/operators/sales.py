"""Seller and revenue reports over the sold lines of the wide table.

Money is summed as decimals, so totals are exact and independent of the
order in which partial sums meet. Every aggregation combines map-side before
the shuffle; a seller holding a large share of lines is reduced in each map
task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.operators.joins import SOLD_LINES_SQL
from commerce_lake.operators.ordering import ranked_running_sum

def zero_money() -> F.Column:
    return F.lit(0).cast("decimal(22,2)")


def revenue_sum(col: str = "price") -> F.Column:
    """Exact sum of a money column; NULLs ignored, 0.00 when there is none."""
    return F.coalesce(F.sum(col), zero_money()).cast("decimal(22,2)")


def money_sum(col: str) -> F.Column:
    return F.sum(col).cast("decimal(22,2)")


def billed_amount() -> F.Column:
    """Price (NULL as 0) plus freight of one line."""
    return F.coalesce(F.col("price"), F.lit(0).cast("decimal(12,2)")) + F.col("freight")


def seller_sales(sold: DataFrame, by: tuple[str, ...] = ("seller_id",)) -> DataFrame:
    """Orders, lines, revenue and freight per seller (or any other grouping `by`) over all sold lines.

    Grouped by seller, the seller's state comes along if the lines have it (one per seller).
    """
    with_state = tuple(by) == ("seller_id",) and "seller_state" in sold.columns
    attrs = [F.max("seller_state").alias("seller_state")] if with_state else []
    return sold.groupBy(*by).agg(
        *attrs,
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        revenue_sum().alias("revenue"),
        money_sum("freight").alias("freight"))


def monthly_gmv(sold: DataFrame) -> DataFrame:
    """Gross merchandise value, freight and order counts per purchase month."""
    return (sold.where(F.col("order_month").isNotNull()).groupBy("order_month")
            .agg(F.count_distinct("order_id").alias("n_orders"), F.count(F.lit(1)).alias("n_lines"),
                 revenue_sum().alias("gmv"), money_sum("freight").alias("freight"))
            .withColumn("avg_order_value",
                        (F.col("gmv") + F.col("freight")).cast("double") / F.col("n_orders")))


def category_monthly_revenue(sold: DataFrame) -> DataFrame:
    """Revenue and lines per English category and purchase month."""
    return (sold.where(F.col("order_month").isNotNull()).groupBy("category_en", "order_month")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("order_id").alias("n_orders"),
                 revenue_sum().alias("revenue")))


def freight_share_by_category(sold: DataFrame) -> DataFrame:
    """Freight as a share of what buyers pay, per English category."""
    return (sold.groupBy("category_en")
            .agg(revenue_sum().alias("revenue"), money_sum("freight").alias("freight"))
            .withColumn("freight_share",
                        F.try_divide(F.col("freight").cast("double"),
                                     F.nullif((F.col("revenue") + F.col("freight")).cast("double"), F.lit(0.0)))))


def freight_by_weight_band(sold: DataFrame, products: DataFrame) -> DataFrame:
    """Average freight and price per product weight band of 1 kg, 30 kg and more together."""
    weights = products.where(F.col("weight_g").isNotNull()).select("product_id", "weight_g")
    band = F.least(F.floor(F.col("weight_g") / 1000), F.lit(30)).cast("int")
    return (sold.select("product_id", "price", "freight").join(weights, "product_id", "inner")
            .groupBy(band.alias("weight_band_kg"))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.avg(F.col("freight").cast("double")).alias("avg_freight"),
                 F.avg(F.col("price").cast("double")).alias("avg_price")))


def interstate_revenue_flows(sold: DataFrame) -> DataFrame:
    """Revenue flowing from seller states to buyer states."""
    return (sold.where(F.col("seller_state").isNotNull() & F.col("buyer_state").isNotNull())
            .groupBy("seller_state", "buyer_state")
            .agg(F.count_distinct("order_id").alias("n_orders"), revenue_sum().alias("revenue"))
            .withColumn("interstate", F.col("seller_state") != F.col("buyer_state")))


def revenue_rollup_state_category(sold: DataFrame) -> DataFrame:
    """Revenue per (buyer state, category) with state subtotals and a grand total.

    One ROLLUP aggregation; `grouping_id` tells a subtotal's NULL apart from a
    NULL data value.
    """
    return (sold.rollup("buyer_state", "category_en")
            .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_lines"),
                 revenue_sum().alias("revenue"))
            .select(F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
                    .cast("int").alias("level"),
                    "buyer_state", "category_en", "n_lines", "revenue"))


def seller_revenue_pareto(sales: DataFrame) -> DataFrame:
    """Sellers ranked by revenue with the cumulative share of total revenue.

    The global ranking and running total are computed partition by partition
    (see `ranked_running_sum`), so no single task sees every seller.
    """
    order = [F.col("revenue").desc(), F.col("seller_id").asc()]
    ranked = ranked_running_sum(sales.select("seller_id", "revenue"), order, "revenue",
                                rank_col="rank", cum_col="cum_revenue", total_col="_total")
    return ranked.select(
        "rank", "seller_id", "revenue", F.col("cum_revenue").cast("decimal(32,2)").alias("cum_revenue"),
        F.try_divide(F.col("cum_revenue").cast("double"),
                     F.nullif(F.col("_total").cast("double"), F.lit(0.0))).alias("cum_share"))


def seller_activity_months(sold: DataFrame) -> DataFrame:
    """Per seller: first and last month with a sale and the number of active months."""
    return (sold.where(F.col("order_month").isNotNull()).groupBy("seller_id")
            .agg(F.min("order_month").alias("first_month"), F.max("order_month").alias("last_month"),
                 F.count_distinct("order_month").alias("n_active_months")))


def multi_seller_orders(sold: DataFrame) -> DataFrame:
    """Share of orders split across more than one seller, per purchase month."""
    per_order = (sold.where(F.col("order_month").isNotNull())
                 .groupBy("order_month", "order_id")
                 .agg(F.count_distinct("seller_id").alias("_sellers")))
    return (per_order.groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count_if(F.col("_sellers") >= 2).cast("bigint").alias("n_multi_seller"))
            .withColumn("share", F.col("n_multi_seller") / F.col("n_orders")))


def top_sellers_per_month(sold: DataFrame, k: int = 10) -> DataFrame:
    """The k sellers with the highest revenue in each purchase month.

    The window sees one row per (month, seller) after the aggregation, so its
    partitions are bounded by the number of sellers active in a month.
    """
    per = (sold.where(F.col("order_month").isNotNull()).groupBy("order_month", "seller_id")
           .agg(revenue_sum().alias("revenue")))
    w = Window.partitionBy("order_month").orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("order_month", "rank", "seller_id", "revenue"))


def top_categories_per_state(sold: DataFrame, k: int = 3) -> DataFrame:
    """The k categories with most sold lines in each buyer state."""
    per = (sold.where(F.col("buyer_state").isNotNull() & F.col("category_en").isNotNull())
           .groupBy("buyer_state", "category_en").agg(F.count(F.lit(1)).alias("n_lines")))
    w = Window.partitionBy("buyer_state").orderBy(F.col("n_lines").desc(), F.col("category_en").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("buyer_state", "rank", "category_en", "n_lines"))


def top_products_by_units(sold: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The k products with most units sold; every line is one unit.

    The top k is taken with a global sort and limit, which Spark runs as a
    per-partition top-k followed by a merge of k rows per partition.
    """
    per = sold.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_units"))
    top = per.orderBy(F.col("n_units").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_units").desc(), F.col("product_id").asc())
    return (top.join(products.select("product_id", "category_en"), "product_id", "left")
            .withColumn("rank", F.row_number().over(w))
            .select("rank", "product_id", "category_en", "n_units"))


def rolling_7day_revenue(sold: DataFrame) -> DataFrame:
    """Daily revenue with a trailing seven-day total, gaps filled with zero.

    Daily totals are read once: each present day is followed by the dates up
    to the next present day (found with `lead`), which carry zero revenue,
    so the calendar runs from the first to the last day without a hole. The
    trailing sum is a range window over date numbers, so a missing date can
    never shift it. Both windows see one row per calendar day.
    """
    daily = (sold.where(F.col("purchased_at").isNotNull())
             .groupBy(F.to_date("purchased_at").alias("day"))
             .agg(revenue_sum().alias("revenue")))
    by_day = Window.orderBy("day")
    spans = daily.withColumn("_next", F.lead("day").over(by_day))
    last = F.coalesce(F.date_sub("_next", 1), F.col("day"))
    filled = (spans.select(F.explode(F.sequence("day", last)).alias("_d"), "day", "revenue")
              .select(F.col("_d").alias("day"),
                      F.when(F.col("_d") == F.col("day"), F.col("revenue")).otherwise(zero_money()).alias("revenue")))
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return filled.select("day", "revenue",
                         F.sum("revenue").over(w).cast("decimal(32,2)").alias("revenue_7d"))


# Reference SQL (DuckDB) over the raw tables as views.
SELLER_SALES_SQL = f"""SELECT seller_id, max(seller_state) AS seller_state, count(DISTINCT order_id) AS n_orders,
  count(*) AS n_lines, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue,
  CAST(sum(freight) AS DECIMAL(22,2)) AS freight
FROM ({SOLD_LINES_SQL}) s GROUP BY seller_id"""

MONTHLY_GMV_SQL = f"""SELECT order_month, count(DISTINCT order_id) AS n_orders, count(*) AS n_lines,
  CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS gmv, CAST(sum(freight) AS DECIMAL(22,2)) AS freight,
  CAST(coalesce(sum(price), 0) + sum(freight) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM ({SOLD_LINES_SQL}) s WHERE order_month IS NOT NULL GROUP BY order_month"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""SELECT category_en, order_month, count(*) AS n_lines,
  count(DISTINCT order_id) AS n_orders, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
FROM ({SOLD_LINES_SQL}) s WHERE order_month IS NOT NULL GROUP BY category_en, order_month"""

FREIGHT_SHARE_BY_CATEGORY_SQL = f"""SELECT category_en, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue,
  CAST(sum(freight) AS DECIMAL(22,2)) AS freight,
  CAST(sum(freight) AS DOUBLE) / nullif(CAST(coalesce(sum(price), 0) + sum(freight) AS DOUBLE), 0) AS freight_share
FROM ({SOLD_LINES_SQL}) s GROUP BY category_en"""


def _weight_band_sql() -> str:
    from commerce_lake.operators.treatment import CLEAN_PRODUCTS_SQL
    return f"""SELECT CAST(least(floor(p.weight_g / 1000), 30) AS INTEGER) AS weight_band_kg, count(*) AS n_lines,
  avg(CAST(s.freight AS DOUBLE)) AS avg_freight, avg(CAST(s.price AS DOUBLE)) AS avg_price
FROM ({SOLD_LINES_SQL}) s JOIN ({CLEAN_PRODUCTS_SQL}) p ON s.product_id = p.product_id
WHERE p.weight_g IS NOT NULL GROUP BY 1"""


FREIGHT_BY_WEIGHT_BAND_SQL = _weight_band_sql()

INTERSTATE_REVENUE_FLOWS_SQL = f"""SELECT seller_state, buyer_state, count(DISTINCT order_id) AS n_orders,
  CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue, seller_state <> buyer_state AS interstate
FROM ({SOLD_LINES_SQL}) s WHERE seller_state IS NOT NULL AND buyer_state IS NOT NULL
GROUP BY seller_state, buyer_state"""

REVENUE_ROLLUP_STATE_CATEGORY_SQL = f"""SELECT CAST(grouping(buyer_state) + grouping(category_en) AS INTEGER) AS level,
  buyer_state, category_en, count(*) AS n_lines, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
FROM ({SOLD_LINES_SQL}) s GROUP BY ROLLUP (buyer_state, category_en)"""

SELLER_REVENUE_PARETO_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank,
  seller_id, revenue,
  CAST(sum(revenue) OVER (ORDER BY revenue DESC, seller_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(32,2)) AS cum_revenue,
  CAST(sum(revenue) OVER (ORDER BY revenue DESC, seller_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
    / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS cum_share
FROM ({SELLER_SALES_SQL}) t"""

SELLER_ACTIVITY_MONTHS_SQL = f"""SELECT seller_id, min(order_month) AS first_month, max(order_month) AS last_month,
  count(DISTINCT order_month) AS n_active_months
FROM ({SOLD_LINES_SQL}) s WHERE order_month IS NOT NULL GROUP BY seller_id"""

MULTI_SELLER_ORDERS_SQL = f"""SELECT order_month, count(*) AS n_orders,
  count(*) FILTER (WHERE n_sellers >= 2) AS n_multi_seller,
  CAST(count(*) FILTER (WHERE n_sellers >= 2) AS DOUBLE) / count(*) AS share
FROM (SELECT order_month, order_id, count(DISTINCT seller_id) AS n_sellers
      FROM ({SOLD_LINES_SQL}) s WHERE order_month IS NOT NULL GROUP BY order_month, order_id) o
GROUP BY order_month"""

TOP_SELLERS_PER_MONTH_SQL = f"""SELECT order_month, rank, seller_id, revenue FROM (
  SELECT order_month, seller_id, revenue,
    CAST(row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank
  FROM (SELECT order_month, seller_id, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
        FROM ({SOLD_LINES_SQL}) s WHERE order_month IS NOT NULL GROUP BY order_month, seller_id) a) r
WHERE rank <= 10"""

TOP_CATEGORIES_PER_STATE_SQL = f"""SELECT buyer_state, rank, category_en, n_lines FROM (
  SELECT buyer_state, category_en, n_lines,
    CAST(row_number() OVER (PARTITION BY buyer_state ORDER BY n_lines DESC, category_en) AS INTEGER) AS rank
  FROM (SELECT buyer_state, category_en, count(*) AS n_lines FROM ({SOLD_LINES_SQL}) s
        WHERE buyer_state IS NOT NULL AND category_en IS NOT NULL GROUP BY buyer_state, category_en) a) r
WHERE rank <= 3"""


def _top_products_sql() -> str:
    from commerce_lake.operators.treatment import CLEAN_PRODUCTS_SQL
    return f"""SELECT rank, t.product_id, p.category_en, n_units FROM (
  SELECT product_id, n_units,
    CAST(row_number() OVER (ORDER BY n_units DESC, product_id) AS INTEGER) AS rank
  FROM (SELECT product_id, count(*) AS n_units FROM ({SOLD_LINES_SQL}) s GROUP BY product_id) a) t
LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON t.product_id = p.product_id
WHERE rank <= 20"""


TOP_PRODUCTS_BY_UNITS_SQL = _top_products_sql()

ROLLING_7DAY_REVENUE_SQL = f"""WITH daily AS (
  SELECT CAST(purchased_at AS DATE) AS day, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
  FROM ({SOLD_LINES_SQL}) s WHERE purchased_at IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
filled AS (SELECT c.day, coalesce(d.revenue, CAST(0 AS DECIMAL(22,2))) AS revenue
           FROM cal c LEFT JOIN daily d ON c.day = d.day)
SELECT day, revenue, CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
  AS DECIMAL(32,2)) AS revenue_7d
FROM filled"""


def seller_scorecard(sold: DataFrame, reviews: DataFrame, extract: DataFrame) -> DataFrame:
    """Per seller: revenue, orders, average review score and late delivery rate.

    Reviews are reduced to one row per order before they meet the seller's
    distinct orders, and the late rate is an aggregate of the extract per
    seller, so every join is between keyed aggregates.
    """
    base = seller_sales(sold).select("seller_id", "n_orders", "revenue")
    per_order = (reviews.where(F.col("score").isNotNull()).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_s")))
    seller_orders = sold.select("seller_id", "order_id").distinct()
    scores = (seller_orders.join(per_order, "order_id", "inner").groupBy("seller_id")
              .agg(F.sum("_n").alias("n_reviews"), F.sum("_s").alias("_score_sum")))
    late = (extract.groupBy("seller_id")
            .agg(F.count_if(F.col("delivery_status") == "late").alias("_late"),
                 F.count_if(F.col("delivery_status").isin("on_time", "late")).alias("_done")))
    return (base.join(scores, "seller_id", "left").join(late, "seller_id", "left")
            .select("seller_id", "n_orders", "revenue",
                    F.coalesce(F.col("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
                    (F.col("_score_sum") / F.col("n_reviews")).cast("double").alias("avg_score"),
                    F.try_divide(F.col("_late").cast("double"), F.nullif(F.col("_done"), F.lit(0)))
                    .alias("late_rate")))


def _scorecard_sql() -> str:
    from commerce_lake.operators.delivery import DELIVERY_EXTRACT_SQL
    from commerce_lake.operators.treatment import CLEAN_REVIEWS_SQL
    return f"""WITH ss AS ({SELLER_SALES_SQL}),
so AS (SELECT DISTINCT seller_id, order_id FROM ({SOLD_LINES_SQL}) s),
rv AS (SELECT so.seller_id, count(*) AS n_reviews, avg(r.score) AS avg_score
       FROM so JOIN ({CLEAN_REVIEWS_SQL}) r ON so.order_id = r.order_id WHERE r.score IS NOT NULL GROUP BY 1),
lt AS (SELECT seller_id, CAST(count(*) FILTER (WHERE delivery_status = 'late') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE delivery_status IN ('on_time', 'late')), 0) AS late_rate
       FROM ({DELIVERY_EXTRACT_SQL}) e GROUP BY seller_id)
SELECT ss.seller_id, ss.n_orders, ss.revenue, coalesce(rv.n_reviews, 0) AS n_reviews, rv.avg_score, lt.late_rate
FROM ss LEFT JOIN rv ON ss.seller_id = rv.seller_id LEFT JOIN lt ON ss.seller_id = lt.seller_id"""


SELLER_SCORECARD_SQL = _scorecard_sql()
