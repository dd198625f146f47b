"""Runnable jobs: each takes (spark, root) and returns its result DataFrame.

`root` is the folder that holds the raw datasets (`<root>/<name>.parquet`).
Jobs whose stage publishes data write it under the session's shared working
folder (see `commerce_lake.session`) and return what they read back, so the
result is what downstream readers will see.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.operators import (approx, baskets, buyers, delivery, forecast, fuzzy, ledger, models, orders,
                                     payments, recommend, reviews, sales, seller_record, settlement, treatment)
from commerce_lake.operators.joins import sold_lines
from commerce_lake.sources import payments as landing_payments
from commerce_lake.plans import incremental, publish, stages
from commerce_lake.plans.inputs import Inputs
from commerce_lake.sources.catalog import query_delivered, register_table
from commerce_lake.session import checkpointed, job_folder
from commerce_lake.sources.lake import Lake, write_delivery


log = logging.getLogger(__name__)


def stage_lake(spark: SparkSession) -> Lake:
    """The lake that the stage jobs of this session publish into."""
    return Lake(job_folder(spark, "lake"))


def _publish(spark: SparkSession, df: DataFrame, zone: str, name: str,
             partition_by: tuple[str, ...] = ()) -> DataFrame:
    path = stage_lake(spark).path(zone, name)
    write_delivery(df, path, partition_by)
    return spark.read.parquet(path).select(*df.columns)


# Treatment stage: each writes its cleaned dataset to the clean zone.

def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, Inputs(spark, root).orders, "clean", "orders")


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, Inputs(spark, root).lines, "clean", "order_lines")


def clean_buyers(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, Inputs(spark, root).buyers, "clean", "buyers")


def clean_merchants(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, Inputs(spark, root).merchants, "clean", "merchants")


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, Inputs(spark, root).products, "clean", "products")


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, Inputs(spark, root).reviews, "clean", "reviews")


def clean_geo_points(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, Inputs(spark, root).geo_points, "clean", "geo_points")


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).centroids


def city_name_variants(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return treatment.city_name_variants(i.raw("buyers"), i.raw("merchants"), i.raw("geo_points"))


# Join stage and delivery outputs.

def join_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, Inputs(spark, root).wide, "clean", "order_items", ("order_month",))


def delivery_extract(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, Inputs(spark, root).extract, "delivery", "delivery_extract")


def delivery_route_summary(spark: SparkSession, root: str) -> DataFrame:
    summary = delivery.delivery_route_summary(Inputs(spark, root).extract)
    return _publish(spark, summary, "delivery", "delivery_route_summary")


def late_rate_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    return delivery.late_rate_by_state_month(Inputs(spark, root).extract)


def seller_buyer_distance(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return delivery.seller_buyer_distance(i.wide, i.centroids)


def distance_vs_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return delivery.distance_vs_delivery_days(i.wide, i.centroids)


def shipping_limit_compliance(spark: SparkSession, root: str) -> DataFrame:
    return delivery.shipping_limit_compliance(Inputs(spark, root).wide)


# Seller and revenue reports.

def seller_sales(spark: SparkSession, root: str) -> DataFrame:
    """Lines are summed per seller before sellers are looked up, so a hot seller is reduced in every task."""
    i = Inputs(spark, root)
    sold = sold_lines(i.lines.join(i.orders.select("order_id", "order_status"), "order_id"))
    states = i.merchants.select("seller_id", F.col("state").alias("seller_state"))
    totals = sales.seller_sales(sold).join(states, "seller_id", "left")
    return _publish(spark, totals.select("seller_id", "seller_state", "n_orders", "n_lines", "revenue", "freight"),
                    "delivery", "seller_sales")


def monthly_gmv(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_gmv(Inputs(spark, root).sold_without_sellers)


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.category_monthly_revenue(Inputs(spark, root).sold_without_sellers)


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.freight_share_by_category(Inputs(spark, root).sold_without_sellers)


def freight_by_weight_band(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return sales.freight_by_weight_band(i.sold_without_sellers, i.products)


def interstate_revenue_flows(spark: SparkSession, root: str) -> DataFrame:
    return sales.interstate_revenue_flows(Inputs(spark, root).sold)


def revenue_rollup_state_category(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_rollup_state_category(Inputs(spark, root).sold_without_sellers)


def seller_revenue_pareto(spark: SparkSession, root: str) -> DataFrame:
    return sales.seller_revenue_pareto(sales.seller_sales(Inputs(spark, root).sold_without_sellers))


def seller_activity_months(spark: SparkSession, root: str) -> DataFrame:
    return sales.seller_activity_months(Inputs(spark, root).sold_without_sellers)


def multi_seller_orders(spark: SparkSession, root: str) -> DataFrame:
    return sales.multi_seller_orders(Inputs(spark, root).sold_without_sellers)


def top_sellers_per_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_sellers_per_month(Inputs(spark, root).sold_without_sellers)


def top_categories_per_state(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_categories_per_state(Inputs(spark, root).sold_without_sellers)


def top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return sales.top_products_by_units(i.sold_without_sellers, i.products)


def rolling_7day_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.rolling_7day_revenue(Inputs(spark, root).sold_without_sellers)


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The wide table feeds both the sold lines and the delivery extract, so it is computed once."""
    i = Inputs(spark, root)
    wide = checkpointed(i.wide.select("order_id", "line_no", "seller_id", "seller_state", "buyer_state", "order_month",
                                      "order_status", "purchased_at", "carrier_at", "delivered_at", "estimated_at",
                                      "price", "freight"))
    return sales.seller_scorecard(sold_lines(wide), i.reviews, delivery.delivery_extract(wide))


def seller_record_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return seller_record.seller_record_at_purchase(i.lines.join(i.orders, "order_id"), i.reviews)


# Order lifecycle.

def approval_latency(spark: SparkSession, root: str) -> DataFrame:
    return orders.approval_latency(Inputs(spark, root).orders)


def order_status_funnel(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_status_funnel(Inputs(spark, root).orders)


def weekday_hour_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.weekday_hour_orders(Inputs(spark, root).orders)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return orders.status_transitions(Inputs(spark, root).raw("shop_orders"))


# The half-open range that the range job reports on.
SLICE_START, SLICE_END = "2022-01-01 00:00:00", "2022-07-01 00:00:00"


def time_slice_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.time_slice_orders(Inputs(spark, root).orders, SLICE_START, SLICE_END)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    history = orders.order_status_history(Inputs(spark, root).raw("shop_orders"))
    return _publish(spark, history, "delivery", "order_status_history")


def seller_cancellations(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return orders.seller_cancellations(i.lines, i.orders)


def parcels_in_transit(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return delivery.parcels_in_transit(i.orders, i.buyers)


# Reviews.

def review_text_stats(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_text_stats(Inputs(spark, root).reviews)


def review_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_word_counts(Inputs(spark, root).reviews)


def review_response_time(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_response_time(Inputs(spark, root).reviews)


def shared_review_ids(spark: SparkSession, root: str) -> DataFrame:
    return reviews.shared_review_ids(Inputs(spark, root).reviews)


def review_score_by_delay(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reviews.review_score_by_delay(i.reviews, i.orders)


def category_review_scores(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reviews.category_review_scores(i.reviews, i.sold_without_sellers)


def review_topics_by_category(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return reviews.review_topics_by_category(i.reviews, i.sold_without_sellers)


def seller_delivery_sla(spark: SparkSession, root: str) -> DataFrame:
    return delivery.seller_delivery_sla(Inputs(spark, root).wide)


def cancellation_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return orders.cancellation_rate_by_state(i.orders, i.buyers)


# Buyers.

def repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    return buyers.repeat_buyers(Inputs(spark, root).sold_without_sellers)


def buyer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return buyers.buyer_rfm(Inputs(spark, root).sold_without_sellers)


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return buyers.buyer_cohort_retention(Inputs(spark, root).sold_without_sellers)


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return buyers.repeat_purchase_gaps(Inputs(spark, root).sold_without_sellers)


def freight_per_km_by_route(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return delivery.freight_per_km_by_route(i.sold, i.centroids)


# Payment conversion and payment reports.

def land_payment_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments written to the staged zone, with the quarantine and the file audit beside them.

    Files whose first record is not the header line are flagged in the audit
    and logged; `stages.run_all_stages` can be told to fail on them instead.
    """
    raw = Inputs(spark, root).raw("payment_records")
    # Every record is parsed once; the audit, the quarantine and the payments read the parse.
    parsed = checkpointed(landing_payments.parse_records(raw))
    audit = _publish(spark, landing_payments.audit_from_parsed(parsed), "quarantine", "payment_file_audit")
    flagged = landing_payments.files_without_header(audit).count()
    if flagged:
        log.warning("%d payment file(s) lack a valid header line; see the file audit", flagged)
    _publish(spark, landing_payments.quarantine_from_parsed(parsed), "quarantine", "payments")
    return _publish(spark, landing_payments.payments_from_parsed(parsed), "staged", "payments")


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    raw = Inputs(spark, root).raw("payment_records")
    return _publish(spark, landing_payments.quarantine_bad_records(raw), "quarantine", "payments")


def landing_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return landing_payments.landing_file_audit(Inputs(spark, root).raw("payment_records"))


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return payments.payment_mix_by_month(i.payments, i.orders)


def payment_type_by_state(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return payments.payment_type_by_state(i.payments, i.orders, i.buyers)


def installment_profile(spark: SparkSession, root: str) -> DataFrame:
    return payments.installment_profile(Inputs(spark, root).payments)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return payments.payment_reconciliation(i.orders, i.lines, i.payments)


def split_payments_by_seller(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return _publish(spark, settlement.split_payments_by_seller(i.payments, i.lines), "delivery", "settlement")


def orders_without_payment(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return payments.orders_without_payment(i.orders, i.payments)


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return payments.orphan_lines(i.lines, i.raw("shop_orders"))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Eight reference checks. The cleaned datasets each feed several checks, so they
    are computed once and checkpointed to the shared folder before the checks run."""
    i = Inputs(spark, root)
    orders_, lines_, reviews_, paid = map(checkpointed, (
        i.orders.select("order_id", "customer_id", "order_status", "purchased_at"),
        i.lines.select("order_id", "product_id", "seller_id"),
        i.reviews.select("order_id"), i.payments.select("order_id")))
    return payments.integrity_report(orders_, lines_, reviews_, paid, i.raw("buyers"),
                                     i.raw("products"), i.raw("merchants"))


def treatment_ledger(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    treated = {"shop_orders": i.orders, "order_lines": i.lines, "payment_records": i.payments, "reviews": i.reviews,
               "buyers": i.buyers, "merchants": i.merchants, "products": i.products, "geo_points": i.geo_points}
    return ledger.treatment_ledger({name: (i.raw(name), kept) for name, kept in treated.items()})


# Approximate reports.

def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_month(Inputs(spark, root).sold_without_sellers)


def approx_delivery_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_delivery_quantiles_by_state(Inputs(spark, root).extract)


def approx_price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_price_quantiles_by_category(Inputs(spark, root).sold_without_sellers)


def approx_top_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter sellers. Lines per seller are counted once; the total is their sum."""
    counts = checkpointed(approx.seller_line_counts(Inputs(spark, root).sold_without_sellers))
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") >= F.lit(approx.HEAVY_HITTER_SHARE * total))


# Baskets.

def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each order's distinct products feed several steps, so they are computed once."""
    items = checkpointed(baskets.order_products(Inputs(spark, root).sold_without_sellers))
    return baskets.pairs_from_items(items)


def frequent_category_sets(spark: SparkSession, root: str) -> DataFrame:
    b = checkpointed(baskets.category_baskets(Inputs(spark, root).sold_without_sellers))
    return baskets.frequent_category_sets(b, b.count())


# Publishing and the catalog.

ITEMS_TABLE = "order_items_by_month"
SELLERS_TABLE = "seller_sales"
EXTRACT_TABLE = "delivery_extract"


def _publish_items(spark: SparkSession, root: str) -> DataFrame:
    path = stage_lake(spark).path("delivery", ITEMS_TABLE)
    return publish.publish_table(spark, Inputs(spark, root).wide, path, ITEMS_TABLE)


def publish_items_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Publish the wide table by month, register it, and count rows per month through the catalog."""
    return publish.rows_per_partition(_publish_items(spark, root))


def register_delivery_table(spark: SparkSession, root: str) -> DataFrame:
    """Publish, then register again and report the discovered columns and partition flag."""
    _publish_items(spark, root)
    return register_table(spark, ITEMS_TABLE, stage_lake(spark).path("delivery", ITEMS_TABLE))


# Analyst SQL over the registered delivery tables: sellers, revenue and delivery
# punctuality per seller state, for sellers with at least :min_lines sold lines.
ANALYST_SQL = """
WITH sellers AS (
  SELECT seller_state, count(*) AS n_sellers, sum(n_lines) AS n_lines, sum(revenue) AS revenue
  FROM seller_sales WHERE n_lines >= :min_lines GROUP BY seller_state),
punctuality AS (
  SELECT seller_state, count_if(delivery_status = 'late') AS n_late,
         count_if(delivery_status IN ('on_time', 'late')) AS n_delivered
  FROM delivery_extract GROUP BY seller_state),
months AS (
  SELECT seller_state, count(DISTINCT order_month) AS n_months
  FROM order_items_by_month WHERE order_status NOT IN ('canceled', 'unavailable')
  GROUP BY seller_state)
SELECT s.seller_state, s.n_sellers, s.n_lines, s.revenue, m.n_months, p.n_late, p.n_delivered,
       try_divide(CAST(p.n_late AS DOUBLE), p.n_delivered) AS late_rate
FROM sellers s
LEFT JOIN punctuality p ON s.seller_state <=> p.seller_state
LEFT JOIN months m ON s.seller_state <=> m.seller_state
"""


def sql_over_delivered(spark: SparkSession, root: str) -> DataFrame:
    """Publish and register the delivery tables, then run analyst SQL with bound parameters."""
    i = Inputs(spark, root)
    lake = stage_lake(spark)
    _publish_items(spark, root)
    publish.publish_table(spark, sales.seller_sales(i.sold), lake.path("delivery", SELLERS_TABLE),
                          SELLERS_TABLE, partition_by=())
    publish.publish_table(spark, i.extract, lake.path("delivery", EXTRACT_TABLE), EXTRACT_TABLE,
                          partition_by=("order_month",))
    return query_delivered(spark, ANALYST_SQL, {"min_lines": 1})


def _reference_sql():
    from commerce_lake.operators.delivery import DELIVERY_EXTRACT_SQL
    from commerce_lake.operators.joins import JOIN_ORDER_ITEMS_SQL
    from commerce_lake.operators.sales import SELLER_SALES_SQL
    per_month = f"""SELECT order_month, count(*) AS n_lines FROM ({JOIN_ORDER_ITEMS_SQL}) w GROUP BY order_month"""
    analyst = f"""WITH seller_sales AS ({SELLER_SALES_SQL}),
delivery_extract AS ({DELIVERY_EXTRACT_SQL}),
order_items_by_month AS ({JOIN_ORDER_ITEMS_SQL}),
sellers AS (
  SELECT seller_state, count(*) AS n_sellers, sum(n_lines) AS n_lines, sum(revenue) AS revenue
  FROM seller_sales WHERE n_lines >= 1 GROUP BY seller_state),
punctuality AS (
  SELECT seller_state, count_if(delivery_status = 'late') AS n_late,
         count_if(delivery_status IN ('on_time', 'late')) AS n_delivered
  FROM delivery_extract GROUP BY seller_state),
months AS (
  SELECT seller_state, count(DISTINCT order_month) AS n_months
  FROM order_items_by_month WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY seller_state)
SELECT s.seller_state, s.n_sellers, s.n_lines, s.revenue, m.n_months, p.n_late, p.n_delivered,
       CAST(p.n_late AS DOUBLE) / nullif(p.n_delivered, 0) AS late_rate
FROM sellers s
LEFT JOIN punctuality p ON s.seller_state IS NOT DISTINCT FROM p.seller_state
LEFT JOIN months m ON s.seller_state IS NOT DISTINCT FROM m.seller_state"""
    types = [("order_id", "bigint"), ("line_no", "int"), ("product_id", "string"), ("seller_id", "string"),
             ("customer_id", "string"), ("buyer_uid", "string"), ("order_status", "string"),
             ("purchased_at", "timestamp_ntz"), ("approved_at", "timestamp_ntz"),
             ("carrier_at", "timestamp_ntz"), ("delivered_at", "timestamp_ntz"),
             ("estimated_at", "timestamp_ntz"), ("ship_limit_at", "timestamp_ntz"),
             ("price", "decimal(12,2)"), ("freight", "decimal(12,2)"), ("category_en", "string"),
             ("seller_state", "string"), ("seller_zip", "string"), ("buyer_state", "string"),
             ("buyer_zip", "string"), ("order_month", "int")]
    values = ", ".join(f"('{n}', '{t}', {str(n == 'order_month').lower()})" for n, t in types)
    columns = f"SELECT * FROM (VALUES {values}) AS t(column_name, data_type, is_partition)"
    return per_month, analyst, columns


# Reference SQL (DuckDB) for the publishing jobs, over the raw tables as views.
PUBLISH_ITEMS_BY_MONTH_SQL, SQL_OVER_DELIVERED_SQL, REGISTER_DELIVERY_TABLE_SQL = _reference_sql()


# Recurring loads.

def upsert_order_snapshots(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "upsert_order_snapshots", fresh=True)
    return incremental.upsert_order_snapshots(
        spark, Inputs(spark, root).raw("shop_orders"), f"{folder}/clean/orders", f"{folder}/state/orders_commits")


def incremental_line_load(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "incremental_line_load", fresh=True)
    return incremental.incremental_line_load(
        spark, Inputs(spark, root).raw("order_lines"), f"{folder}/clean/order_lines",
        f"{folder}/state/order_lines_commits")


# Models.

def buyer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return models.buyer_segments(buyers.buyer_rfm(Inputs(spark, root).sold_without_sellers))


def _model_folder(spark: SparkSession, name: str) -> str:
    return f"{job_folder(spark, 'models')}/{name}"


def review_positive_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit on training reviews, save the model and its held-out metrics, return test scores."""
    folder = _model_folder(spark, "review_positive_classifier")
    scored, ev = models.review_classifier(Inputs(spark, root).reviews, f"{folder}/model")
    models.metrics_frame(spark, ev).write.mode("overwrite").parquet(f"{folder}/metrics")
    return scored


def delivery_days_regression(spark: SparkSession, root: str) -> DataFrame:
    """Fit on training orders, save the model and test / baseline errors, return test predictions."""
    i = Inputs(spark, root)
    extract = delivery.with_distance(
        delivery.delivery_extract(i.wide, keep=("product_id", "freight", "seller_zip", "buyer_zip")),
        i.centroids)
    rows = models.delivery_training_rows(extract, i.products)
    folder = _model_folder(spark, "delivery_days_regression")
    scored, ev = models.delivery_regression(rows, f"{folder}/model")
    models.metrics_frame(spark, ev).write.mode("overwrite").parquet(f"{folder}/metrics")
    return scored


# The first of the weeks to forecast.
FORECAST_FROM = dt.date(2023, 11, 6)


def category_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the weeks before the forecast, save the model and its errors, return the forecast."""
    folder = _model_folder(spark, "category_demand_forecast")
    i = Inputs(spark, root)
    items = checkpointed(i.lines.join(i.orders, "order_id").join(i.products, "product_id", "left")
                         .select("category_en", "purchased_at"))
    expected, ev = forecast.demand_forecast(items, FORECAST_FROM, f"{folder}/model")
    models.metrics_frame(spark, ev).write.mode("overwrite").parquet(f"{folder}/metrics")
    return expected


# Open-ended reports.

def city_name_fuzzy_match(spark: SparkSession, root: str) -> DataFrame:
    """The distinct spellings feed both the blocks and the final naming, so they are computed once."""
    i = Inputs(spark, root)
    spellings = fuzzy.city_spellings(i.raw("buyers"), i.raw("merchants"), i.raw("geo_points"))
    return fuzzy.match_spellings(checkpointed(spellings))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return recommend.product_recommendations(i.sold_without_sellers)


def run_all_stages(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch run into a lake of its own under the shared working folder."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    config = stages.RunConfig(raw_root=root, lake_root=job_folder(spark, "run_all_stages"), order_buckets=buckets)
    return stages.run_all_stages(spark, config)
