"""Every report equals its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from commerce_lake.operators import (baskets, buyers, delivery, joins, ledger, orders, payments, reviews, sales,
                                     seller_record, settlement, treatment)
from commerce_lake.plans import jobs
from commerce_lake.sources import payments as landing
from comparison import assert_same, data_root

CASES = {
    "clean_orders": (jobs.clean_orders, treatment.CLEAN_ORDERS_SQL),
    "clean_order_lines": (jobs.clean_order_lines, treatment.CLEAN_ORDER_LINES_SQL),
    "clean_buyers": (jobs.clean_buyers, treatment.CLEAN_BUYERS_SQL),
    "clean_merchants": (jobs.clean_merchants, treatment.CLEAN_MERCHANTS_SQL),
    "clean_products": (jobs.clean_products, treatment.CLEAN_PRODUCTS_SQL),
    "clean_reviews": (jobs.clean_reviews, treatment.CLEAN_REVIEWS_SQL),
    "clean_geo_points": (jobs.clean_geo_points, treatment.CLEAN_GEO_POINTS_SQL),
    "zip_centroids": (jobs.zip_centroids, treatment.ZIP_CENTROIDS_SQL),
    "city_name_variants": (jobs.city_name_variants, treatment.CITY_NAME_VARIANTS_SQL),
    "join_order_items": (jobs.join_order_items, joins.JOIN_ORDER_ITEMS_SQL),
    "delivery_extract": (jobs.delivery_extract, delivery.DELIVERY_EXTRACT_SQL),
    "delivery_route_summary": (jobs.delivery_route_summary, delivery.DELIVERY_ROUTE_SUMMARY_SQL),
    "late_rate_by_state_month": (jobs.late_rate_by_state_month, delivery.LATE_RATE_BY_STATE_MONTH_SQL),
    "seller_buyer_distance": (jobs.seller_buyer_distance, delivery.SELLER_BUYER_DISTANCE_SQL),
    "distance_vs_delivery_days": (jobs.distance_vs_delivery_days, delivery.DISTANCE_VS_DELIVERY_DAYS_SQL),
    "shipping_limit_compliance": (jobs.shipping_limit_compliance, delivery.SHIPPING_LIMIT_COMPLIANCE_SQL),
    "seller_sales": (jobs.seller_sales, sales.SELLER_SALES_SQL),
    "monthly_gmv": (jobs.monthly_gmv, sales.MONTHLY_GMV_SQL),
    "category_monthly_revenue": (jobs.category_monthly_revenue, sales.CATEGORY_MONTHLY_REVENUE_SQL),
    "freight_share_by_category": (jobs.freight_share_by_category, sales.FREIGHT_SHARE_BY_CATEGORY_SQL),
    "freight_by_weight_band": (jobs.freight_by_weight_band, sales.FREIGHT_BY_WEIGHT_BAND_SQL),
    "interstate_revenue_flows": (jobs.interstate_revenue_flows, sales.INTERSTATE_REVENUE_FLOWS_SQL),
    "revenue_rollup_state_category": (jobs.revenue_rollup_state_category,
                                      sales.REVENUE_ROLLUP_STATE_CATEGORY_SQL),
    "seller_revenue_pareto": (jobs.seller_revenue_pareto, sales.SELLER_REVENUE_PARETO_SQL),
    "seller_activity_months": (jobs.seller_activity_months, sales.SELLER_ACTIVITY_MONTHS_SQL),
    "multi_seller_orders": (jobs.multi_seller_orders, sales.MULTI_SELLER_ORDERS_SQL),
    "top_sellers_per_month": (jobs.top_sellers_per_month, sales.TOP_SELLERS_PER_MONTH_SQL),
    "top_categories_per_state": (jobs.top_categories_per_state, sales.TOP_CATEGORIES_PER_STATE_SQL),
    "top_products_by_units": (jobs.top_products_by_units, sales.TOP_PRODUCTS_BY_UNITS_SQL),
    "rolling_7day_revenue": (jobs.rolling_7day_revenue, sales.ROLLING_7DAY_REVENUE_SQL),
    "seller_scorecard": (jobs.seller_scorecard, sales.SELLER_SCORECARD_SQL),
    "approval_latency": (jobs.approval_latency, orders.APPROVAL_LATENCY_SQL),
    "order_status_funnel": (jobs.order_status_funnel, orders.ORDER_STATUS_FUNNEL_SQL),
    "weekday_hour_orders": (jobs.weekday_hour_orders, orders.WEEKDAY_HOUR_ORDERS_SQL),
    "status_transitions": (jobs.status_transitions, orders.STATUS_TRANSITIONS_SQL),
    "time_slice_orders": (jobs.time_slice_orders, orders.TIME_SLICE_ORDERS_SQL),
    "review_text_stats": (jobs.review_text_stats, reviews.REVIEW_TEXT_STATS_SQL),
    "review_word_counts": (jobs.review_word_counts, reviews.REVIEW_WORD_COUNTS_SQL),
    "review_response_time": (jobs.review_response_time, reviews.REVIEW_RESPONSE_TIME_SQL),
    "shared_review_ids": (jobs.shared_review_ids, reviews.SHARED_REVIEW_IDS_SQL),
    "review_score_by_delay": (jobs.review_score_by_delay, reviews.REVIEW_SCORE_BY_DELAY_SQL),
    "repeat_buyers": (jobs.repeat_buyers, buyers.REPEAT_BUYERS_SQL),
    "buyer_rfm": (jobs.buyer_rfm, buyers.BUYER_RFM_SQL),
    "buyer_cohort_retention": (jobs.buyer_cohort_retention, buyers.BUYER_COHORT_RETENTION_SQL),
    "land_payment_records": (jobs.land_payment_records, landing.LAND_PAYMENT_RECORDS_SQL),
    "quarantine_bad_records": (jobs.quarantine_bad_records, landing.QUARANTINE_BAD_RECORDS_SQL),
    "landing_file_audit": (jobs.landing_file_audit, landing.LANDING_FILE_AUDIT_SQL),
    "payment_mix_by_month": (jobs.payment_mix_by_month, payments.PAYMENT_MIX_BY_MONTH_SQL),
    "installment_profile": (jobs.installment_profile, payments.INSTALLMENT_PROFILE_SQL),
    "payment_reconciliation": (jobs.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL),
    "orders_without_payment": (jobs.orders_without_payment, payments.ORDERS_WITHOUT_PAYMENT_SQL),
    "orphan_lines": (jobs.orphan_lines, payments.ORPHAN_LINES_SQL),
    "integrity_report": (jobs.integrity_report, payments.INTEGRITY_REPORT_SQL),
    "product_pairs": (jobs.product_pairs, baskets.PRODUCT_PAIRS_SQL),
    "publish_items_by_month": (jobs.publish_items_by_month, jobs.PUBLISH_ITEMS_BY_MONTH_SQL),
    "register_delivery_table": (jobs.register_delivery_table, jobs.REGISTER_DELIVERY_TABLE_SQL),
    "sql_over_delivered": (jobs.sql_over_delivered, jobs.SQL_OVER_DELIVERED_SQL),
    "category_review_scores": (jobs.category_review_scores, reviews.CATEGORY_REVIEW_SCORES_SQL),
    "cancellation_rate_by_state": (jobs.cancellation_rate_by_state, orders.CANCELLATION_RATE_BY_STATE_SQL),
    "repeat_purchase_gaps": (jobs.repeat_purchase_gaps, buyers.REPEAT_PURCHASE_GAPS_SQL),
    "freight_per_km_by_route": (jobs.freight_per_km_by_route, delivery.FREIGHT_PER_KM_BY_ROUTE_SQL),
    "seller_delivery_sla": (jobs.seller_delivery_sla, delivery.SELLER_DELIVERY_SLA_SQL),
    "payment_type_by_state": (jobs.payment_type_by_state, payments.PAYMENT_TYPE_BY_STATE_SQL),
    "seller_cancellations": (jobs.seller_cancellations, orders.SELLER_CANCELLATIONS_SQL),
    "order_status_history": (jobs.order_status_history, orders.ORDER_STATUS_HISTORY_SQL),
    "parcels_in_transit": (jobs.parcels_in_transit, delivery.PARCELS_IN_TRANSIT_SQL),
    "split_payments_by_seller": (jobs.split_payments_by_seller, settlement.SPLIT_PAYMENTS_BY_SELLER_SQL),
    "seller_record_at_purchase": (jobs.seller_record_at_purchase, seller_record.SELLER_RECORD_AT_PURCHASE_SQL),
    "treatment_ledger": (jobs.treatment_ledger, ledger.TREATMENT_LEDGER_SQL),
    "review_topics_by_category": (jobs.review_topics_by_category, reviews.REVIEW_TOPICS_BY_CATEGORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, name):
    job, sql = CASES[name]
    root = data_root("sf0.01")
    assert_same(job(spark, root), sql, root)


# The odd tables hold NULLs, repeated rows and repeated keys; the reports must still agree.
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql_on_odd_rows(spark, name):
    job, sql = CASES[name]
    root = data_root("odd")
    assert_same(job(spark, root), sql, root)
