"""The generic join and zone readers, on rows built here."""

from __future__ import annotations

import tempfile

import pytest

from commerce_lake.operators.joins import join_wide
from commerce_lake.plans import jobs
from commerce_lake.plans.inputs import Inputs
from commerce_lake.sources.lake import Lake, read_zone, write_delivery


def test_join_wide_keeps_items_with_orders_and_fills_unknown_lookups(spark):
    items = spark.createDataFrame([(1, 1, "s1"), (1, 2, "s9"), (2, 1, None), (3, 1, "s1")],
                                  "order_id bigint, line_no int, seller_id string")
    orders = spark.createDataFrame([(1, "c1"), (2, None), (4, "c4")], "order_id bigint, customer_id string")
    sellers = spark.createDataFrame([("s1", "QM")], "seller_id string, seller_state string")
    people = spark.createDataFrame([("c1", "RV")], "customer_id string, buyer_state string")
    out = join_wide(items, orders, ["order_id"], [
        (sellers, ["seller_id"], ["seller_state"]),
        (people, ["customer_id"], ["buyer_state"]),
    ])
    got = sorted((r.order_id, r.line_no, r.seller_state, r.buyer_state) for r in out.collect())
    # Order 3 has no order row; order 4 has no items; unknown or NULL keys give NULL attributes.
    assert got == [(1, 1, "QM", "RV"), (1, 2, None, "RV"), (2, 1, None, None)]


def test_join_wide_refuses_clashing_columns(spark):
    items = spark.createDataFrame([(1, "x")], "order_id bigint, seller_state string")
    orders = spark.createDataFrame([(1,)], "order_id bigint")
    sellers = spark.createDataFrame([(1, "QM")], "order_id bigint, seller_state string")
    with pytest.raises(ValueError):
        join_wide(items, orders, ["order_id"], [(sellers, ["order_id"], ["seller_state"])])


def test_zone_reader_names_a_missing_dataset_and_prunes_columns(spark):
    lake = Lake(tempfile.mkdtemp(prefix="zones-"))
    with pytest.raises(FileNotFoundError, match="missing from zone 'clean'"):
        read_zone(spark, lake, "clean", "orders")
    df = spark.createDataFrame([(1, "a", 202301), (2, "b", 202302)], "id bigint, name string, order_month int")
    write_delivery(df, lake.path("clean", "orders"), ("order_month",))
    back = read_zone(spark, lake, "clean", "orders", ["id"])
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint>" in plan
    assert sorted(r.id for r in back.collect()) == [1, 2]
    with pytest.raises(ValueError):
        lake.path("nowhere", "orders")


def test_summaries_group_by_any_columns_and_sla_days(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from commerce_lake.operators.delivery import delivery_extract, delivery_route_summary
    from commerce_lake.operators.sales import seller_sales

    ts = dt.datetime
    # Made-up wide rows: one delivered in 3 days (promised in 2), one in 10 days (promised in 20),
    # one not delivered yet.
    rows = [(1, 1, "s1", "QM", "RV", 202301, "delivered", ts(2023, 1, 1), None, ts(2023, 1, 4), ts(2023, 1, 3)),
            (2, 1, "s1", "QM", "RV", 202301, "delivered", ts(2023, 1, 1), None, ts(2023, 1, 11), ts(2023, 1, 21)),
            (3, 1, "s2", "TB", "RV", 202302, "shipped", ts(2023, 2, 1), None, None, ts(2023, 2, 9))]
    wide = spark.createDataFrame(rows, "order_id bigint, line_no int, seller_id string, seller_state string, "
                                 "buyer_state string, order_month int, order_status string, "
                                 "purchased_at timestamp_ntz, carrier_at timestamp_ntz, "
                                 "delivered_at timestamp_ntz, estimated_at timestamp_ntz")
    by_promise = {r.order_id: r.delivery_status for r in delivery_extract(wide).collect()}
    by_sla = {r.order_id: r.delivery_status for r in delivery_extract(wide, sla_days=5).collect()}
    assert by_promise == {1: "late", 2: "on_time", 3: "pending"}
    assert by_sla == {1: "on_time", 2: "late", 3: "pending"}
    per_buyer = delivery_route_summary(delivery_extract(wide), by=("buyer_state",)).collect()
    assert [(r.buyer_state, r.n_lines, r.n_late, r.n_pending) for r in per_buyer] == [("RV", 3, 1, 1)]
    sold = wide.withColumn("price", F.lit(10).cast("decimal(12,2)")).withColumn("freight", F.lit(1).cast("decimal(12,2)"))
    per_month = {r.order_month: (r.n_orders, r.revenue) for r in seller_sales(sold, by=("order_month",)).collect()}
    assert per_month == {202301: (2, 20), 202302: (1, 10)}


def test_reports_without_seller_attributes_do_not_read_sellers(spark, sf001):
    for report in (jobs.monthly_gmv, jobs.revenue_rollup_state_category):
        assert "merchants" not in "".join(report(spark, sf001).inputFiles())
    assert "merchants" in "".join(jobs.interstate_revenue_flows(spark, sf001).inputFiles())


def test_products_and_sellers_are_looked_up_before_lines_meet_orders(spark, sf001):
    plan = Inputs(spark, sf001).wide._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len(joins) >= 4 and "Join Inner" in joins[0]
