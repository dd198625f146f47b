"""Settlement, sellers' records and change feeds on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from commerce_lake.operators.seller_record import totals_before
from commerce_lake.operators.settlement import split_payments_by_seller
from commerce_lake.plans.changes import VersionedTable, changes_between


def _split(spark, paid, lines):
    payments = spark.createDataFrame(paid, "order_id bigint, payment_value string").select(
        "order_id", F.col("payment_value").cast("decimal(12,2)").alias("payment_value"))
    lines = spark.createDataFrame(lines, "order_id bigint, seller_id string, price string, freight string").select(
        "order_id", "seller_id", *[F.col(name).cast("decimal(12,2)").alias(name) for name in ("price", "freight")])
    return {(r.order_id, r.seller_id): (r.billed, r.share) for r in split_payments_by_seller(payments, lines).collect()}


def test_shares_add_up_to_the_cent(spark):
    got = _split(spark, [(1, "0.05"), (1, "0.05"), (2, "10.00"), (3, "7.00"), (4, "0.00"), (5, "0.01")],
                 [(1, "c", "1", "0"), (1, "b", "1", "0"), (1, "a", "1", "0"),
                  (2, "a", None, "1"), (2, "a", "2", "0"), (2, "b", "-9", "1"),
                  (4, "a", "3", "0"), (5, "b", "0", "0"), (5, "a", "-1", "0"), (6, "a", "1", "1")])
    assert got == {key: (Decimal(billed), Decimal(share)) for key, (billed, share) in {
        (1, "a"): ("1", "0.04"), (1, "b"): ("1", "0.03"), (1, "c"): ("1", "0.03"),
        (2, "a"): ("3", "10"), (2, "b"): ("0", "0"), (3, None): ("0", "7"), (4, "a"): ("3", "0"),
        (5, "a"): ("0", "0.01"), (5, "b"): ("0", "0")}.items()}


def test_totals_before_count_only_earlier_events_however_the_groups_are_cut(spark):
    # One group holds most rows, and many rows and events share their times.
    rows = [(i, "hot" if i % 5 else f"g{i % 3}", i * 7 % 40) for i in range(300)]
    events = [("hot" if i % 4 else f"g{i % 4}", i * 11 % 40, i) for i in range(200)]
    expected = {(i, group, at, sum(n for g, t, n in events if g == group and t < at)) for i, group, at in rows}
    asked = spark.createDataFrame(rows, "id int, who string, at int")
    told = spark.createDataFrame(events, "who string, at int, n bigint")
    for parts in (1, 7, 50):
        assert {tuple(r) for r in totals_before(asked, told, "who", "at", ["n"], parts).collect()} == {
            (i, group, at, total) for i, group, at, total in expected}
    assert {r.n for r in totals_before(asked, told.limit(0), "who", "at", ["n"]).collect()} == {0}


V1 = [(1, 1, "a", None), (1, 2, "b", dt.date(2023, 1, 1)), (2, 1, None, None), (3, 1, "gone", None)]
V2 = [(1, 1, "a", None), (1, 2, "B", None), (2, 1, "", None), (4, 1, None, None)]
VERSION = "order_id int, line_no int, status string, day date"


def test_changes_turn_the_earlier_version_into_the_new_one(spark):
    old, new = (spark.createDataFrame(rows, VERSION) for rows in (V1, V2))
    feed = changes_between(old, new, ["order_id", "line_no"])
    assert {tuple(r) for r in feed.collect()} == {
        ("update", "day,status", 1, 2, "B", None), ("update", "status", 2, 1, "", None), ("insert", None, 4, 1, None, None)}
    assert changes_between(new, new, ["order_id", "line_no"]).count() == 0


def test_a_stop_before_a_version_is_published_leaves_the_earlier_one(spark, monkeypatch):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="versions-"), ["order_id", "line_no"])
    assert table.current() is None
    old, new = (spark.createDataFrame(rows, VERSION) for rows in (V1, V2))
    assert {r.change for r in table.publish(old).collect()} == {"insert"}
    with monkeypatch.context() as stopped:
        stopped.setattr(table.versions, "add", lambda *entry: 1 / 0)
        try:
            table.publish(new)
        except ZeroDivisionError:
            pass
    assert table.current().count() == 4 and {r.status for r in table.current().collect()} == {"a", "b", None, "gone"}
    assert table.publish(new).count() == 3
    assert table.publish(new).count() == 0
