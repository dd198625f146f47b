"""Erasing people from the stored tables; all people, orders and reviews are made up for the tests."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from commerce_lake.plans import erasure
from commerce_lake.sources.catalog import session_setting

BUYERS = [("c1", "ann", "01"), ("c2", "ann", "02"), ("c3", "bob", "03")]
ORDERS = [(1, "c1"), (2, "c2"), (3, "c3"), (4, None), (5, "c3")]
#: Review r2 is attached to an order of each person.
REVIEWS = [("r1", 1, "t", "hello"), ("r2", 2, "t", "both"), ("r2", 3, "t", "both"), ("r3", 5, None, "fine")]
ITEMS = [(1, "c1", "ann", "01", 9, 202301), (2, "c2", "ann", "02", 8, 202302), (3, "c3", "bob", "03", 7, 202301),
         (4, None, None, None, 6, None)]

AFTER = {
    "buyers": [("c3", "bob", "03")],
    "orders": [(1, None), (2, None), (3, "c3"), (4, None), (5, "c3")],
    "reviews": [("r1", 1, None, None), ("r2", 2, None, None), ("r2", 3, None, None), ("r3", 5, None, "fine")],
    "order_items": [(1, None, None, None, 9, 202301), (2, None, None, None, 8, 202302), ITEMS[2], ITEMS[3]],
}


def _landed(spark) -> dict:
    return {"buyers": spark.createDataFrame(BUYERS, "customer_id string, buyer_uid string, zip_prefix string"),
            "orders": spark.createDataFrame(ORDERS, "order_id long, customer_id string"),
            "reviews": spark.createDataFrame(REVIEWS, "review_id string, order_id long, title string, message string"),
            "order_items": spark.createDataFrame(ITEMS, "order_id long, customer_id string, buyer_uid string, "
                                                        "buyer_zip string, price int, order_month int")}


def _stored(tables: erasure.BuyerTables) -> dict:
    return {name: sorted((tuple(row) for row in rows.collect()), key=repr) for name, rows in tables.read().items()}


def _sorted(tables: dict) -> dict:
    return {name: sorted(rows, key=repr) for name, rows in tables.items()}


@pytest.mark.parametrize("stop", [None, "prepare", "place"])
def test_people_stay_erased_after_stops_and_later_loads(spark, monkeypatch, stop):
    tables = erasure.BuyerTables(spark, tempfile.mkdtemp(prefix="erasure-"), f"items_{uuid.uuid4().hex[:12]}")
    tables.load(_landed(spark))
    assert _stored(tables) == _sorted({"buyers": BUYERS, "orders": ORDERS, "reviews": REVIEWS, "order_items": ITEMS})
    request = spark.createDataFrame([("ann",), ("nobody",), (None,)], "buyer_uid string")
    if stop:
        write, written = erasure.write_delivery, []

        def stops_at_the_second_table(*args):
            if written:
                raise InterruptedError
            written.append(write(*args))

        def stopped(*_args):
            raise InterruptedError

        with monkeypatch.context() as patch:
            if stop == "place":
                patch.setattr(erasure, "write_delivery", stops_at_the_second_table)
            else:
                patch.setattr(tables.prepared, "add", stopped)
            with pytest.raises(InterruptedError):
                tables.erase(request)
    tables.erase(request)
    assert _stored(tables) == _sorted(AFTER)
    # The same landing files are treated and stored once more.
    tables.load(_landed(spark))
    assert _stored(tables) == _sorted(AFTER)
    assert spark.table(tables.table).where("buyer_uid = 'ann'").count() == 0


def test_few_people_are_found_without_exchanging_the_stored_rows(spark, monkeypatch):
    tables = _landed(spark)
    people = spark.createDataFrame([("ann",), ("ann",)], "uid string").select(erasure.person_digest(F.col("uid")).alias("person"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    with session_setting(spark, threshold, "-1"):
        few = erasure.erased(tables, people)
        for rows in few.values():
            assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(erasure, "FEW_IDS", 0)
        many = erasure.erased(tables, people)
        for result in (few, many):
            assert _sorted({name: [tuple(row) for row in rows.collect()] for name, rows in result.items()}) == _sorted(AFTER)


def test_many_people_are_erased_from_the_stored_tables(spark, monkeypatch):
    monkeypatch.setattr(erasure, "FEW_IDS", 0)
    tables = erasure.BuyerTables(spark, tempfile.mkdtemp(prefix="erasure-"), f"items_{uuid.uuid4().hex[:12]}")
    tables.load(_landed(spark))
    tables.erase(spark.createDataFrame([("ann",)], "buyer_uid string"))
    assert _stored(tables) == _sorted(AFTER)
