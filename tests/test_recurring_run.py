"""The recurring run keeps the published table equal to a full join, also after a stop; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from commerce_lake.operators.joins import WIDE_COLUMNS
from commerce_lake.plans import incremental, recurring
from commerce_lake.plans.inputs import Inputs
from commerce_lake.sources.tables import ORDER_LINES, SHOP_ORDERS
from comparison import data_root


def _order(order_id: int, landed: dt.datetime, month: int | None, status: str = "shipped") -> tuple:
    bought = None if month is None else dt.datetime(2023, month, 3)
    return (order_id, f"c{order_id}", status, bought, None, None, None, landed, landed)


def _item(order_id: int, landed: dt.datetime, price: int) -> tuple:
    return (order_id, 1, "p", "s", landed, price, 1, landed)


def _inputs(spark, orders: list[tuple], lines: list[tuple]) -> Inputs:
    lines = spark.createDataFrame(lines, ORDER_LINES.simpleString().replace("decimal(12,2)", "int"))
    typed = lines.select(*[F.col(field.name).cast(field.dataType) for field in ORDER_LINES.fields])
    return Inputs(spark, data_root("sf0.001"),
                  overrides={"shop_orders": spark.createDataFrame(orders, SHOP_ORDERS), "order_lines": typed})


def _published(spark, runs: recurring.RecurringRun) -> list[tuple]:
    return sorted(map(repr, spark.table(runs.table).select(*WIDE_COLUMNS).collect()))


DAYS = [dt.datetime(2023, 6, day) for day in range(1, 8)]
FIRST = ([_order(1, DAYS[0], 1), _order(2, DAYS[0], 1), _order(3, DAYS[0], 2), _order(4, DAYS[0], None), _order(9, DAYS[0], 5)],
         [_item(i, DAYS[0], i) for i in (1, 2, 3, 4, 7)])
#: Order 2 moves from January to March, 3 leaves February empty, 4 gets a month, 7 arrives after its line.
SECOND = ([_order(2, DAYS[1], 3), _order(3, DAYS[1], 1, "delivered"), _order(4, DAYS[1], 4), _order(7, DAYS[1], 5)],
          [_item(1, DAYS[1], 50)])


@pytest.fixture
def runs(spark) -> recurring.RecurringRun:
    return recurring.RecurringRun(spark, tempfile.mkdtemp(prefix="recurring-"), f"items_{uuid.uuid4().hex[:12]}")


def _all(spark) -> Inputs:
    return _inputs(spark, FIRST[0] + SECOND[0], FIRST[1] + SECOND[1])


@pytest.mark.parametrize("stop", ["load", "prepare", "replace", "note"])
def test_a_run_goes_on_where_a_stopped_one_ended(spark, runs, monkeypatch, stop):
    runs.run(_inputs(spark, *FIRST))

    class Stopped(Exception):
        pass

    def stopped(*_args, **_kwargs):
        raise Stopped

    replace = recurring.replace_months

    def half_replaced(spark, rows, table, months):
        # January is gone, as after a stop between removing its old files and placing the new ones.
        replace(spark, rows.where("order_month <> 202301"), table, months)
        raise Stopped

    with monkeypatch.context() as patch:
        if stop == "load":
            load = incremental.load_landed
            patch.setattr(incremental, "load_landed", lambda *args, **kwargs: load(*args, **kwargs, stop_after=1) and stopped())
        elif stop == "prepare":
            patch.setattr(recurring.RecurringRun, "prepare", stopped)
        elif stop == "replace":
            patch.setattr(recurring, "replace_months", half_replaced)
        else:
            patch.setattr(runs.published, "add", stopped)
        with pytest.raises(Stopped):
            runs.run(_all(spark))
    # A new session may run next: only the lake knows what was done.
    spark.sql(f"DROP TABLE {runs.table}")
    again = recurring.RecurringRun(spark, runs.lake.root, runs.table)
    again.run(_all(spark))
    assert _published(spark, again) == sorted(map(repr, _all(spark).wide.collect()))
    assert again.run(_all(spark)) == 0
