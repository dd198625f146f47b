"""The demand forecast: better than repeating the last week, and blind to what comes later."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from commerce_lake.operators.forecast import demand_forecast, weekly_units
from commerce_lake.operators.joins import JOIN_ORDER_ITEMS_SQL
from commerce_lake.plans import jobs
from comparison import data_root, duck_for

MONDAY = dt.date(2023, 5, 1)


def _items(spark, rows):
    return spark.createDataFrame(rows, "category_en string, purchased_at timestamp_ntz")


def _at(days: int) -> dt.datetime:
    return dt.datetime(2023, 5, 1) + dt.timedelta(days=days)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_week(spark, scale):
    root = data_root(scale)
    rows = jobs.category_demand_forecast(spark, root).collect()
    sold = duck_for(root).execute(f"""SELECT category_en, CAST(date_trunc('week', purchased_at) AS DATE), count(*)
        FROM ({JOIN_ORDER_ITEMS_SQL}) w WHERE purchased_at IS NOT NULL GROUP BY 1, 2""").fetchall()
    units = {(category, week): n for category, week, n in sold}
    weeks = [dt.date(2023, 11, 6) + dt.timedelta(days=7 * n) for n in range(8)]
    known = {category for category, week in units if week < weeks[0]}
    assert sorted((repr(r.category_en), r.week_start) for r in rows) == sorted((repr(c), w) for c in known for w in weeks)
    assert all(r.units >= 0 for r in rows)
    error = sum((r.units - units.get((r.category_en, r.week_start), 0)) ** 2 for r in rows)
    repeated = sum((units.get((r.category_en, dt.date(2023, 10, 30)), 0) - units.get((r.category_en, r.week_start), 0)) ** 2
                   for r in rows)
    assert (error / repeated) ** 0.5 <= 0.9


def test_weeks_without_sales_count_as_zero(spark):
    rows = [("a", _at(-1)), ("a", _at(-21)), ("a", _at(-15)), (None, _at(-8)), ("a", _at(0)), ("b", _at(3)), ("a", None)]
    got = {(r.category_en, (MONDAY - r.week_start).days): r.units for r in weekly_units(_items(spark, rows), MONDAY).collect()}
    assert got == {("a", 21): 2, ("a", 14): 0, ("a", 7): 1, (None, 21): 0, (None, 14): 1, (None, 7): 0}


def test_later_sales_do_not_change_the_forecast(spark):
    past = [(category, _at(-day)) for day in range(1, 120) for category in ("a", "a", None)[:1 + day % 3]]
    later = past + [("a", _at(day)) for day in range(50)] + [("new", _at(1))]
    folder = tempfile.mkdtemp(prefix="forecast-")
    first, second = ({(r.category_en, r.week_start, round(r.units, 9)) for r in demand_forecast(_items(spark, rows), MONDAY, folder)[0].collect()}
                     for rows in (past, later))
    assert first == second and len(first) == 16


def test_short_and_empty_histories(spark):
    folder = tempfile.mkdtemp(prefix="forecast-")
    one_week, _ = demand_forecast(_items(spark, [("a", _at(-1)), ("a", _at(-2))]), MONDAY, folder)
    assert [r.units for r in one_week.collect()] == [2.0] * 8
    assert demand_forecast(_items(spark, []), MONDAY, folder)[0].count() == 0
    with pytest.raises(ValueError):
        demand_forecast(_items(spark, []), dt.date(2023, 5, 2), folder)
