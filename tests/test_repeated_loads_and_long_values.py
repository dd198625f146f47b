"""Loads that run twice a day, very long fields and missing keys, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from commerce_lake.functions.text import pad_zip
from commerce_lake.operators.cleaning import deduplicate
from commerce_lake.operators.joins import sold_lines
from commerce_lake.operators.treatment import LINE_COLUMNS, clean_merchants
from commerce_lake.plans import incremental
from commerce_lake.sources.lake import read_landing
from commerce_lake.sources.payments import parse_records


def _line(order_id: int, landed: dt.datetime) -> dict:
    return {"order_id": order_id, "line_no": 1, "product_id": "p", "seller_id": "s", "ship_limit_at": landed,
            "price": None, "freight": None, "ingested_at": landed}


def _lines(spark, *rows: dict):
    types = "order_id long, line_no int, product_id string, seller_id string, ship_limit_at timestamp_ntz, " \
            "price decimal(12,2), freight decimal(12,2), ingested_at timestamp_ntz"
    return spark.createDataFrame([tuple(row[c] for c in LINE_COLUMNS) for row in rows],
                                 ", ".join(next(t for t in types.split(", ") if t.startswith(c)) for c in LINE_COLUMNS))


MORNING = [_line(1, dt.datetime(2024, 1, 1, 5)), _line(2, dt.datetime(2024, 1, 2, 5))]
#: The first of these lands on a day that has a later one already, the second on the latest day.
EVENING = [_line(3, dt.datetime(2024, 1, 1, 19)), _line(4, dt.datetime(2024, 1, 2, 19)), _line(4, dt.datetime(2024, 1, 2, 19))]


@pytest.mark.parametrize("given", ["everything", "only what is new"])
def test_a_later_run_loads_what_has_landed_since_on_any_day(spark, given):
    folder = tempfile.mkdtemp(prefix="twice-")
    target, log = f"{folder}/lines", f"{folder}/commits"
    first = incremental.incremental_line_load(spark, _lines(spark, *MORNING), target, log)
    assert {row.order_id for row in first.collect()} == {1, 2}
    later = _lines(spark, *([*MORNING, *EVENING] if given == "everything" else EVENING))
    assert incremental.load_landed(spark, later, target, log) == 3
    assert [row.order_id for row in incremental.current_lines(spark, target, log).orderBy("order_id").collect()] == [1, 2, 3, 4]
    # Nothing is loaded twice, in whichever parts it comes.
    for again in (MORNING, EVENING, [*MORNING, *EVENING], EVENING[:1]):
        assert incremental.load_landed(spark, _lines(spark, *again), target, log) == 0
    days = [(commit.day, commit.rows) for commit in incremental.commits_of(spark, log)]
    assert sorted(days) == [("2024-01-01", 1), ("2024-01-01", 1), ("2024-01-02", 1), ("2024-01-02", 2)]


def test_loading_nothing_gives_an_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="nothing-")
    assert incremental.incremental_line_load(spark, _lines(spark), f"{folder}/lines", f"{folder}/commits").count() == 0


def test_zip_codes_are_padded_but_never_cut(spark):
    df = spark.createDataFrame([("1310",), (" 01310100 ",), ("",), (None,)], "zip string")
    assert [row[0] for row in df.select(pad_zip(F.col("zip"))).collect()] == ["01310", "01310100", "00000", None]


def test_rows_without_a_key_survive_deduplication(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), (7, 1, "c")], "id int, at int, value string")
    kept = deduplicate(df, ["id"], latest_by="at").collect()
    assert {tuple(row) for row in kept} == {(None, 2, "b"), (7, 1, "c")}


def test_orders_without_a_status_count_as_sold(spark):
    df = spark.createDataFrame([(1, None), (2, "canceled"), (3, "shipped")], "order_id int, order_status string")
    assert {row.order_id for row in sold_lines(df).collect()} == {1, 3}


def test_payment_fields_of_any_length_are_parsed_or_rejected(spark):
    long = "x" * 100_000
    records = spark.createDataFrame(
        [("f", 2, f'1,1,"{long}",1,2.50'), ("f", 3, f'1,1,"{long},1,2.50')], "file string, row_no int, record string")
    good, bad = parse_records(records).orderBy("row_no").collect()
    assert (good.kind, good.payment_type, str(good.payment_value)) == ("good", long, "2.50")
    assert bad.kind == "bad"


def test_a_malformed_record_fails_even_when_its_columns_are_not_needed(spark):
    folder = tempfile.mkdtemp(prefix="malformed-")
    with open(f"{folder}/a.csv", "w") as file:
        file.write("a,b,c\n1,2,3\n4,5\n")
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read_landing(spark, folder, ["a", "b", "c"]).select("a").collect()


def test_a_hot_seller_is_split_when_sellers_are_looked_up(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        lines = spark.range(0, 60_000, 1, 8).select("id", F.when(F.col("id") % 10 < 6, "hot").otherwise(
            F.col("id").cast("string")).alias("seller_id"))
        merchants = spark.range(0, 60_000, 1, 4).select(
            F.when(F.col("id") == 0, "hot").otherwise(F.col("id").cast("string")).alias("seller_id"),
            F.lit("1").alias("zip_prefix"), F.lit("x").alias("city"), F.lit("sp").alias("state"))
        joined = lines.join(clean_merchants(merchants), "seller_id", "left")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
