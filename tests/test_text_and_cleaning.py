"""Text normalisation and the generic treatment operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from commerce_lake.functions.text import collapse_whitespace, normalise_city, normalise_state, pad_zip, strip_accents
from commerce_lake.operators.cleaning import (
    CleaningRules, cast_columns, clean_table, deduplicate, handle_nulls, normalize_text, time_slice,
    winner_per_key)


def test_city_normalisation_ignores_case_accents_and_space(spark):
    decomposed = unicodedata.normalize("NFD", "São João")
    rows = [("  SÃO\tJOÃO \r\n",), ("sao joao",), (decomposed,), ("São  João",), ("   ",), (None,)]
    out = [r[0] for r in spark.createDataFrame(rows, "c string")
           .select(normalise_city(F.col("c"))).collect()]
    assert out == ["sao joao"] * 4 + [None, None]


def test_state_zip_and_status_helpers(spark):
    df = spark.createDataFrame([(" qm", "1234", "  delivered\t"), ("RV\t", "01234", None)],
                               "s string, z string, t string")
    out = df.select(normalise_state(F.col("s")), pad_zip(F.col("z")), collapse_whitespace(F.col("t"))).collect()
    assert [tuple(r) for r in out] == [("QM", "01234", "delivered"), ("RV", "01234", None)]


def test_time_slice_is_half_open_and_drops_nulls(spark):
    ts = dt.datetime
    rows = [(1, ts(2022, 1, 1)), (2, ts(2022, 6, 30, 23, 59, 59)), (3, ts(2022, 7, 1)),
            (4, None), (5, ts(2021, 12, 31, 23, 59, 59))]
    df = spark.createDataFrame(rows, "id int, t timestamp_ntz")
    got = sorted(r.id for r in time_slice(df, "t", "2022-01-01 00:00:00", "2022-07-01 00:00:00").collect())
    assert got == [1, 2]
    assert sorted(r.id for r in time_slice(df, "t", None, "2022-01-01 00:00:00").collect()) == [5]
    # Adjacent slices never overlap and together make their union.
    a = {r.id for r in time_slice(df, "t", "2021-01-01 00:00:00", "2022-03-01 00:00:00").collect()}
    b = {r.id for r in time_slice(df, "t", "2022-03-01 00:00:00", "2023-01-01 00:00:00").collect()}
    u = {r.id for r in time_slice(df, "t", "2021-01-01 00:00:00", "2023-01-01 00:00:00").collect()}
    assert not a & b and a | b == u


def test_cast_columns_turns_bad_values_into_null(spark):
    df = spark.createDataFrame([("12.50", "2024-02-30 00:00:00", "31/12/2023"),
                                ("n/a", "2024-02-28 10:00:00", "bad"),
                                ("99999999999999999999.99", None, "01/01/2024")],
                               "price string, at string, day string")
    out = cast_columns(df, {"price": "decimal(18,2)", "at": "timestamp_ntz", "day": "timestamp_ntz"},
                       formats={"day": "dd/MM/yyyy"}).collect()
    assert [r.price for r in out] == [__import__("decimal").Decimal("12.50"), None, None]
    assert out[0].at is None and out[1].at == dt.datetime(2024, 2, 28, 10)
    assert out[0].day == dt.datetime(2023, 12, 31) and out[1].day is None


def test_handle_nulls_drops_then_fills(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (3, "y")], "k int, p string")
    out = sorted(tuple(r) for r in handle_nulls(df, ["k"], {"p": "UNKNOWN"}).collect())
    assert out == [(1, "UNKNOWN"), (3, "y")]


def test_deduplicate_matches_a_sorted_pick(spark):
    import random as _r

    rnd = _r.Random(5)
    rows = [(rnd.randint(0, 5), rnd.choice([None, 1, 2, 3]), rnd.choice([None, "a", "b"]), rnd.choice([None, 7, 8]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, v int, x string, y int")
    got = {r.k: tuple(r) for r in deduplicate(df, ["k"], "v").collect()}

    def sort_key(row):
        _, v, x, y = row
        return ((v is None, -(v or 0)), (x is None, x or ""), (y is None, y or 0))

    want = {}
    for row in sorted(rows, key=sort_key):
        want.setdefault(row[0], row)
    assert got == want


def test_deduplicate_keeps_latest_and_is_stable_under_repartition(spark):
    rows = [(1, 2, "b"), (1, 2, "a"), (1, None, "z"), (2, 1, "q"), (2, 1, "q")]
    df = spark.createDataFrame(rows, "k int, v int, x string")
    want = sorted(tuple(r) for r in deduplicate(df, ["k"], "v").collect())
    assert want == [(1, 2, "a"), (2, 1, "q")]
    again = sorted(tuple(r) for r in deduplicate(df.repartition(5), ["k"], "v").collect())
    assert again == want
    assert deduplicate(df).count() == 4


def test_winner_per_key_matches_a_sort(spark):
    rows = [(k % 7, k % 5, f"s{k % 3}") for k in range(200)]
    df = spark.createDataFrame(rows, "k int, a int, s string")
    got = {r.k: (r.a, r.s) for r in winner_per_key(df, ["k"], [F.col("a"), F.col("s")], "max").collect()}
    expect = {}
    for k, a, s in rows:
        expect[k] = max(expect.get(k, (a, s)), (a, s))
    assert got == expect


def test_clean_table_normalises_casts_requires_and_dedupes(spark):
    rows = [("1", "  open\t", "10.5", "1"), ("1", "OPEN", "10.5", "2"), ("2", "x", "n/a", "1"),
            (None, "y", "1", "1"), ("3", "   ", "2", "1")]
    df = spark.createDataFrame(rows, "id string, status string, price string, version string")
    rules = CleaningRules(text=["status"], text_case="upper",
                          types={"id": "bigint", "price": "decimal(18,2)", "version": "int"},
                          required=["id"], defaults={"status": "UNKNOWN"}, keys=["id"], latest_by="version")
    out = {r.id: (r.status, r.price, r.version) for r in clean_table(df, rules).collect()}
    assert set(out) == {1, 2, 3}
    assert out[1][0] == "OPEN" and out[1][2] == 2
    assert out[2][1] is None and out[3][0] == "UNKNOWN"


def test_normalize_text_maps_blank_to_null(spark):
    df = spark.createDataFrame([(" a  b ",), ("\t\n",)], "t string")
    assert [r.t for r in normalize_text(df, ["t"], "lower").collect()] == ["a b", None]


def test_time_helpers_ignore_the_session_time_zone(spark):
    from commerce_lake.functions.time import as_instant, as_wall_clock, epoch_micros, hours_between

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Wall-clock times inside a daylight-saving gap and overlap, and before 1970.
        rows = [(dt.datetime(2023, 3, 12, 2, 30, 0, 123456),), (dt.datetime(2023, 11, 5, 1, 30),),
                (dt.datetime(1969, 12, 31, 23, 0),)]
        df = spark.createDataFrame(rows, "ts timestamp_ntz")
        out = df.select("ts", epoch_micros(F.col("ts")).alias("m"),
                        as_wall_clock(as_instant(F.col("ts"))).alias("back")).collect()
        for r in out:
            assert r.m == (r.ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
            assert r.back == r.ts
        span = df.select(hours_between(F.lit("2023-03-12 01:00:00").cast("timestamp_ntz"),
                                       F.lit("2023-03-12 04:00:00").cast("timestamp_ntz"))).first()[0]
        assert span == 3.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_cast_columns_parses_wall_clock_times_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 2023-03-12 does not exist in New York (daylight-saving gap).
        df = spark.createDataFrame([("12/03/2023 02:30",), ("nonsense",)], "t string")
        out = [r.t for r in cast_columns(df, {"t": "timestamp_ntz"}, formats={"t": "dd/MM/yyyy HH:mm"}).collect()]
        assert out == [dt.datetime(2023, 3, 12, 2, 30), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_accents_of_all_scripts_are_removed(spark):
    texts = ["йод", "άλφα", "São", "\u1e09", "\U0001109a", "한글", "が"]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select(strip_accents(F.col("text"))).collect()
    assert [row[0] for row in found] == ["иод", "αλφα", "Sao", "c", "\U00011099", "한글", "か"]
