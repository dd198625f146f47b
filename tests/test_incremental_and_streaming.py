"""Restartable loads and streams end in the same tables as the batch treatment stage."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from commerce_lake.operators import treatment
from commerce_lake.plans import incremental
from commerce_lake.sources.tables import read_table
from commerce_lake.streaming import lines_reviews, orders
from comparison import data_root, rows_equal


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _same(a, b):
    ok, msg = rows_equal(_rows(a), _rows(b.select(*a.columns)))
    assert ok, msg


def test_upsert_by_day_survives_stop_restart_and_rerun(spark):
    raw = read_table(spark, data_root("sf0.001"), "shop_orders")
    folder = tempfile.mkdtemp(prefix="upsert-")
    target, log = f"{folder}/orders", f"{folder}/commits"
    # Stop after a few days, as an operator would, then resume.
    incremental.upsert_order_snapshots(spark, raw, target, log, stop_after=30)
    days = [commit.day for commit in incremental.commits_of(spark, log)]
    expected = sorted(str(row[0]) for row in raw.select(F.to_date("ingested_at")).distinct().collect())
    assert days == expected[:30]
    early = raw.where(F.to_date("ingested_at").cast("string") <= days[-1])
    _same(incremental.current_orders(spark, target, log), treatment.clean_orders(early))
    final = incremental.upsert_order_snapshots(spark, raw, target, log)
    _same(final, treatment.clean_orders(raw))
    assert [commit.day for commit in incremental.commits_of(spark, log)] == expected
    # Re-running loads nothing, whether it is given everything or one day.
    assert incremental.load_landed(spark, raw, target, log) == 0
    assert incremental.load_landed(spark, early, target, log) == 0
    _same(incremental.current_orders(spark, target, log), treatment.clean_orders(raw))


def test_incremental_line_load_equals_clean_lines(spark):
    raw = read_table(spark, data_root("sf0.001"), "order_lines")
    folder = tempfile.mkdtemp(prefix="lines-")
    out = incremental.incremental_line_load(spark, raw, f"{folder}/lines", f"{folder}/commits")
    _same(out, treatment.clean_order_lines(raw))


def _land(spark, df, ts_col, path):
    quarter = F.year(ts_col) * 10 + F.quarter(ts_col)
    qs = sorted(r[0] for r in df.select(quarter).distinct().collect() if r[0] is not None)
    for q in qs:
        df.where(quarter == q).coalesce(1).write.parquet(f"{path}/q={q}")
    return qs


def test_stream_status_counts_resume_after_stop(spark):
    raw = read_table(spark, data_root("sf0.001"), "shop_orders")
    folder = tempfile.mkdtemp(prefix="stream-status-")
    landing, ck, result = f"{folder}/landing", f"{folder}/ck", f"{folder}/result"
    quarter = F.year("ingested_at") * 10 + F.quarter("ingested_at")
    qs = sorted(r[0] for r in raw.select(quarter).distinct().collect())
    half = qs[: len(qs) // 2]
    for q in half:
        raw.where(quarter == q).coalesce(1).write.parquet(f"{landing}/q={q}")
    orders.stream_status_counts(spark, landing, ck, result, 2)
    for q in qs[len(qs) // 2:]:
        raw.where(quarter == q).coalesce(1).write.parquet(f"{landing}/q={q}")
    # A second run over the same checkpoint continues with the new files only.
    out = orders.stream_status_counts(spark, landing, ck, result, 2)
    expect = treatment.clean_orders(raw).groupBy("order_status").agg(F.count(F.lit(1)).alias("n_orders"))
    _same(out, expect)


def test_stream_upsert_and_dedupe_match_batch(spark):
    root = data_root("sf0.001")
    so, ol = read_table(spark, root, "shop_orders"), read_table(spark, root, "order_lines")
    folder = tempfile.mkdtemp(prefix="stream-")
    _land(spark, so, "ingested_at", f"{folder}/orders")
    _land(spark, ol, "ingested_at", f"{folder}/lines")
    up = orders.stream_upsert_orders(spark, f"{folder}/orders", f"{folder}/ck1", f"{folder}/t", 3)
    _same(up, treatment.clean_orders(so))
    dd = lines_reviews.stream_dedupe_lines(spark, f"{folder}/lines", f"{folder}/ck2", f"{folder}/d", 3)
    _same(dd, ol.distinct())
    # Landed in ingestion order, a bounded de-duplication state gives the same rows.
    bounded = lines_reviews.stream_dedupe_lines(spark, f"{folder}/lines", f"{folder}/ck3", f"{folder}/d2", 1,
                                                state_horizon="400 days")
    _same(bounded, ol.distinct())


def test_stream_hourly_and_daily_counts(spark):
    root = data_root("sf0.001")
    so, rv = read_table(spark, root, "shop_orders"), read_table(spark, root, "reviews")
    folder = tempfile.mkdtemp(prefix="stream-")
    _land(spark, so, "ingested_at", f"{folder}/orders")
    _land(spark, rv, "created_at", f"{folder}/reviews")
    hourly = orders.stream_hourly_order_counts(spark, f"{folder}/orders", f"{folder}/ck1", f"{folder}/h", 5)
    p = treatment.normalise_orders(so).where(F.col("purchased_at").isNotNull())
    expect = (p.groupBy(F.date_trunc("hour", "purchased_at").cast("timestamp_ntz").alias("window_start"))
              .agg(F.count_distinct("order_id").alias("n_orders")))
    _same(hourly, expect)
    daily = lines_reviews.stream_daily_review_scores(spark, f"{folder}/reviews", f"{folder}/ck2",
                                                     f"{folder}/r", 5)
    c = treatment.clean_reviews(rv).where(F.col("score").isNotNull())
    expect = c.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("score").alias("avg_score"))
    _same(daily, expect)
    late = orders.stream_late_order_drop(spark, f"{folder}/orders", f"{folder}/ck3", f"{folder}/l", 1)
    # Dropping late snapshots can only lower a window's count.
    joined = late.join(hourly.withColumnRenamed("n_orders", "all"), "window_start", "left")
    assert joined.where(F.col("all").isNull() | (F.col("n_orders") > F.col("all"))).count() == 0


def test_compacted_table_keeps_content_and_takes_later_days(spark):
    from commerce_lake.plans.merge import compact_keyed, merge_units, read_current

    raw = read_table(spark, data_root("sf0.001"), "shop_orders")
    folder = tempfile.mkdtemp(prefix="compact-")
    norm = treatment.normalise_orders(raw)
    days = sorted(row[0] for row in raw.select(F.to_date("ingested_at")).distinct().collect())
    half = days[len(days) // 2]
    early = norm.where(F.to_date("ingested_at") <= F.lit(half))
    late = norm.where(F.to_date("ingested_at") > F.lit(half))
    merge_units(early, f"{folder}/t", ["order_id"], treatment.snapshot_order(), "min",
                F.to_date("ingested_at"))
    compact = compact_keyed(spark, f"{folder}/t", f"{folder}/c", ["order_id"],
                            treatment.snapshot_order(), "min")
    _same(compact, treatment.clean_orders(raw.where(F.to_date("ingested_at") <= F.lit(half))))
    assert spark.read.parquet(f"{folder}/c").select("load_unit").distinct().count() == 1
    # Later days, and a re-run of an early day, merge into the compacted table as before.
    merge_units(late, f"{folder}/c", ["order_id"], treatment.snapshot_order(), "min",
                F.to_date("ingested_at"))
    merge_units(early.where(F.to_date("ingested_at") == F.lit(days[0])), f"{folder}/c", ["order_id"],
                treatment.snapshot_order(), "min", F.to_date("ingested_at"))
    _same(read_current(spark, f"{folder}/c", ["order_id"], treatment.snapshot_order(), "min"), treatment.clean_orders(raw))


def test_committed_rows_are_found_without_an_exchange(spark, capsys):
    folder = tempfile.mkdtemp(prefix="committed-")
    landed = spark.range(50).select("id", F.expr("timestamp_ntz'2023-01-01 00:00:00'").alias("ingested_at"))
    assert incremental.load_landed(spark, landed, f"{folder}/t", f"{folder}/log") == 50
    rows = incremental.committed_rows(spark, f"{folder}/t", incremental.commits_of(spark, f"{folder}/log"), landed.schema)
    assert rows.count() == 50
    capsys.readouterr()
    rows.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
