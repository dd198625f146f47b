"""Reports without exact SQL: approximate sketches, baskets, models, fuzzy names, rankings."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.sql import functions as F

from commerce_lake.operators import approx, baskets, fuzzy, models
from commerce_lake.operators.ordering import ranked_running_sum
from commerce_lake.plans import jobs
from commerce_lake.plans.inputs import Inputs
from comparison import data_root


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= (q + slack) * n and at_or_below >= (q - slack) * n


def test_approx_distinct_buyers_within_bounds(spark):
    root = data_root("sf0.01")
    est = {r.order_month: r.est_buyers for r in jobs.approx_distinct_buyers_by_month(spark, root).collect()}
    sold = Inputs(spark, root).sold.where(F.col("buyer_uid").isNotNull() & F.col("order_month").isNotNull())
    exact = {r.order_month: r.n for r in sold.groupBy("order_month")
             .agg(F.count_distinct("buyer_uid").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] + 2 for m in exact)


def test_approx_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    ext = Inputs(spark, root).extract.where(F.col("delivery_status").isin("on_time", "late")
                                            & F.col("buyer_state").isNotNull())
    values = {}
    for r in ext.select("buyer_state", "lead_days").collect():
        values.setdefault(r.buyer_state, []).append(r.lead_days)
    for r in jobs.approx_delivery_quantiles_by_state(spark, root).collect():
        vals = values[r.buyer_state]
        assert r.n_lines == len(vals)
        assert _rank_ok(vals, r.p50_days, 0.5) and _rank_ok(vals, r.p90_days, 0.9)
    sold = Inputs(spark, root).sold.where(F.col("price").isNotNull() & F.col("category_en").isNotNull())
    prices = {}
    for r in sold.select("category_en", "price").collect():
        prices.setdefault(r.category_en, []).append(float(r.price))
    for r in jobs.approx_price_quantiles_by_category(spark, root).collect():
        vals = prices[r.category_en]
        assert all(_rank_ok(vals, v, q) for v, q in ((r.p25, .25), (r.p50, .5), (r.p75, .75)))


def test_heavy_hitter_sellers(spark):
    root = data_root("sf0.01")
    sold = Inputs(spark, root).sold
    n = sold.count()
    exact = {r.seller_id: r.c for r in sold.groupBy("seller_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.seller_id: r.est_lines for r in jobs.approx_top_sellers(spark, root).collect()}
    assert all(s in got for s, c in exact.items() if c >= 0.01 * n)
    assert all(exact[s] >= 0.005 * n and abs(got[s] - exact[s]) <= 0.001 * n for s in got)


def test_frequent_category_sets_match_brute_force(spark):
    root = data_root("sf0.01")
    got = {tuple(r["items"]): (r["size"], r["n_buyers"])
           for r in jobs.frequent_category_sets(spark, root).collect()}
    b = baskets.category_baskets(Inputs(spark, root).sold).collect()
    sets = [frozenset(r["items"]) for r in b]
    min_count = max(2, math.ceil(0.001 * len(sets)))
    counts = {}
    for s in sets:
        for k in range(1, len(s) + 1):
            for combo in itertools.combinations(sorted(s), k):
                counts[combo] = counts.get(combo, 0) + 1
    want = {c: (len(c), n) for c, n in counts.items() if n >= min_count}
    assert got == want


def test_product_pairs_split_big_orders_without_changing_pairs(spark):
    # Made-up orders: one big order of 40 products and a few small ones.
    rows = [(1, f"p{i:02d}") for i in range(40)] + [(2, "p01"), (2, "p02"), (3, "p01"), (3, "p02"),
                                                   (3, "p03"), (4, "p03"), (4, "p39"), (4, "p39")]
    sold = spark.createDataFrame(rows, "order_id bigint, product_id string")
    plain = baskets.product_pairs(sold)
    split = baskets.product_pairs(sold, big_order=10, buckets=4)
    brute = {}
    orders = {}
    for o, p in rows:
        orders.setdefault(o, set()).add(p)
    for ps in orders.values():
        for a, b in itertools.combinations(sorted(ps), 2):
            brute[(a, b)] = brute.get((a, b), 0) + 1
    want = {k: v for k, v in brute.items() if v >= 2}
    assert {(r.product_a, r.product_b): r.n_orders for r in plain.collect()} == want
    assert {(r.product_a, r.product_b): r.n_orders for r in split.collect()} == want


def test_buyer_segments_obey_kmeans_laws(spark):
    out = jobs.buyer_segments_kmeans(spark, data_root("sf0.01"))
    feats = {r.buyer_uid: (r.z1, r.z2, r.z3) for r in
             models.rfm_features(jobs.buyers.buyer_rfm(Inputs(spark, data_root("sf0.01")).sold)).collect()}
    rows = out.collect()
    centres = {r.segment: (r.c1, r.c2, r.c3) for r in rows}
    assert sorted(centres) == [0, 1, 2, 3, 4]
    members = {}
    for r in rows:
        f = feats[r.buyer_uid]
        d = {s: sum((a - b) ** 2 for a, b in zip(f, c)) for s, c in centres.items()}
        assert d[r.segment] <= min(d.values()) + 1e-9
        members.setdefault(r.segment, []).append(f)
    for s, fs in members.items():
        mean = [sum(x[i] for x in fs) / len(fs) for i in range(3)]
        assert all(abs(m - c) < 1e-6 for m, c in zip(mean, centres[s]))


def test_every_segment_has_members_however_centres_start(spark):
    # Made-up features: four groups of buyers, and centres of which all but one start far from everyone.
    rows = [(f"b{i}", float(i % 4 * 10) + i / 1000, 0.0, float(i % 2)) for i in range(80)]
    z = spark.createDataFrame(rows, "buyer_uid string, z1 double, z2 double, z3 double")
    centres = models.stable_centres(z, [(0.0, 0.0, 0.0)] + [(1e6 + i, 0.0, 0.0) for i in range(4)], 5)
    nearest = [min(range(5), key=lambda c: sum((a - b) ** 2 for a, b in zip(row[1:], centres[c]))) for row in rows]
    assert len(centres) == 5 and set(nearest) == {0, 1, 2, 3, 4}
    same = models.stable_centres(z.select("buyer_uid", *[(F.col(c) * 0).alias(c) for c in ("z1", "z2", "z3")]), centres, 5)
    assert same == [(0.0, 0.0, 0.0)]


def test_days_before_the_reference_day_count_as_none(spark):
    rfm = spark.createDataFrame([("a", -3, 1, 5.0), ("b", 0, 1, -7.0), ("c", 9, 2, 0.0)],
                                "buyer_uid string, recency_days int, frequency int, monetary double")
    a, b, _ = sorted(models.rfm_features(rfm).collect())
    assert a.z1 == b.z1 and None not in (*a, *b)


def test_review_classifier_quality(spark):
    root = data_root("sf0.01")
    scored = jobs.review_positive_classifier(spark, root)
    labels = {(r.review_id, r.order_id): r.label for r in
              models.review_training_rows(Inputs(spark, root).reviews).where("is_test").collect()}
    rows = scored.collect()
    assert {(r.review_id, r.order_id) for r in rows} == set(labels)
    acc = sum((r.p_positive >= 0.5) == bool(labels[(r.review_id, r.order_id)]) for r in rows) / len(rows)
    pos = [r.p_positive for r in rows if labels[(r.review_id, r.order_id)] == 1.0]
    neg = [r.p_positive for r in rows if labels[(r.review_id, r.order_id)] == 0.0]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert acc >= 0.85 and auc >= 0.85


def test_delivery_regression_beats_the_mean(spark):
    root = data_root("sf0.01")
    preds = {r.order_id: r.predicted_days for r in jobs.delivery_days_regression(spark, root).collect()}
    metrics = {r.metric: r.value for r in
               spark.read.parquet(f"{jobs._model_folder(spark, 'delivery_days_regression')}/metrics").collect()}
    assert all(o % 5 == 0 for o in preds)
    assert metrics["test_mae"] <= 0.85 * metrics["baseline_mae"]


def test_fuzzy_city_match_groups_variants(spark):
    # Made-up place rows: spelling variants of two cities, plus a different city.
    rows = [("São Paulo", "SP")] * 5 + [("sao paolo", "SP"), ("SAO  PAULO", "SP"), ("Sao-Paulo", "SP"),
                                        ("Santos", "SP"), ("Sao Paulo", "RJ"), ("Guarulhos", "SP"),
                                        ("Guarulos", "SP")] + [("Guarulhos", "SP")] * 3
    df = spark.createDataFrame(rows, "city string, state string")
    out = {(r.state, r.spelling): r.city for r in fuzzy.city_name_fuzzy_match(df).collect()}
    assert out[("SP", "sao paolo")] == "sao paulo"
    assert out[("SP", "sao-paulo")] == "sao paulo"
    assert out[("SP", "guarulos")] == "guarulhos"
    assert out[("SP", "santos")] == "santos"
    assert out[("RJ", "sao paulo")] == "sao paulo"


def test_ranked_running_sum_matches_sorted_python(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int")
    out = ranked_running_sum(df, [F.col("v").desc(), F.col("k").asc()], "v").collect()
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    running = list(itertools.accumulate(v for _, v in expect))
    got = sorted((r["rank"], r.k, r.cum, r.total) for r in out)
    assert got == [(i + 1, k, running[i], running[-1]) for i, (k, _) in enumerate(expect)]


def test_previous_in_order_matches_a_window_lag_with_a_hot_group(spark):
    from pyspark.sql import Window

    from commerce_lake.operators.ordering import previous_in_order

    rnd = random.Random(3)
    # One group holds most rows, so it spans several range partitions.
    rows = [(0, i, f"s{rnd.randint(0, 3)}") for i in range(600)]
    rows += [(g, i, f"s{rnd.randint(0, 3)}") for g in range(1, 40) for i in range(rnd.randint(1, 4))]
    df = spark.createDataFrame(rows, "g int, t int, s string")
    got = previous_in_order(df, "g", [F.col("t").asc()], "s", "prev", num_partitions=16)
    want = df.withColumn("prev", F.lag("s").over(Window.partitionBy("g").orderBy("t")))
    assert sorted(tuple(r) for r in got.select("g", "t", "s", "prev").collect()) == \
        sorted(tuple(r) for r in want.collect())
    # More partitions than distinct sort keys leaves some partitions empty.
    few = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "g int, t int, s string")
    out = {(r.g, r.t): r.prev for r in previous_in_order(few, "g", [F.col("t").asc()], "s", "prev",
                                                          num_partitions=32).collect()}
    assert out == {(1, 1): None, (1, 2): "a", (2, 1): None}
