"""Accounts for every landed row after treatment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def treatment_ledger(datasets: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per dataset: rows landed, exact repeats among them, rows kept by treatment, and rows removed.

    `datasets` maps a name to its landed and its treated rows. Repeats are
    compared on all columns, NULL equal to NULL. Removed rows were replaced by a
    newer version, became equal by treatment, or broke a rule. An empty dataset
    has zeros.
    """
    zero = F.lit(0).cast("bigint")
    entries = []
    for name, (landed, kept) in datasets.items():
        copies = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("_copies"))
        entries += [
            copies.agg(F.coalesce(F.sum("_copies"), zero).alias("n_landed"), F.count(F.lit(1)).alias("n_distinct"))
            .select(F.lit(name).alias("dataset"), "n_landed", "n_distinct", zero.alias("n_kept")),
            kept.agg(F.count(F.lit(1)).alias("n_kept"))
            .select(F.lit(name).alias("dataset"), zero.alias("n_landed"), zero.alias("n_distinct"), "n_kept"),
        ]
    totals = reduce(DataFrame.unionByName, entries).groupBy("dataset").agg(
        *[F.sum(c).alias(c) for c in ("n_landed", "n_distinct", "n_kept")])
    return totals.select("dataset", "n_landed", (F.col("n_landed") - F.col("n_distinct")).alias("n_repeats"), "n_kept",
                         (F.col("n_distinct") - F.col("n_kept")).alias("n_removed"))


def _sql() -> str:
    from commerce_lake.operators import treatment as t
    from commerce_lake.sources.payments import LAND_PAYMENT_RECORDS_SQL
    kept = {"shop_orders": t.CLEAN_ORDERS_SQL, "order_lines": t.CLEAN_ORDER_LINES_SQL,
            "payment_records": LAND_PAYMENT_RECORDS_SQL, "reviews": t.CLEAN_REVIEWS_SQL, "buyers": t.CLEAN_BUYERS_SQL,
            "merchants": t.CLEAN_MERCHANTS_SQL, "products": t.CLEAN_PRODUCTS_SQL, "geo_points": t.CLEAN_GEO_POINTS_SQL}
    counts = " UNION ALL ".join(
        f"""SELECT '{name}' AS dataset, (SELECT count(*) FROM {name}) AS n_landed,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) d) AS n_distinct, (SELECT count(*) FROM ({sql}) k) AS n_kept"""
        for name, sql in kept.items())
    return f"""SELECT dataset, n_landed, n_landed - n_distinct AS n_repeats, n_kept, n_distinct - n_kept AS n_removed
FROM ({counts}) c"""


# Reference SQL (DuckDB) over the raw tables as views.
TREATMENT_LEDGER_SQL = _sql()
