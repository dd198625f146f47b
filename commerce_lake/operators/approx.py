"""Approximate reports built on Spark's sketch aggregates.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna
summaries; both merge partial sketches map-side, so a group of any size costs
one small sketch per task. Heavy hitters are counted exactly: a keyed count
with map-side combine is already a single pass and needs no sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of percentile_approx: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Share of all sold lines a seller must hold to be reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_buyers_by_month(sold: DataFrame) -> DataFrame:
    """Estimated distinct buyers per purchase month."""
    return (sold.where(F.col("buyer_uid").isNotNull() & F.col("order_month").isNotNull())
            .groupBy("order_month")
            .agg(F.approx_count_distinct("buyer_uid", DISTINCT_RSD).alias("est_buyers")))


def approx_delivery_quantiles_by_state(extract: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of days to delivery per buyer state."""
    q = F.percentile_approx("lead_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (extract.where(F.col("delivery_status").isin("on_time", "late") & F.col("buyer_state").isNotNull())
            .groupBy("buyer_state")
            .agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
            .select("buyer_state", "n_lines", F.col("_q")[0].cast("int").alias("p50_days"),
                    F.col("_q")[1].cast("int").alias("p90_days")))


def approx_price_quantiles_by_category(sold: DataFrame) -> DataFrame:
    """Approximate quartiles of unit price per English category."""
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (sold.where(F.col("price").isNotNull() & F.col("category_en").isNotNull())
            .groupBy("category_en")
            .agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
            .select("category_en", "n_lines", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def seller_line_counts(sold: DataFrame) -> DataFrame:
    """Lines per seller, combined map-side before the shuffle."""
    return sold.groupBy("seller_id").agg(F.count(F.lit(1)).alias("est_lines"))


def approx_top_sellers(sold: DataFrame, total_lines: int, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Sellers holding at least `share` of all `total_lines` sold lines."""
    return seller_line_counts(sold).where(F.col("est_lines") >= F.lit(share * total_lines))
