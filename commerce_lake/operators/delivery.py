"""Delivery outputs: the courier extract and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.functions.geo import haversine_km
from commerce_lake.functions.lifecycle import UNSOLD_STATUSES
from commerce_lake.functions.time import day_diff
from commerce_lake.operators.joins import JOIN_ORDER_ITEMS_SQL
from commerce_lake.operators.treatment import CLEAN_BUYERS_SQL, CLEAN_ORDERS_SQL
from commerce_lake.session import checkpointed

EXTRACT_COLUMNS = ["order_id", "line_no", "seller_id", "seller_state", "buyer_state", "order_month",
                   "purchased_at", "delivered_at", "estimated_at", "lead_days", "delay_days",
                   "delivery_status"]

DELIVERED_STATUSES = ("on_time", "late")

# Width of the distance bands, in km.
DISTANCE_BAND_KM = 250


def delivery_status(wide: DataFrame, sla_days: int | None = None) -> F.Column:
    """First match wins: canceled, pending, invalid, on_time, late.

    A line is on time when it arrived by the promised date, or, with
    `sla_days`, within that many calendar days of the purchase.
    """
    purchased, delivered = F.col("purchased_at"), F.col("delivered_at")
    carrier = F.col("carrier_at")
    on_time = F.col("delay_days") <= 0 if sla_days is None else F.col("lead_days") <= sla_days
    return (F.when(F.col("order_status").isin(*UNSOLD_STATUSES), "canceled")
            .when(delivered.isNull() | purchased.isNull(), "pending")
            .when((delivered < purchased) | (carrier.isNotNull() & (carrier > delivered)), "invalid")
            .when(on_time, "on_time")
            .otherwise("late"))


def delivery_extract(wide: DataFrame, keep: tuple[str, ...] = (), sla_days: int | None = None) -> DataFrame:
    """Per order line: days to delivery, days against the promise and a delivery status.

    `keep` carries extra wide-table columns along, so a report that needs
    them reads the wide plan once instead of joining the extract back to it.
    `sla_days` judges punctuality by a fixed service level instead of the
    promised date.
    """
    df = wide.withColumns({
        "lead_days": day_diff(F.col("purchased_at"), F.col("delivered_at")),
        "delay_days": day_diff(F.col("estimated_at"), F.col("delivered_at")),
    })
    return df.withColumn("delivery_status", delivery_status(df, sla_days)).select(*EXTRACT_COLUMNS, *keep)


def _delivered(extract: DataFrame) -> DataFrame:
    return extract.where(F.col("delivery_status").isin(*DELIVERED_STATUSES))


def _count_status(name: str) -> F.Column:
    return F.count_if(F.col("delivery_status") == name).cast("bigint")


def delivery_route_summary(extract: DataFrame,
                           by: tuple[str, ...] = ("seller_state", "buyer_state")) -> DataFrame:
    """Delivery performance per route (or any other grouping `by`); NULL is its own group."""
    delivered = F.col("delivery_status").isin(*DELIVERED_STATUSES)
    n_on_time, n_late = _count_status("on_time"), _count_status("late")
    return (extract.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_lines"), n_on_time.alias("n_on_time"),
                 n_late.alias("n_late"), _count_status("pending").alias("n_pending"),
                 _count_status("invalid").alias("n_invalid"),
                 _count_status("canceled").alias("n_canceled"),
                 F.avg(F.when(delivered, F.col("lead_days"))).alias("avg_lead_days"))
            .withColumn("late_rate",
                        F.try_divide(F.col("n_late").cast("double"), F.col("n_on_time") + F.col("n_late"))))


def late_rate_by_state_month(extract: DataFrame) -> DataFrame:
    """Share of delivered lines that came after the promised date, per buyer state and month."""
    return (_delivered(extract).where(F.col("order_month").isNotNull())
            .groupBy("buyer_state", "order_month")
            .agg(F.count(F.lit(1)).alias("n_delivered"), _count_status("late").alias("n_late"),
                 F.avg("delay_days").alias("avg_delay_days"))
            .select("buyer_state", "order_month", "n_delivered", "n_late",
                    (F.col("n_late") / F.col("n_delivered")).alias("late_rate"), "avg_delay_days"))


def with_distance(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add distance_km between the centroids of seller_zip and buyer_zip.

    Centroids hold one row per zip prefix, so both lookups keep one row per
    input row. A zip without a centroid gives NULL.
    """
    c = centroids.select("zip_prefix", "lat", "lng")
    s = c.select(F.col("zip_prefix").alias("seller_zip"), F.col("lat").alias("_s_lat"),
                 F.col("lng").alias("_s_lng"))
    b = c.select(F.col("zip_prefix").alias("buyer_zip"), F.col("lat").alias("_b_lat"),
                 F.col("lng").alias("_b_lng"))
    return (df.join(s, "seller_zip", "left").join(b, "buyer_zip", "left")
            .withColumn("distance_km", haversine_km(F.col("_s_lat"), F.col("_s_lng"),
                                                    F.col("_b_lat"), F.col("_b_lng")))
            .drop("_s_lat", "_s_lng", "_b_lat", "_b_lng"))


def seller_buyer_distance(wide: DataFrame, centroids: DataFrame) -> DataFrame:
    """Great-circle distance between the seller's and the buyer's zip centroid, per line."""
    return with_distance(wide.select("order_id", "line_no", "seller_zip", "buyer_zip"), centroids) \
        .select("order_id", "line_no", "seller_zip", "buyer_zip", "distance_km")


def distance_vs_delivery_days(wide: DataFrame, centroids: DataFrame) -> DataFrame:
    """Delivery time and late share per 250 km distance band, for delivered lines."""
    delivered = _delivered(delivery_extract(wide, keep=("seller_zip", "buyer_zip")))
    return (with_distance(delivered, centroids).where(F.col("distance_km").isNotNull())
            .withColumn("band_km", (F.floor(F.col("distance_km") / DISTANCE_BAND_KM)
                                    * DISTANCE_BAND_KM).cast("int"))
            .groupBy("band_km")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.avg("lead_days").alias("avg_lead_days"),
                 F.avg(F.when(F.col("delivery_status") == "late", 1.0).otherwise(0.0)).alias("late_rate")))


def freight_per_km_by_route(sold: DataFrame, centroids: DataFrame) -> DataFrame:
    """Freight intensity per route: lines, mean distance and freight, and freight per 100 km.

    Lines whose seller or buyer zip has no centroid, or whose distance is
    zero (same zip), carry no distance information and are left out.
    """
    routed = (with_distance(sold.select("seller_state", "buyer_state", "seller_zip", "buyer_zip", "freight"),
                            centroids)
              .where(F.col("seller_state").isNotNull() & F.col("buyer_state").isNotNull()
                     & (F.col("distance_km") > 0)))
    return (routed.groupBy("seller_state", "buyer_state")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.avg("distance_km").alias("avg_distance_km"),
                 F.avg(F.col("freight").cast("double")).alias("avg_freight"),
                 (F.sum(F.col("freight").cast("double")) / F.sum("distance_km") * 100).alias("freight_per_100km")))


def parcels_in_transit(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders on the road at the end of each day per buyer state, and those past their promised date.

    An order is on the road from the day the carrier has it until the day before
    it arrives. Canceled orders and those delivered before they were picked up are
    left out; unknown customers form a NULL state of their own. Each order adds
    only the days on which it enters or leaves a count, and the counts are running
    sums over those, so long journeys cost no more than short ones.
    """
    states = buyers.select("customer_id", F.col("state").alias("buyer_state"))
    picked_up, arrived, promised = (F.to_date(c) for c in ("carrier_at", "delivered_at", "estimated_at"))
    travelled = (orders.where(F.col("carrier_at").isNotNull()
                              & ~F.coalesce(F.col("order_status").isin(*UNSOLD_STATUSES), F.lit(False))
                              & (F.col("delivered_at").isNull() | (F.col("delivered_at") >= F.col("carrier_at"))))
                 .join(states, "customer_id", "left")
                 .select("buyer_state", picked_up.alias("start"), arrived.alias("end"),
                         F.greatest(picked_up, F.date_add(promised, 1)).alias("late"), promised.alias("promised")))
    late = F.col("promised").isNotNull() & (F.col("end").isNull() | (F.col("late") < F.col("end")))

    def change(day: str, moving: int, overdue: int, when: F.Column) -> F.Column:
        return F.when(when, F.struct(F.col(day).alias("day"), F.lit(moving).alias("moving"), F.lit(overdue).alias("overdue")))

    ended = F.col("end").isNotNull()
    changes = F.array_compact(F.array(change("start", 1, 0, F.lit(True)), change("end", -1, 0, ended),
                                      change("late", 0, 1, late), change("end", 0, -1, ended & late)))
    daily = checkpointed(
        travelled.select("buyer_state", F.greatest("start", "end").alias("seen"), F.explode(changes).alias("c"))
        .groupBy("buyer_state", F.col("c.day").alias("day"))
        .agg(F.sum("c.moving").alias("moving"), F.sum("c.overdue").alias("overdue"), F.max("seen").alias("seen")))
    last_day = F.lit(daily.agg(F.max("seen")).first()[0]).cast("date")
    by_day = Window.partitionBy("buyer_state").orderBy("day")
    return (daily.where(F.col("day") <= last_day)
            .select("buyer_state", F.col("day").alias("since"),
                    F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day).alias("until"),
                    F.sum("moving").over(by_day).alias("n_in_transit"), F.sum("overdue").over(by_day).alias("n_overdue"))
            .where("n_in_transit > 0")
            .select(F.explode(F.sequence("since", "until")).alias("day"), "buyer_state", "n_in_transit", "n_overdue"))


def seller_delivery_sla(wide: DataFrame) -> DataFrame:
    """Per seller and purchase month: late hand-overs to the carrier and late deliveries.

    n_handed counts lines with a carrier time; n_after_limit those handed
    after the shipping limit. n_delivered counts on-time or late lines;
    n_late the late ones. Shares are NULL when their base is zero.
    """
    ext = delivery_extract(wide, keep=("carrier_at", "ship_limit_at"))
    handed = F.col("carrier_at").isNotNull()
    return (ext.where(F.col("order_month").isNotNull())
            .groupBy("seller_id", "order_month")
            .agg(F.count_if(handed).cast("bigint").alias("n_handed"),
                 F.count_if(handed & (F.col("carrier_at") > F.col("ship_limit_at"))).cast("bigint")
                 .alias("n_after_limit"),
                 F.count_if(F.col("delivery_status").isin(*DELIVERED_STATUSES)).cast("bigint").alias("n_delivered"),
                 _count_status("late").alias("n_late"))
            .withColumn("share_after_limit", F.try_divide(F.col("n_after_limit").cast("double"),
                                                          F.nullif(F.col("n_handed"), F.lit(0))))
            .withColumn("late_share", F.try_divide(F.col("n_late").cast("double"),
                                                   F.nullif(F.col("n_delivered"), F.lit(0)))))


def shipping_limit_compliance(wide: DataFrame) -> DataFrame:
    """Per seller: how often goods reached the carrier after the shipping deadline."""
    return (wide.where(F.col("carrier_at").isNotNull())
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("n_handed"),
                 F.count_if(F.col("carrier_at") > F.col("ship_limit_at")).cast("bigint").alias("n_after_limit"))
            .withColumn("share_after_limit", F.col("n_after_limit") / F.col("n_handed")))


# Reference SQL (DuckDB) over the raw tables as views.
DELIVERY_EXTRACT_SQL = f"""SELECT order_id, line_no, seller_id, seller_state, buyer_state, order_month,
  purchased_at, delivered_at, estimated_at, lead_days, delay_days,
  CASE WHEN order_status IN ('canceled', 'unavailable') THEN 'canceled'
       WHEN delivered_at IS NULL OR purchased_at IS NULL THEN 'pending'
       WHEN delivered_at < purchased_at OR (carrier_at IS NOT NULL AND carrier_at > delivered_at) THEN 'invalid'
       WHEN delay_days <= 0 THEN 'on_time' ELSE 'late' END AS delivery_status
FROM (SELECT *, CAST(date_diff('day', CAST(purchased_at AS DATE), CAST(delivered_at AS DATE)) AS INTEGER) AS lead_days,
        CAST(date_diff('day', CAST(estimated_at AS DATE), CAST(delivered_at AS DATE)) AS INTEGER) AS delay_days
      FROM ({JOIN_ORDER_ITEMS_SQL}) w) x"""

DELIVERY_ROUTE_SUMMARY_SQL = f"""SELECT seller_state, buyer_state, count(*) AS n_lines,
  count(*) FILTER (WHERE delivery_status = 'on_time') AS n_on_time,
  count(*) FILTER (WHERE delivery_status = 'late') AS n_late,
  count(*) FILTER (WHERE delivery_status = 'pending') AS n_pending,
  count(*) FILTER (WHERE delivery_status = 'invalid') AS n_invalid,
  count(*) FILTER (WHERE delivery_status = 'canceled') AS n_canceled,
  avg(lead_days) FILTER (WHERE delivery_status IN ('on_time', 'late')) AS avg_lead_days,
  CAST(count(*) FILTER (WHERE delivery_status = 'late') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE delivery_status IN ('on_time', 'late')), 0) AS late_rate
FROM ({DELIVERY_EXTRACT_SQL}) e GROUP BY seller_state, buyer_state"""

LATE_RATE_BY_STATE_MONTH_SQL = f"""SELECT buyer_state, order_month, count(*) AS n_delivered,
  count(*) FILTER (WHERE delivery_status = 'late') AS n_late,
  CAST(count(*) FILTER (WHERE delivery_status = 'late') AS DOUBLE) / count(*) AS late_rate,
  avg(delay_days) AS avg_delay_days
FROM ({DELIVERY_EXTRACT_SQL}) e
WHERE delivery_status IN ('on_time', 'late') AND order_month IS NOT NULL
GROUP BY buyer_state, order_month"""


def _distance_sql() -> str:
    from commerce_lake.operators.treatment import ZIP_CENTROIDS_SQL
    return f"""SELECT order_id, line_no, seller_zip, buyer_zip,
  2 * 6371.0 * asin(CASE WHEN h > 1.0 THEN 1.0 ELSE h END) AS distance_km
FROM (SELECT w.*, sqrt(pow(sin((radians(b.lat) - radians(s.lat)) / 2), 2)
        + cos(radians(s.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lng) - radians(s.lng)) / 2), 2)) AS h
      FROM ({JOIN_ORDER_ITEMS_SQL}) w
      LEFT JOIN ({ZIP_CENTROIDS_SQL}) s ON w.seller_zip = s.zip_prefix
      LEFT JOIN ({ZIP_CENTROIDS_SQL}) b ON w.buyer_zip = b.zip_prefix) w"""


SELLER_BUYER_DISTANCE_SQL = _distance_sql()

DISTANCE_VS_DELIVERY_DAYS_SQL = f"""SELECT CAST(floor(d.distance_km / 250) * 250 AS INTEGER) AS band_km,
  count(*) AS n_lines, avg(e.lead_days) AS avg_lead_days,
  avg(CASE WHEN e.delivery_status = 'late' THEN 1.0 ELSE 0.0 END) AS late_rate
FROM ({DELIVERY_EXTRACT_SQL}) e
JOIN ({SELLER_BUYER_DISTANCE_SQL}) d ON e.order_id = d.order_id AND e.line_no = d.line_no
WHERE e.delivery_status IN ('on_time', 'late') AND d.distance_km IS NOT NULL
GROUP BY 1"""

def _freight_km_sql() -> str:
    from commerce_lake.operators.joins import SOLD_LINES_SQL
    from commerce_lake.operators.treatment import ZIP_CENTROIDS_SQL
    h = ("sqrt(pow(sin((radians(b.lat) - radians(s.lat)) / 2), 2) + cos(radians(s.lat)) "
         "* cos(radians(b.lat)) * pow(sin((radians(b.lng) - radians(s.lng)) / 2), 2))")
    dist = f"2 * 6371.0 * asin(CASE WHEN {h} > 1.0 THEN 1.0 ELSE {h} END)"
    return f"""SELECT seller_state, buyer_state, count(*) AS n_lines, avg(d) AS avg_distance_km,
  avg(CAST(freight AS DOUBLE)) AS avg_freight, sum(CAST(freight AS DOUBLE)) / sum(d) * 100 AS freight_per_100km
FROM (SELECT w.seller_state, w.buyer_state, w.freight, {dist} AS d
      FROM ({SOLD_LINES_SQL}) w
      JOIN ({ZIP_CENTROIDS_SQL}) s ON w.seller_zip = s.zip_prefix
      JOIN ({ZIP_CENTROIDS_SQL}) b ON w.buyer_zip = b.zip_prefix) x
WHERE seller_state IS NOT NULL AND buyer_state IS NOT NULL AND d > 0
GROUP BY seller_state, buyer_state"""


FREIGHT_PER_KM_BY_ROUTE_SQL = _freight_km_sql()

SELLER_DELIVERY_SLA_SQL = f"""SELECT e.seller_id, e.order_month,
  count(*) FILTER (WHERE w.carrier_at IS NOT NULL) AS n_handed,
  count(*) FILTER (WHERE w.carrier_at IS NOT NULL AND w.carrier_at > w.ship_limit_at) AS n_after_limit,
  count(*) FILTER (WHERE e.delivery_status IN ('on_time', 'late')) AS n_delivered,
  count(*) FILTER (WHERE e.delivery_status = 'late') AS n_late,
  CAST(count(*) FILTER (WHERE w.carrier_at IS NOT NULL AND w.carrier_at > w.ship_limit_at) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE w.carrier_at IS NOT NULL), 0) AS share_after_limit,
  CAST(count(*) FILTER (WHERE e.delivery_status = 'late') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE e.delivery_status IN ('on_time', 'late')), 0) AS late_share
FROM ({DELIVERY_EXTRACT_SQL}) e
JOIN (SELECT order_id, line_no, carrier_at, ship_limit_at FROM ({JOIN_ORDER_ITEMS_SQL}) x) w
  ON e.order_id = w.order_id AND e.line_no = w.line_no
WHERE e.order_month IS NOT NULL
GROUP BY e.seller_id, e.order_month"""

PARCELS_IN_TRANSIT_SQL = f"""WITH o AS (SELECT b.state AS buyer_state, CAST(o.carrier_at AS DATE) AS picked_up,
    CAST(o.delivered_at AS DATE) AS arrived, CAST(o.estimated_at AS DATE) AS promised
  FROM ({CLEAN_ORDERS_SQL}) o LEFT JOIN ({CLEAN_BUYERS_SQL}) b ON o.customer_id = b.customer_id
  WHERE o.carrier_at IS NOT NULL AND (o.order_status IS NULL OR o.order_status NOT IN ('canceled', 'unavailable'))
    AND (o.delivered_at IS NULL OR o.delivered_at >= o.carrier_at)),
days AS (SELECT CAST(unnest(generate_series(CAST(min(picked_up) AS TIMESTAMP),
    CAST(greatest(max(picked_up), coalesce(max(arrived), max(picked_up))) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, buyer_state, count(*) AS n_in_transit, count(*) FILTER (WHERE promised < day) AS n_overdue
FROM days JOIN o ON picked_up <= day AND (arrived IS NULL OR arrived > day) GROUP BY day, buyer_state"""

SHIPPING_LIMIT_COMPLIANCE_SQL = f"""SELECT seller_id, count(*) AS n_handed,
  count(*) FILTER (WHERE carrier_at > ship_limit_at) AS n_after_limit,
  CAST(count(*) FILTER (WHERE carrier_at > ship_limit_at) AS DOUBLE) / count(*) AS share_after_limit
FROM ({JOIN_ORDER_ITEMS_SQL}) w WHERE carrier_at IS NOT NULL GROUP BY seller_id"""
