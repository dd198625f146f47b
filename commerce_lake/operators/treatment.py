"""The treatment stage: one cleaning operator per raw dataset.

Each operator takes the raw DataFrame (and lookups where needed) and returns
the cleaned DataFrame; nothing is collected. Keeping the latest version of a
key is an aggregate over a struct, so duplicates are folded map-side before
any shuffle (see `winner_per_key`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.functions.lifecycle import status_rank
from commerce_lake.functions.text import (
    collapse_whitespace, normalise_city, normalise_state, normalise_status, pad_zip)
from commerce_lake.functions.time import epoch_micros, ntz
from commerce_lake.operators.cleaning import CleaningRules, clean_table, winner_per_key

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "purchased_at", "approved_at",
                 "carrier_at", "delivered_at", "estimated_at", "ingested_at"]
LINE_COLUMNS = ["order_id", "line_no", "product_id", "seller_id", "ship_limit_at", "price",
                "freight", "ingested_at"]
REVIEW_COLUMNS = ["review_id", "order_id", "score", "title", "message", "created_at",
                  "answered_at"]

# The placeholder purchase time some exports write instead of NULL.
EPOCH_PLACEHOLDER = "1970-01-01 00:00:00"

# Country bounding box for geo points: latitude and longitude ranges, bounds included.
LAT_RANGE = (-40.0, 10.0)
LNG_RANGE = (-80.0, -25.0)


def normalise_orders(orders: DataFrame) -> DataFrame:
    """Normalise the status text and turn the epoch placeholder purchase time into NULL."""
    purchased = F.col("purchased_at")
    return orders.select(*ORDER_COLUMNS).withColumns({
        "order_status": normalise_status(F.col("order_status")),
        "purchased_at": F.when(purchased == ntz(EPOCH_PLACEHOLDER), F.lit(None)).otherwise(purchased),
    })


def snapshot_order():
    """Winner ordering of order snapshots, for a least-wins pick.

    Greatest ingested_at first, then the higher lifecycle rank, then the
    smaller status text.
    """
    return [-epoch_micros(F.col("ingested_at")), -status_rank(F.col("order_status")),
            F.col("order_status")]


def clean_orders(orders: DataFrame) -> DataFrame:
    """Latest snapshot of every order, with normalised status.

    Every other column is the chosen snapshot's value unchanged, so unknown
    customers and swapped carrier / delivery times survive for the data
    quality reports.
    """
    return winner_per_key(normalise_orders(orders), ["order_id"], snapshot_order(), pick="min") \
        .select(*ORDER_COLUMNS)


def line_version_order():
    """Winner ordering of order line versions, for a greatest-wins pick."""
    return [F.col("ingested_at"), F.col("product_id"), F.col("seller_id")]


def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Latest version of every (order_id, line_no); all values pass unchanged."""
    return winner_per_key(lines.select(*LINE_COLUMNS), ["order_id", "line_no"],
                          line_version_order(), pick="max").select(*LINE_COLUMNS)


def _clean_place(df: DataFrame) -> dict:
    return {
        "zip_prefix": pad_zip(F.col("zip_prefix")),
        "city": normalise_city(F.col("city")),
        "state": normalise_state(F.col("state")),
    }


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key (the greatest row, column by column, when a key repeats).

    Besides honouring the one-row-per-key promise on any input, the
    aggregate tells Catalyst that the key is unique, so a left lookup whose
    columns a report never uses is removed from that report's plan.
    """
    return winner_per_key(df, [key], [], pick="max").select(*df.columns)


def clean_buyers(buyers: DataFrame) -> DataFrame:
    """Buyers, one per customer_id, with zip prefixes restored and city / state text normalised."""
    raw = one_per_key(buyers.select("customer_id", "buyer_uid", "zip_prefix", "city", "state"), "customer_id")
    return raw.withColumns(_clean_place(raw))


def clean_merchants(merchants: DataFrame) -> DataFrame:
    """Merchants with zip prefixes restored and city / state text normalised.

    Merchants arrive with one row per seller_id. No aggregate enforces it, since
    one between the shuffle and a join would keep Spark from splitting a hot seller.
    """
    raw = merchants.select("seller_id", "zip_prefix", "city", "state")
    return raw.withColumns(_clean_place(raw))


def clean_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with the English category name and the package volume.

    An untranslated category keeps its own text. The translation table is a
    fixed, small reference list; Spark broadcasts it by its measured size.
    """
    names = one_per_key(category_names.select("category", "category_en"), "category")
    dims = [F.col(c).cast("bigint") for c in ("length_cm", "height_cm", "width_cm")]
    items = one_per_key(products.select("product_id", "category", "weight_g", "length_cm", "height_cm",
                                        "width_cm"), "product_id")
    return (items.join(names, "category", "left")
            .select("product_id", "category",
                    F.coalesce(F.col("category_en"), F.col("category")).alias("category_en"),
                    "weight_g",
                    (dims[0] * dims[1] * dims[2]).alias("volume_cm3")))


REVIEW_RULES = CleaningRules(text=("title", "message"), required=("review_id", "order_id"),
                             keys=("review_id", "order_id"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id), title and message white space normalised."""
    return clean_table(reviews.select(*REVIEW_COLUMNS), REVIEW_RULES).select(*REVIEW_COLUMNS)


def clean_geo_points(points: DataFrame) -> DataFrame:
    """Distinct normalised points inside the country box; lat / lng unchanged."""
    lat, lng = F.col("lat"), F.col("lng")
    return (points.select("zip_prefix", "lat", "lng", "city", "state")
            .where(lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE))
            .withColumns(_clean_place(points))
            .distinct())


def zip_centroids(clean_points: DataFrame) -> DataFrame:
    """One reference coordinate per zip prefix: the mean of its cleaned points."""
    return clean_points.groupBy("zip_prefix").agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng"),
        F.count(F.lit(1)).alias("n_points"))


def city_name_variants(buyers: DataFrame, merchants: DataFrame, points: DataFrame) -> DataFrame:
    """How many raw spellings each normalised (state, city) has across all place tables."""
    places = (buyers.select("city", "state")
              .unionByName(merchants.select("city", "state"))
              .unionByName(points.select("city", "state")))
    return (places.select(F.col("city").alias("raw_city"),
                          normalise_city(F.col("city")).alias("city"),
                          normalise_state(F.col("state")).alias("state"))
            .where(F.col("city").isNotNull())
            .groupBy("state", "city")
            .agg(F.count_distinct("raw_city").alias("n_spellings"),
                 F.count(F.lit(1)).alias("n_rows")))


# Reference SQL (DuckDB) for the treatment outputs, over the raw tables as views.
_WS = r"'[ \t\r\n]+'"
_EDGE = r"'^[ \t\r\n]+|[ \t\r\n]+$'"


def _collapse_sql(col: str) -> str:
    return (f"nullif(regexp_replace(regexp_replace({col}, {_WS}, ' ', 'g'), {_EDGE}, '', 'g'), '')")


def _city_sql(col: str) -> str:
    return f"nullif(strip_accents(lower({_collapse_sql(col)})), '')"


def _state_sql(col: str) -> str:
    return f"upper(regexp_replace({col}, {_EDGE}, '', 'g'))"


def _zip_sql(col: str) -> str:
    code = f"regexp_replace({col}, {_EDGE}, '', 'g')"
    return f"lpad({code}, greatest(5, length({code}))::INTEGER, '0')"


STATUS_RANK_SQL = """CASE order_status WHEN 'created' THEN 1 WHEN 'approved' THEN 2
  WHEN 'invoiced' THEN 3 WHEN 'processing' THEN 3 WHEN 'shipped' THEN 4
  WHEN 'delivered' THEN 5 WHEN 'canceled' THEN 6 WHEN 'unavailable' THEN 6 ELSE 0 END"""

NORMALISED_ORDERS_SQL = f"""SELECT order_id, customer_id, lower({_collapse_sql('order_status')}) AS order_status,
  CASE WHEN purchased_at = TIMESTAMP '1970-01-01 00:00:00' THEN NULL ELSE purchased_at END AS purchased_at,
  approved_at, carrier_at, delivered_at, estimated_at, ingested_at
FROM shop_orders"""

CLEAN_ORDERS_SQL = f"""SELECT order_id, customer_id, order_status, purchased_at, approved_at, carrier_at,
  delivered_at, estimated_at, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC,
        ({STATUS_RANK_SQL}) DESC, order_status ASC, customer_id NULLS FIRST, purchased_at NULLS FIRST,
        approved_at NULLS FIRST, carrier_at NULLS FIRST, delivered_at NULLS FIRST,
        estimated_at NULLS FIRST) AS rn
      FROM ({NORMALISED_ORDERS_SQL}) s) r
WHERE rn = 1"""

CLEAN_ORDER_LINES_SQL = """SELECT order_id, line_no, product_id, seller_id, ship_limit_at, price, freight, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ingested_at DESC,
        product_id DESC, seller_id DESC, ship_limit_at DESC NULLS LAST, price DESC NULLS LAST,
        freight DESC NULLS LAST) AS rn
      FROM order_lines) r
WHERE rn = 1"""

def _one_per_key_sql(table: str, key: str, rest: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rest)
    return (f"(SELECT {key}, {', '.join(rest)} FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)")


CLEAN_BUYERS_SQL = f"""SELECT customer_id, buyer_uid, {_zip_sql('zip_prefix')} AS zip_prefix,
  {_city_sql('city')} AS city, {_state_sql('state')} AS state
FROM {_one_per_key_sql('buyers', 'customer_id', ['buyer_uid', 'zip_prefix', 'city', 'state'])} b"""

CLEAN_MERCHANTS_SQL = f"""SELECT seller_id, {_zip_sql('zip_prefix')} AS zip_prefix,
  {_city_sql('city')} AS city, {_state_sql('state')} AS state
FROM {_one_per_key_sql('merchants', 'seller_id', ['zip_prefix', 'city', 'state'])} m"""

CLEAN_PRODUCTS_SQL = f"""SELECT p.product_id, p.category, coalesce(c.category_en, p.category) AS category_en,
  p.weight_g, CAST(p.length_cm AS BIGINT) * p.height_cm * p.width_cm AS volume_cm3
FROM {_one_per_key_sql('products', 'product_id', ['category', 'weight_g', 'length_cm', 'height_cm', 'width_cm'])} p
LEFT JOIN {_one_per_key_sql('category_names', 'category', ['category_en'])} c ON p.category = c.category"""

CLEAN_REVIEWS_SQL = f"""SELECT DISTINCT review_id, order_id, score, {_collapse_sql('title')} AS title,
  {_collapse_sql('message')} AS message, created_at, answered_at
FROM reviews"""

CLEAN_GEO_POINTS_SQL = f"""SELECT DISTINCT {_zip_sql('zip_prefix')} AS zip_prefix, lat, lng,
  {_city_sql('city')} AS city, {_state_sql('state')} AS state
FROM geo_points
WHERE lat BETWEEN -40 AND 10 AND lng BETWEEN -80 AND -25"""

ZIP_CENTROIDS_SQL = f"""SELECT zip_prefix, avg(lat) AS lat, avg(lng) AS lng, count(*) AS n_points
FROM ({CLEAN_GEO_POINTS_SQL}) g GROUP BY zip_prefix"""

CITY_NAME_VARIANTS_SQL = f"""SELECT state, city, count(DISTINCT raw_city) AS n_spellings, count(*) AS n_rows
FROM (SELECT city AS raw_city, {_city_sql('city')} AS city, {_state_sql('state')} AS state
      FROM (SELECT city, state FROM buyers UNION ALL SELECT city, state FROM merchants
            UNION ALL SELECT city, state FROM geo_points) u) n
WHERE city IS NOT NULL
GROUP BY state, city"""
