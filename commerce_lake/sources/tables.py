"""Declared schemas of the raw marketplace datasets and readers for them.

Raw datasets are stored as `<root>/<name>.parquet` (a file or a directory of
part files). Readers select only the columns a caller asks for, so Parquet
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SHOP_ORDERS = _schema(
    ("order_id", _L), ("customer_id", _S), ("order_status", _S), ("purchased_at", _TS),
    ("approved_at", _TS), ("carrier_at", _TS), ("delivered_at", _TS), ("estimated_at", _TS),
    ("ingested_at", _TS),
)
ORDER_LINES = _schema(
    ("order_id", _L), ("line_no", _I), ("product_id", _S), ("seller_id", _S),
    ("ship_limit_at", _TS), ("price", _MONEY), ("freight", _MONEY), ("ingested_at", _TS),
)
PAYMENT_RECORDS = _schema(("file", _S), ("row_no", _I), ("record", _S))
REVIEWS = _schema(
    ("review_id", _S), ("order_id", _L), ("score", _I), ("title", _S), ("message", _S),
    ("created_at", _TS), ("answered_at", _TS),
)
BUYERS = _schema(("customer_id", _S), ("buyer_uid", _S), ("zip_prefix", _S), ("city", _S), ("state", _S))
MERCHANTS = _schema(("seller_id", _S), ("zip_prefix", _S), ("city", _S), ("state", _S))
PRODUCTS = _schema(
    ("product_id", _S), ("category", _S), ("name_length", _I), ("description_length", _I),
    ("photos_qty", _I), ("weight_g", _I), ("length_cm", _I), ("height_cm", _I), ("width_cm", _I),
)
CATEGORY_NAMES = _schema(("category", _S), ("category_en", _S))
GEO_POINTS = _schema(("zip_prefix", _S), ("lat", _D), ("lng", _D), ("city", _S), ("state", _S))

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "payment_records": PAYMENT_RECORDS,
    "reviews": REVIEWS,
    "buyers": BUYERS,
    "merchants": MERCHANTS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "geo_points": GEO_POINTS,
}


def table_path(root: str, name: str) -> str:
    """Location of a raw dataset under a root URI."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one raw dataset, optionally projected to `columns`.

    Known datasets are read with their declared schema, which skips reading
    file footers to infer it when the query is planned.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df
