"""The catalog stage: expose published files as SQL tables, and run analyst SQL on them.

Tables are external: the catalog records a location and a schema, and
dropping a table keeps its files. Spark discovers the schema and the
partition columns from the Parquet files themselves.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COLUMNS_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("data_type", T.StringType(), False),
    T.StructField("is_partition", T.BooleanType(), False),
])


def table_location(spark: SparkSession, name: str) -> str | None:
    """Where the files of a table lie."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def _same_path(a: str | None, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p
    return a is not None and norm(a) == norm(b)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register (or register again) the Parquet files at `path` as external table `name`.

    A table that already points at `path` is refreshed: partitions added since
    the last registration become visible. A table with another location, or
    whose files now carry another schema, is re-created; only external tables
    are ever dropped, so no data is deleted. Returns one row per column:
    (column_name, data_type, is_partition).
    """
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if table.tableType != "EXTERNAL":
            raise ValueError(f"table {name} is {table.tableType}; refusing to replace it")
        on_disk = spark.read.parquet(path).schema
        same_schema = spark.table(name).schema == on_disk
        if not (_same_path(table_location(spark, name), path) and same_schema):
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return describe_table(spark, name)


def ensure_table(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by: str) -> DataFrame:
    """The external table `name` at `path`, created if the catalog lacks it; `path` may still be empty.

    Files that are there already, for example after a session with a catalog of its
    own has ended, become visible.
    """
    if not spark.catalog.tableExists(name):
        # Appending no rows makes the folder, which recovering partitions needs.
        spark.createDataFrame([], schema).write.mode("append").partitionBy(partition_by).parquet(path)
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{partition_by}`) LOCATION '{location}'")
        spark.catalog.recoverPartitions(name)
    elif not _same_path(table_location(spark, name), path):
        raise ValueError(f"table {name} lies elsewhere than {path}")
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a table with Spark's lower-case type text and the partition flag."""
    cols = [(c.name, c.dataType, bool(c.isPartition)) for c in spark.catalog.listColumns(name)]
    return spark.createDataFrame(cols, COLUMNS_SCHEMA)


def query_delivered(spark: SparkSession, sql: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run analyst SQL (Spark SQL dialect) over registered tables; values bind through `args`."""
    return spark.sql(sql, args=dict(args) if args else None)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a SQL setting for the duration of a block and restore it afterwards."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
