"""Lake zones and the generic scan / publish operators.

A lake is a root URI with one folder per zone:

    landing/     raw files as they arrive (CSV)
    staged/      Parquet copies of the landed datasets, with their declared schemas
    clean/       typed, deduplicated datasets
    delivery/    published outputs read by business areas
    quarantine/  rejected records with the reason they failed
    state/       commit logs and streaming checkpoints

Paths are URIs handed to Spark, so any Hadoop filesystem scheme works.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from commerce_lake.operators.cleaning import cast_columns

ZONES = ("landing", "staged", "clean", "delivery", "quarantine", "state")

#: How stored datasets are compressed. They consist mostly of ids and times, which Spark's default codec hardly shrinks.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Lake:
    """Root URI of a lake; zone paths hang off it."""

    root: str

    def path(self, zone: str, name: str) -> str:
        if zone not in ZONES:
            raise ValueError(f"unknown zone {zone!r}; zones are {ZONES}")
        return f"{self.root.rstrip('/')}/{zone}/{name}"


@dataclass(frozen=True)
class CsvSpec:
    """How one landed dataset is read from CSV; with a `schema`, values are typed and must fit."""

    path: str
    columns: Sequence[str] | None = None
    sep: str = ","
    encoding: str = "UTF-8"
    multiline: bool = False
    keep_empty: bool = False
    schema: T.StructType | None = None


def read_landing(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                 sep: str = ",", encoding: str = "UTF-8", multiline: bool = False,
                 keep_empty: bool = False) -> DataFrame:
    """Scan raw CSV files; every column is text and an empty field is NULL.

    With `keep_empty`, a quoted empty field is an empty text instead.

    Quotes are doubled inside quoted fields (RFC 4180). `columns`, when given,
    is the expected header: the files are read with that declared all-text
    schema and Spark checks the header against it. A malformed record fails the
    read, also when a query needs none of the malformed columns. `multiline` makes
    each file unsplittable, so enable it only for datasets whose text fields hold
    line breaks.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
              .option("quote", '"').option("escape", '"').option("multiLine", multiline)
              .option("mode", "FAILFAST").option("columnPruning", False).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if keep_empty:
        # A marker that no field holds: only fields without any text are NULL then.
        reader = reader.option("nullValue", "\u0000")
    if columns is not None:
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def read_csv(spark: SparkSession, spec: CsvSpec) -> DataFrame:
    """One landed CSV dataset, typed if its schema is declared; then a value that doesn't fit fails the read."""
    columns = spec.schema.names if spec.schema else spec.columns
    text = read_landing(spark, spec.path, columns, spec.sep, spec.encoding, spec.multiline, spec.keep_empty)
    if spec.schema is None:
        return text
    types = {field.name: field.dataType.simpleString() for field in spec.schema.fields
             if field.dataType != T.StringType()}
    return cast_columns(text, types, strict=True)


def convert_to_parquet(spark: SparkSession, sources: Mapping[str, CsvSpec],
                       lake: Lake) -> dict[str, str]:
    """Land every CSV dataset as a Parquet copy in the staged zone; a rerun replaces it.

    Every record is parsed and every declared value is typed on the way, so bad ones fail here.
    """
    out = {}
    for name, spec in sources.items():
        dest = lake.path("staged", name)
        read_csv(spark, spec).write.mode("overwrite").parquet(dest, compression=COMPRESSION)
        out[name] = dest
    return out


def read_zone(spark: SparkSession, lake: Lake, zone: str, name: str,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Scan an earlier stage's output; a missing dataset names its zone."""
    path = lake.path(zone, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"dataset {name!r} is missing from zone {zone!r} at {path}") from exc
    return df.select(*columns) if columns is not None else df


def write_delivery(df: DataFrame, path: str, partition_by: Sequence[str] = (), gathered: bool = False) -> None:
    """Publish a result, replacing the whole dataset.

    Before a partitioned write the rows are rebalanced on the partition
    columns, so each task writes few files per partition value. Rebalancing
    (unlike a plain repartition) lets adaptive execution split a partition
    value that holds a large share of the rows over several tasks. An
    unpartitioned result is written as it comes: its partitions already come
    from the last shuffle, sized by adaptive execution, and another shuffle
    of a large table only to resize files would cost more than it saves.

    `gathered` says that the rows come straight from a dataset stored by the same
    partition columns, with no exchange in between. They are not rebalanced again, since
    a partition value then gets at most one file per file, or split of a large file, read for it.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by and not gathered else df
    # Static overwrite replaces every partition, whatever the session default is.
    writer = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> DataFrame:
    """Publish `df` as external table `table` at `path`, bucketed and sorted by `key`.

    Two tables bucketed the same way on their join key are joined by Spark
    without shuffling either side. The table is external, so dropping it
    keeps the files.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"table {table} is not external; refusing to replace it")
        spark.sql(f"DROP TABLE {table}")
    (df.repartition(buckets, key).write.mode("overwrite").option("path", path)
     .option("compression", COMPRESSION).bucketBy(buckets, key).sortBy(key)
     .saveAsTable(table))
    return spark.table(table)
