"""The change feed of a published table, for systems that load only what is new or different.

Each version of the table is kept beside the earlier ones. Its feed is written before
the version counts as published, so a stop leaves the earlier version current and the
next attempt starts over from it. Removing old versions is left to the lake's
retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.sources.commit_log import CommitLog
from commerce_lake.sources.lake import write_delivery


def changes_between(earlier: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `new` that `earlier` lacks ("insert") or holds with another value in any column ("update").

    Both must be unique on `keys`, which are never NULL. `changed_columns` names what
    differs in an update, in alphabetical order with commas between; NULL equals NULL.
    All other columns hold the new values.
    """
    values = sorted(set(new.columns) - set(keys))
    before = earlier.select(*keys, F.struct(*values).alias("_before"))
    differing = F.concat_ws(",", *[F.when(~F.col(name).eqNullSafe(F.col(f"_before.{name}")), F.lit(name)) for name in values])
    compared = new.join(before, list(keys), "left").withColumn("changed_columns", F.when(F.col("_before").isNotNull(), differing))
    change = F.when(F.col("_before").isNull(), "insert").otherwise("update")
    return (compared.where(F.col("changed_columns").isNull() | (F.col("changed_columns") != ""))
            .select(change.alias("change"), "changed_columns", *new.columns))


class VersionedTable:
    """A table published in whole versions below `folder`, each with the changes since the one before."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]) -> None:
        self.spark, self.folder, self.keys = spark, folder, keys
        self.versions = CommitLog(spark, f"{folder}/versions")

    def current(self) -> DataFrame | None:
        """The version published last, or None before the first one."""
        published = self.versions.entries()
        return self.spark.read.parquet(f"{self.folder}/rows/{published[-1][1]}") if published else None

    def publish(self, rows: DataFrame) -> DataFrame:
        """Publishes `rows` as the next version and returns its change feed; at first, every row is an insert."""
        earlier, name = self.current(), uuid.uuid4().hex
        write_delivery(rows, f"{self.folder}/rows/{name}")
        new = self.spark.read.parquet(f"{self.folder}/rows/{name}")
        feed = f"{self.folder}/changes/{name}"
        write_delivery(changes_between(new.limit(0) if earlier is None else earlier, new, self.keys), feed)
        self.versions.add(f"{len(self.versions.entries()):012d}", name)
        return self.spark.read.parquet(feed)
