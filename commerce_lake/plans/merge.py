"""Keyed tables fed by the micro-batches of a stream, or by other units that are merged whole.

A keyed table holds one partition per load unit. A unit's partition keeps the winner per key among
that unit's rows; the table's current content is the winner per key across
all partitions. Writing a unit uses dynamic partition overwrite, so:

* a unit is committed atomically and replaces only its own partition;
* re-running a unit rewrites the same partition with the same rows, so a
  replay after a failure, or a deliberate re-run, changes nothing;
* units can be loaded in any order and the current content is the same,
  because "winner per key" is associative and commutative.

Merging therefore costs one write of the incoming rows, however large the
table already is; the fold over partitions happens when the table is read,
as an aggregate that combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from commerce_lake.operators.cleaning import winner_per_key

UNIT = "load_unit"


def merge_units(incoming: DataFrame, target: str, keys: Sequence[str], order: Sequence[Column],
                pick: str, unit: Column) -> None:
    """Merge `incoming` into the keyed table at `target`, one partition per value of `unit`."""
    cols = incoming.columns
    tagged = incoming.withColumn(UNIT, unit.cast("string"))
    winners = winner_per_key(tagged, [*keys, UNIT], order, pick).select(*cols, UNIT)
    (winners.hint("rebalance", UNIT).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(UNIT).parquet(target))


def read_current(spark: SparkSession, target: str, keys: Sequence[str], order: Sequence[Column],
                 pick: str) -> DataFrame:
    """The table's current rows: the winner per key over every committed unit."""
    stored = spark.read.parquet(target)
    cols = [c for c in stored.columns if c != UNIT]
    return winner_per_key(stored.select(*cols), keys, order, pick).select(*cols)


BASE_UNIT = "base"


def compact_keyed(spark: SparkSession, target: str, dest: str, keys: Sequence[str],
                  order: Sequence[Column], pick: str) -> DataFrame:
    """Write the current content of the keyed table at `target` to `dest` as one base unit.

    Readers of `dest` fold a single partition instead of one per landing unit.
    Later units can be merged into `dest` as before: a re-run of a unit
    already folded into the base only adds rows the base already beats or
    equals, so the content stays the same. Nothing at `target` is removed;
    retiring it is left to the deployment's retention.
    """
    from pyspark.sql import functions as F

    current = read_current(spark, target, keys, order, pick)
    (current.withColumn(UNIT, F.lit(BASE_UNIT)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(UNIT).parquet(dest))
    return read_current(spark, dest, keys, order, pick)
