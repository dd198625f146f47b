"""Erasure requests: a person's data leaves the stored tables, while sales and delivery figures stay right.

The tables that hold data of buyers are stored together, because what is erased in one
depends on another. New content of all of them is written aside, noted, and only then put in
place, so after a stop the next call finishes the replacement. Later replacements write over
what was set aside. Copies made elsewhere, such as earlier versions behind a change feed or
checkpoint files, are left to the lake's retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.plans.publish import PARTITION_COLUMN
from commerce_lake.session import checkpointed
from commerce_lake.sources.catalog import register_table
from commerce_lake.sources.commit_log import CommitLog
from commerce_lake.sources.lake import Lake, read_zone, write_delivery
from commerce_lake.sources.lake import write_delivery as set_aside

#: The stored tables and their zones.
TABLES = {"buyers": "clean", "orders": "clean", "reviews": "clean", "order_items": "delivery"}
#: Up to so many ids are sent to every task; for more, the stored rows are exchanged by id.
FEW_IDS = 500_000


def person_digest(buyer_uid: Column) -> Column:
    """What the list of erased people holds in place of their ids."""
    return F.sha2(buyer_uid, 256)


def _listed(ids: DataFrame) -> DataFrame:
    """The distinct ids, found once, so that no table is exchanged to look up its rows among a few ids."""
    ids = checkpointed(ids.distinct())
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def _blanked(table: DataFrame, found: DataFrame, key: Column, columns: tuple[str, ...]) -> DataFrame:
    """`table` with `columns` NULL in rows whose `key` is in the one column of `found`, which has no repeats."""
    marked = table.join(found, key == F.col("_found"), "left")
    blank = {name: F.when(F.col("_found").isNull(), F.col(name)) for name in columns}
    return marked.select(*[blank[name].alias(name) if name in blank else name for name in table.columns])


def erased(tables: Mapping[str, DataFrame], people: DataFrame) -> dict[str, DataFrame]:
    """The stored tables without the data of `people`, given as digests in the column `person`.

    Their rows of buyers go, under every customer id they had. Their orders lose the
    customer id, their order items also the buyer's id and zip prefix, and every review attached
    to one of their orders loses its title and message, on other orders too. No other row or value changes.
    """
    people = _listed(people.select(F.col("person").alias("_found")))
    buyers, orders, reviews, items = (tables[name] for name in TABLES)
    theirs = person_digest(F.col("buyer_uid")) == F.col("_found")
    customers = _listed(buyers.join(people, theirs, "left_semi").select(F.col("customer_id").alias("_found")))
    ordered = _listed(orders.join(customers, F.col("customer_id") == F.col("_found"), "left_semi").select("order_id"))
    written = _listed(reviews.join(ordered, "order_id", "left_semi").select(F.col("review_id").alias("_found")))
    return {
        "buyers": buyers.join(people, theirs, "left_anti"),
        "orders": _blanked(orders, customers, F.col("customer_id"), ("customer_id",)),
        "reviews": _blanked(reviews, written, F.col("review_id"), ("title", "message")),
        "order_items": _blanked(items, people, person_digest(F.col("buyer_uid")), ("customer_id", "buyer_uid", "buyer_zip")),
    }


def _partitions(name: str) -> tuple[str, ...]:
    return (PARTITION_COLUMN,) if name == "order_items" else ()


class BuyerTables:
    """The stored tables of one lake that hold data of buyers, and the list of people erased from them."""

    def __init__(self, spark: SparkSession, lake_root: str, table: str) -> None:
        """`table` is the name of the published order items in the catalog."""
        self.spark, self.lake, self.table = spark, Lake(lake_root), table
        self.people = self.lake.path("state", "erased_people")
        self.prepared, self.placed = (CommitLog(spark, self.lake.path("state", f"buyer_tables_{what}"))
                                      for what in ("prepared", "placed"))

    def read(self) -> dict[str, DataFrame]:
        return {name: read_zone(self.spark, self.lake, zone, name) for name, zone in TABLES.items()}

    def _aside(self, name: str) -> str:
        return self.lake.path("state", f"buyer_tables_aside/{name}")

    def _replace(self, tables: Mapping[str, DataFrame], stored: bool = False) -> None:
        """`stored` says that `tables` are the stored ones."""
        # Appending nobody makes the list if there is none yet.
        self.spark.createDataFrame([], "person string").write.mode("append").parquet(self.people)
        people = self.spark.read.parquet(self.people).distinct()
        n_people = people.count()
        # Looking up few people leaves the rows of stored order items in their months.
        gathered = stored and n_people <= FEW_IDS
        for name, rows in (erased(tables, people) if n_people else tables).items():
            set_aside(rows, self._aside(name), _partitions(name), gathered)
        self.prepared.add(uuid.uuid4().hex)
        self.finish()

    def finish(self) -> None:
        """Puts in place what a stopped call has prepared."""
        placed = self.placed.entries()
        waiting = [entry for entry in self.prepared.entries() if entry not in placed]
        if waiting:
            for name, zone in TABLES.items():
                rows = self.spark.read.parquet(self._aside(name))
                write_delivery(rows, self.lake.path(zone, name), _partitions(name), True)
            register_table(self.spark, self.table, self.lake.path(TABLES["order_items"], "order_items"))
            for entry in waiting:
                self.placed.add(*entry)

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Stores newly treated tables in place of the old ones; people erased before stay erased."""
        self.finish()
        self._replace(tables)

    def erase(self, buyer_uids: DataFrame) -> None:
        """Erases the people in the column `buyer_uid`; repeating a request, also after a stop, completes it."""
        self.finish()
        requested = buyer_uids.select(person_digest(F.col("buyer_uid")).alias("person")).where("person IS NOT NULL")
        requested.distinct().write.mode("append").parquet(self.people)
        self._replace(self.read(), stored=True)
