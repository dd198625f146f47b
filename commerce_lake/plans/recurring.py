"""The run every few hours: loads what has landed and brings the published order-item table up to date.

Each run takes four steps, and the next run finishes what a stopped one has left:

1. New order snapshots and order lines are loaded (see `commerce_lake.plans.incremental`).
2. The orders that they belong to are joined again. Only months that hold such an order
   before or after change; their new content is the other orders as published, with these.
3. That content is written aside, and then noted as prepared.
4. It replaces the months in the published table, and the loaded batches are noted as published.

A stop in step 4 may leave a month half replaced. Its content is still aside, so the
next run puts it in place before anything reads the table. What was set aside is not
needed once a run has ended; removing it is left to the lake's retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.operators import treatment
from commerce_lake.operators.joins import join_order_items
from commerce_lake.plans import incremental
from commerce_lake.plans.inputs import Inputs
from commerce_lake.plans.publish import FILE_COLUMN, PARTITION_COLUMN, in_months, replace_months
from commerce_lake.session import checkpointed
from commerce_lake.sources.catalog import ensure_table
from commerce_lake.sources.commit_log import CommitLog
from commerce_lake.sources.lake import Lake
from commerce_lake.sources.tables import SCHEMAS

LOADED = ("shop_orders", "order_lines")
#: Up to so many order ids are sent to every task; for more, the stored rows are exchanged by order.
FEW_ORDERS = 1_000_000


class RecurringRun:
    """Runs over one lake and one published table, whose state lies in the lake between them."""

    def __init__(self, spark: SparkSession, lake_root: str, table: str) -> None:
        self.spark, self.lake, self.table = spark, Lake(lake_root), table
        self.prepared, self.published = (
            CommitLog(spark, self.lake.path("state", f"{table}_{what}")) for what in ("prepared", "published"))

    def store(self, name: str) -> tuple[str, str]:
        """Where the loaded rows of a dataset lie, and the log of their commits."""
        return self.lake.path("staged", f"loaded_{name}"), self.lake.path("state", f"{name}_commits")

    def orders(self) -> DataFrame:
        """The orders table: the latest snapshot of every order loaded so far."""
        return incremental.current_orders(self.spark, *self.store("shop_orders"))

    def load(self, inputs: Inputs) -> int:
        """Loads what has landed and no earlier run has loaded; returns the number of rows."""
        return sum(incremental.load_landed(self.spark, inputs.raw(name).select(*SCHEMAS[name].names), *self.store(name))
                   for name in LOADED)

    def prepare(self, inputs: Inputs, commits: dict[str, list[incremental.Commit]], published: set[str]) -> None:
        """Writes aside the new content of the months that change with commits of batches not published yet."""
        def rows(name: str, chosen: list[incremental.Commit]) -> DataFrame:
            return incremental.committed_rows(self.spark, self.store(name)[0], chosen, SCHEMAS[name])

        snapshots, lines = (rows(name, [commit for commit in commits[name] if commit.batch not in published])
                            for name in LOADED)
        touched = checkpointed(snapshots.select("order_id").union(lines.select("order_id")).distinct())
        if touched.count() <= FEW_ORDERS:
            touched = F.broadcast(touched)
        snapshots, lines = (rows(name, commits[name]).join(touched, "order_id", "left_semi") for name in LOADED)
        joined = checkpointed(join_order_items(treatment.clean_order_lines(lines), treatment.clean_orders(snapshots),
                                               inputs.products, inputs.merchants, inputs.buyers))
        published = ensure_table(self.spark, self.table, self.lake.path("delivery", self.table), joined.schema,
                                 PARTITION_COLUMN).select(*joined.columns)
        changed = checkpointed(joined.select(PARTITION_COLUMN).union(
            published.join(touched, "order_id", "left_semi").select(PARTITION_COLUMN)).distinct())
        months = [row[0] for row in changed.collect()]
        others = published.where(in_months(months)).join(touched, "order_id", "left_anti")
        self.set_aside(others.union(joined), changed)

    def set_aside(self, rows: DataFrame, changed: DataFrame) -> None:
        """Writes the new content of the months in `changed` aside, for `finish` to put in place."""
        aside = uuid.uuid4().hex
        rows.write.parquet(self.lake.path("state", f"{self.table}_aside/{aside}/rows"))
        changed.write.parquet(self.lake.path("state", f"{self.table}_aside/{aside}/months"))
        self.prepared.add(aside)

    def finish(self) -> None:
        """Replaces the months that are prepared but not in place yet."""
        placed = self.published.entries()
        for entry in self.prepared.entries():
            if entry not in placed:
                rows, changed = (self.spark.read.parquet(self.lake.path("state", f"{self.table}_aside/{entry[0]}/{part}"))
                                 for part in ("rows", "months"))
                ensure_table(self.spark, self.table, self.lake.path("delivery", self.table), rows.drop(FILE_COLUMN).schema,
                             PARTITION_COLUMN)
                replace_months(self.spark, rows, self.table, [row[0] for row in changed.collect()])
                self.published.add(*entry)

    def run(self, inputs: Inputs) -> int:
        """One run over everything that has landed; returns how many rows it loaded.

        Afterwards the published table is what `join_order_items` gives for all rows
        loaded so far. Products, sellers and buyers are looked up for the orders that
        a run changes; other orders keep what was published. A run with nothing new
        changes nothing.
        """
        self.finish()
        loaded = self.load(inputs)
        published = {entry[0] for entry in self.published.entries()}
        commits = {name: incremental.commits_of(self.spark, self.store(name)[1]) for name in LOADED}
        waiting = {commit.batch for found in commits.values() for commit in found} - published
        if waiting:
            self.prepare(inputs, commits, published)
            self.finish()
            for batch in waiting:
                self.published.add(batch)
        return loaded
