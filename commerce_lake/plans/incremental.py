"""Recurring loads: rows land in files at any time, and every run loads those that no earlier run has loaded.

Loaded rows are kept as they landed, in one batch per run. The rows of a landing day
(the date of `ingested_at`) count once a commit of that day is in the log; days are
committed one by one, in order. A run that stops in between has loaded the committed
days, and the next run starts with the others.

What is new is found by comparing rows, not by which days are over. The log knows
how many rows of each day were loaded and the sum of their hashes. Where the landed rows
differ from that, those already loaded are taken off, repeats included. So a run may be
given everything that has landed, or only the latest files, in any order and twice:
no row gets lost, and none is loaded again.

The current table is the latest version of each key over all committed rows.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from commerce_lake.operators.treatment import LINE_COLUMNS, ORDER_COLUMNS, clean_order_lines, clean_orders
from commerce_lake.sources.commit_log import CommitLog
from commerce_lake.sources.tables import ORDER_LINES, SHOP_ORDERS

LANDING_COLUMN = "ingested_at"
NO_DAY = "none"


class Commit(NamedTuple):
    """One landing day of one run: the batch that holds its rows, how many they are, and the sum of their hashes."""

    day: str
    batch: str
    rows: int
    checksum: int


def commits_of(spark: SparkSession, log: str) -> list[Commit]:
    """All commits by landing day; one small entry for each day of each run."""
    return [Commit(day, batch, int(rows), int(checksum)) for day, batch, rows, checksum in CommitLog(spark, log).entries()]


def _by_landing_day(rows: DataFrame, landed_at: str) -> DataFrame:
    return rows.withColumn("landing_day", F.coalesce(F.to_date(landed_at).cast("string"), F.lit(NO_DAY)))


def _held(rows: DataFrame, columns: list[str]) -> dict[str, tuple[int, int]]:
    """How many rows each landing day has and the sum of their hashes; one small row per day reaches the driver."""
    marks = [mark for name in columns for mark in (F.col(name), F.col(name).isNull())]
    held = rows.groupBy("landing_day").agg(F.count("*"), F.sum(F.xxhash64(*marks).cast("decimal(38,0)")))
    return {day: (count, int(checksum)) for day, count, checksum in held.collect()}


def committed_rows(spark: SparkSession, target: str, commits: list[Commit], schema: StructType) -> DataFrame:
    """The rows that some commits have loaded into `target`, with their landing day.

    The commits are few and small, so every task gets them, and no stored row is exchanged to find its commit.
    """
    if not commits:
        return spark.createDataFrame([], StructType([*schema.fields, StructField("landing_day", StringType())]))
    listed = spark.createDataFrame([commit[:2] for commit in commits], "landing_day string, batch string")
    return spark.read.parquet(target).join(F.broadcast(listed), ["landing_day", "batch"], "left_semi").drop("batch")


def load_landed(spark: SparkSession, landed: DataFrame, target: str, log: str, landed_at: str = LANDING_COLUMN,
                stop_after: int | None = None) -> int:
    """Loads the rows of `landed` that no earlier run has loaded, and commits them day by day; returns how many.

    Rows that are equal in all columns are told apart by their number. `stop_after`
    ends the run after that many commits, as an operator would; the next one goes on.
    """
    columns, schema, commits = landed.columns, landed.schema, commits_of(spark, log)
    landed = _by_landing_day(landed, landed_at)
    loaded: dict[str, tuple[int, int]] = {}
    for commit in commits:
        rows, checksum = loaded.get(commit.day, (0, 0))
        loaded[commit.day] = rows + commit.rows, checksum + commit.checksum
    changed = [day for day, held in _held(landed, columns).items() if loaded.get(day) != held]
    if not changed:
        return 0
    reopened = [day for day in changed if day in loaded]
    new = landed.where(F.col("landing_day").isin(changed))
    if reopened:
        before = committed_rows(spark, target, [commit for commit in commits if commit.day in reopened], schema)
        again = F.col("landing_day").isin(reopened)
        new = new.where(~again).union(new.where(again).exceptAll(before.select(*new.columns)))
    # A name of its own keeps a batch apart from what a stopped run has left behind.
    batch = f"batch-{uuid.uuid4().hex}"
    new.write.parquet(f"{target}/batch={batch}")
    written = sorted(_held(spark.read.parquet(f"{target}/batch={batch}"), columns).items())
    commit_log = CommitLog(spark, log)
    for day, (rows, checksum) in written[:stop_after]:
        commit_log.add(day, batch, str(rows), str(checksum))
    return sum(rows for _, (rows, _) in written[:stop_after])


def current_orders(spark: SparkSession, target: str, log: str) -> DataFrame:
    """The latest snapshot of every order loaded so far."""
    return clean_orders(committed_rows(spark, target, commits_of(spark, log), SHOP_ORDERS))


def current_lines(spark: SparkSession, target: str, log: str) -> DataFrame:
    """The latest version of every order line loaded so far."""
    return clean_order_lines(committed_rows(spark, target, commits_of(spark, log), ORDER_LINES))


def upsert_order_snapshots(spark: SparkSession, snapshots: DataFrame, target: str, log: str,
                           stop_after: int | None = None) -> DataFrame:
    """Loads new order snapshots; returns the orders table, which `clean_orders` would give for all of them."""
    load_landed(spark, snapshots.select(*ORDER_COLUMNS), target, log, stop_after=stop_after)
    return current_orders(spark, target, log)


def incremental_line_load(spark: SparkSession, lines: DataFrame, target: str, log: str,
                          stop_after: int | None = None) -> DataFrame:
    """Loads new order lines; returns the lines table, which `clean_order_lines` would give for all of them."""
    load_landed(spark, lines.select(*LINE_COLUMNS), target, log, stop_after=stop_after)
    return current_lines(spark, target, log)
