"""Merging the files of a published table keeps every row and leaves tidy months alone; rows are made up for the tests."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from commerce_lake.plans import recurring
from commerce_lake.plans.compaction import compact_months
from commerce_lake.sources.catalog import register_table

KB = 1 << 10
SMALL, LARGE = 16 * KB, 64 * KB
#: Rows and files per month: many small files, a tidy month, rows without a month, a file that is too large.
MONTHS = {202301: (2000, 10), 202302: (700, 1), None: (20, 2), 202303: (3000, 1)}


@pytest.fixture
def runs(spark) -> recurring.RecurringRun:
    runs = recurring.RecurringRun(spark, tempfile.mkdtemp(prefix="compaction-"), f"items_{uuid.uuid4().hex[:12]}")
    path = runs.lake.path("delivery", runs.table)
    for month, (rows, files) in MONTHS.items():
        # Digests don't compress, so file sizes follow the number of rows.
        (spark.range(rows).repartition(files).select("id", F.sha2(F.col("id").cast("string"), 256).alias("digest"),
                                                     F.lit(month).cast("int").alias("order_month"))
         .write.mode("append").partitionBy("order_month").parquet(path))
    register_table(spark, runs.table, path)
    return runs


def _rows(spark, runs) -> list:
    return sorted(spark.table(runs.table).select("id", "digest", "order_month").collect(), key=repr)


def _files(spark, runs) -> dict:
    sizes = spark.read.format("binaryFile").load(runs.lake.path("delivery", runs.table)).select("order_month", "path", "length")
    found: dict = {}
    for month, path, length in sizes.collect():
        found.setdefault(month, {})[path] = length
    return found


def test_files_are_merged_within_months(spark, runs):
    rows, before = _rows(spark, runs), _files(spark, runs)
    report = {r.order_month: (r.n_lines, r.files_before, r.files_after)
              for r in compact_months(runs, SMALL, LARGE).collect()}
    after = _files(spark, runs)
    assert _rows(spark, runs) == rows
    assert report == {month: (*MONTHS[month], len(after[month])) for month in MONTHS}
    assert after[202302] == before[202302] and len(after[None]) == 1 and len(after[202301]) > 1
    assert all(sum(size < SMALL for size in files.values()) < 2 and max(files.values()) <= LARGE for files in after.values())
    compact_months(runs, SMALL, LARGE)
    assert _files(spark, runs) == after


def test_a_stop_while_months_are_replaced_loses_no_row(spark, runs, monkeypatch):
    rows, replace = _rows(spark, runs), recurring.replace_months

    def half_replaced(spark, rows, table, months):
        # January is gone, as after a stop between removing its old files and placing the new ones.
        replace(spark, rows.where("order_month IS NULL OR order_month <> 202301"), table, months)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(recurring, "replace_months", half_replaced)
        with pytest.raises(InterruptedError):
            compact_months(runs, SMALL, LARGE)
    assert len(_rows(spark, runs)) < len(rows)
    again = recurring.RecurringRun(spark, runs.lake.root, runs.table)
    compact_months(again, SMALL, LARGE)
    assert _rows(spark, again) == rows
    assert all(sum(size < SMALL for size in files.values()) < 2 for files in _files(spark, again).values())
