"""Connected components of links between rows, within one block of rows and across a cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_lake.session import checkpointed


def block_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For rows 0..size-1 joined by the pairs (left, right): the smallest row that each can reach."""
    roots = np.arange(size)
    while True:
        low = np.minimum(roots[left], roots[right])
        new = roots.copy()
        np.minimum.at(new, roots[left], low)
        np.minimum.at(new, roots[right], low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def first_of_key(batches: Iterator[pa.RecordBatch], key: str, value: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch of rows sorted by an integer `key`, with the `value` of the first row that has the same key.

    Rows stream by, so a key may hold any number of them.
    """
    last_key, last_value = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, values = (batch.column(c).to_numpy() for c in (key, value))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        new[0] = keys[0] != last_key
        first = np.concatenate([[last_value], values[new]])[np.cumsum(new)]
        last_key, last_value = keys[-1], first[-1]
        yield batch, first


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest id that each linked id can reach, as rows (node, component).

    `links` holds pairs of 64-bit ids; rows with a NULL id are ignored. Ids
    without a link to another id have no row, and neither has the smallest id
    of each component. Every round points each id at the smallest id it knows
    and then at what that one points at, so long chains shorten to half; ids
    with very many links are combined before they are shuffled.
    """
    edges = checkpointed(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
        .where(f"`{left}` is not null and `{right}` is not null and node <> low").distinct())
    state = None
    while True:
        lowest = checkpointed(edges.groupBy("node").agg(F.min("low").alias("lowest")))
        siblings = (edges.join(lowest, "node").where("low <> lowest")
                    .select(F.col("low").alias("node"), F.col("lowest").alias("low")))
        known = siblings.unionByName(lowest.withColumnRenamed("lowest", "low"))
        beyond = lowest.select(F.col("node").alias("low"), F.col("lowest").alias("beyond"))
        edges = checkpointed(known.join(beyond, "low", "left")
                             .select("node", F.coalesce("beyond", "low").alias("low")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.withColumnRenamed("low", "component")
        state = now
