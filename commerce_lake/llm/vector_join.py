"""Near-equal embeddings of one label, found by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least c have a squared distance of at most
2 - 2c. Cut into blocks of coordinates, some block holds no more than its share
of that. So each block is joined by itself: vectors meet in cells along the
block's first coordinate, as wide as its largest allowed difference, and pairs
beyond the block's budget are dropped. A random rotation beforehand spreads the
distance evenly over the blocks. The union of all blocks' candidates is checked
by the exact cosine, each pair in the first block that lets it pass.

Cells of any size are cut into parts, and what leaves a task is a count and one
link per vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.llm.components import block_roots, connected_components
from commerce_lake.session import checkpointed

BLOCK_SIZE = 8
PART_ROWS = 2048
SLACK = 1e-9


def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors with `size` components."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def _reach(size: int, cosine: float) -> float:
    """Largest distance within one block of vectors with `size` components."""
    return float(np.sqrt((2 - 2 * cosine) / -(-size // BLOCK_SIZE) + SLACK))


def _cells(cosine: float):
    """A row for each block and cell that a vector belongs to, or that lies within its reach."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v.as_py(), np.float64) for v in batch.column("embedding")]
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                units = np.stack([vectors[row] for row in rows])
                units /= np.abs(units).max(1, keepdims=True)
                units = units / np.linalg.norm(units, axis=1, keepdims=True) @ _rotation(int(size))
                reach = _reach(int(size), cosine)
                firsts = units[:, ::BLOCK_SIZE]
                home = np.floor(firsts / (2 * reach)).astype(np.int64)
                packed = pa.array([unit.tobytes() for unit in units], pa.binary())
                for shift in (-1, 0, 1):
                    near = np.floor((firsts + shift * reach) / (2 * reach)).astype(np.int64)
                    row, block = np.nonzero((near != home) | (shift == 0))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("group").take(pa.array(rows[row])), batch.column("vec_id").take(pa.array(rows[row])),
                         batch.column("copies").take(pa.array(rows[row])), pa.array(np.full(len(row), size, np.int32)),
                         pa.array(block.astype(np.int32)), pa.array(near[row, block]),
                         pa.array(np.full(len(row), shift == 0)), packed.take(pa.array(row))],
                        ["group", "vec_id", "copies", "size", "block", "cell", "home", "unit"])
    return cells


def _verified(cosine: float):
    """Counts and links of the vectors at home in a part of a cell."""
    def verified(table: pa.Table) -> pa.Table:
        block, size = table.column("block")[0].as_py(), table.column("size")[0].as_py()
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        side = table.column("side").to_numpy()
        units = np.frombuffer(b"".join(table.column("unit").to_pylist()), np.float64).reshape(-1, size)
        mine, theirs = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        own = slice(block * BLOCK_SIZE, (block + 1) * BLOCK_SIZE)
        budget = _reach(size, cosine) ** 2
        left, right = units[mine][:, own], units[theirs][:, own]
        apart = (left ** 2).sum(1)[:, None] + (right ** 2).sum(1) - 2 * left @ right.T
        one, other = np.nonzero(apart <= budget + SLACK)
        links = [np.zeros((0, 2), np.int64)]
        for start in range(0, len(one), 1 << 17):
            a, b = mine[one[start:start + (1 << 17)]], theirs[other[start:start + (1 << 17)]]
            close = (np.einsum("ij,ij->i", units[a], units[b]) >= cosine) & (ids[a] != ids[b])
            a, b = a[close], b[close]
            # The first block within its budget counts the pair; sums run in one order wherever the pair is seen.
            first = np.full(len(a), -1)
            for at in range(block + 1):
                gap = np.zeros(len(a))
                for column in range(at * BLOCK_SIZE, min(size, (at + 1) * BLOCK_SIZE)):
                    gap += (units[a, column] - units[b, column]) ** 2
                first = np.where((first < 0) & (gap <= budget), at, first)
            links.append(np.stack([a, b], 1)[first == block])
        a, b = np.concatenate(links).T
        counts = np.bincount(a, copies[b], len(ids)).astype(np.int64)
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        root = order[block_roots(place[a], place[b], len(ids))[place]]
        told = (counts > 0) | (root != np.arange(len(ids)))
        return pa.table({"vec_id": ids[told], "n_links": counts[told], "other": ids[root[told]]})
    return verified


def similar_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links vectors of one label whose cosine is at least `cosine`.

    Cosines are computed in double precision. Vectors that are NULL, empty or
    zero, or that hold NULL or non-finite components, link with nothing, and
    neither do those without a label; vectors of different lengths never link.

    Returns (vec_id, n_links, component_id, kept), one row per input row:
    `n_links` counts the other rows that it links with, `component_id` is the
    smallest vec_id that can be reached by links, and `kept` marks the rows that
    represent their component. Other columns are ignored.
    """
    vectors = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    limit = F.lit(float("inf"))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit)))
    vectors = vectors.withColumn("group", F.when(usable, F.xxhash64("label", "embedding")))
    # Equal vectors of a label are joined once and counted as often as they occur.
    unique = checkpointed(vectors.where("group is not null").groupBy("group").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")))
    cells = (unique.select(F.xxhash64("label").alias("group"), "vec_id", "copies", "embedding")
             .mapInArrow(_cells(cosine), "group long, vec_id long, copies long, size int, block int, cell long, "
                                         "home boolean, unit binary"))
    keys = ["group", "size", "block", "cell"]
    parts = cells.groupBy(*keys).agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    own = F.pmod(F.xxhash64("vec_id"), "parts")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    # Side 0 holds the vectors at home in the cell, side 1 all that they are compared with.
    placed = (cells.join(parts, keys).withColumn("part", own)
              .withColumn("side", F.explode(F.expr("if(home, array(0, 1), array(1))")))
              .withColumn("against", F.explode(every))
              .withColumn("left", F.when(F.col("side") == 0, F.col("part")).otherwise(F.col("against")))
              .withColumn("right", F.when(F.col("side") == 0, F.col("against")).otherwise(F.col("part"))))
    found = checkpointed(placed.groupBy(*keys, "left", "right").applyInArrow(
        _verified(cosine), "vec_id long, n_links long, other long"))
    components = connected_components(found, "vec_id", "other").withColumnRenamed("node", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("links"))
    by_group = (unique.join(counts, "vec_id", "left").join(components, "vec_id", "left")
                .select("group", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                        F.coalesce("component", "vec_id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id", "group").join(by_group, "group", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings with their near-equal ones of the same label."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
