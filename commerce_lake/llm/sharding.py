"""Deals documents into shards of near-equal bytes by a histogram sort.

Documents are ordered by (hash of the text, doc_id). The borders between shards
are found without moving a document: each round counts the exact bytes below
many candidate keys, keeps for every border the gap between two candidates that
holds it, and cuts only those gaps further. Then every row is exchanged once.

Copies of a text have the same hash, so they lie side by side and share a shard
unless moving a border to their edge would cost more than 2 % of a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_lake.session import checkpointed

ROW_BYTES = 16
PROBES = 2048
TOLERANCE = 0.002
COPIES_TOLERANCE = 0.02
SLOT_ROWS = 1 << 20


def _split_keys(keyed: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """First (hash, tie) of shards 1, 2, ... such that each holds its share of bytes within `tolerance`."""
    spark = keyed.sparkSession
    whole = keyed.agg(F.sum("size"), F.min("hash"), F.max("hash"), F.min("tie"), F.max("tie")).first()
    if whole[0] is None:
        return []
    total, least_hash, most_hash, least_tie, most_tie = whole
    slack, copies_slack = tolerance * total / shards, COPIES_TOLERANCE * total / shards
    # One gap for each border: bytes below it, then the range of keys that it still spans.
    gaps = {border: (0, "hash", 0, least_hash, most_hash) for border in range(1, shards)}
    found: dict[int, tuple[int, int]] = {}
    while gaps:
        spans = sorted(set(gaps.values()))
        table = spark.createDataFrame([(i, *span[1:]) for i, span in enumerate(spans)],
                                      "gap int, by string, within long, low long, high long")
        value = F.when(F.col("by") == "hash", F.col("hash")).otherwise(F.col("tie"))
        inside = value.between(F.col("low"), F.col("high")) & ((F.col("by") == "hash") | (F.col("hash") == F.col("within")))
        width = (F.col("high").cast("decimal(20,0)") - F.col("low") + 1)
        step = F.ceil(width / PROBES).cast("decimal(20,0)")
        probe = F.floor((value.cast("decimal(20,0)") - F.col("low")) / step).cast("int")
        counted = (keyed.join(F.broadcast(table), inside)
                   .groupBy("gap", probe.alias("probe"))
                   .agg(F.sum("size").alias("size"), F.min(value).alias("low"), F.max(value).alias("high"))
                   .orderBy("gap", "probe").collect())
        bins: dict[int, list] = {}
        for row in counted:
            bins.setdefault(row["gap"], []).append(row)
        for border, span in list(gaps.items()):
            below, by, within = span[:3]
            wanted = total * border / shards
            for row in bins[spans.index(span)]:
                under, over = wanted - below, below + row["size"] - wanted
                if over < -slack:
                    below += row["size"]
                    continue
                one = row["low"] == row["high"]
                if min(under, abs(over)) <= (copies_slack if one and by == "hash" else slack) or one and by == "tie":
                    key = row["low"] if under < abs(over) else row["high"] + 1
                    found[border] = (key, least_tie) if by == "hash" else (within, key)
                    del gaps[border]
                else:
                    gaps[border] = ((below, "tie", row["low"], least_tie, most_tie) if one
                                    else (below, by, within, row["low"], row["high"]))
                break
            else:
                found[border] = (most_hash, most_tie + 1)
                del gaps[border]
    return [found[border] for border in range(1, shards)]


def _shard_of(splits: list[tuple[int, int]]) -> Column:
    """Number of split keys at or below a row's key, by halving."""
    def among(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        hash_, tie = splits[middle]
        below = (F.col("hash") < hash_) | ((F.col("hash") == hash_) & (F.col("tie") < tie))
        return F.when(below, among(low, middle)).otherwise(among(middle + 1, high))
    return among(0, len(splits))


def shards_by_bytes(documents: DataFrame, shards: int = 40, tolerance: float = TOLERANCE) -> DataFrame:
    """Assigns documents to shards 0 to `shards` - 1 of near-equal bytes.

    A document weighs its UTF-8 bytes (none for NULL) plus 16. Each shard's size
    is within `tolerance` of its share; borders next to copies of one text or to a
    document larger than that may be off by more.

    Returns one row per input row: doc_id, size, text_crc32, shard, slot; slots
    count a shard's documents from 0 without gaps. Repeated rows and rows without
    a doc_id each get a slot of their own.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = checkpointed(documents.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("hash"), F.coalesce("doc_id", F.lit(-1)).cast("long").alias("tie")))
    placed = keyed.withColumn("shard", _shard_of(_split_keys(keyed, shards, tolerance)))
    # Slots are counted within parts of a shard, so a shard never has to fit into one task.
    parts = max(1, keyed.count() // (shards * SLOT_ROWS))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("tie"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part")
    starts = (placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
              .select("shard", "part", (F.sum("rows").over(before) - F.col("rows")).alias("start")))
    in_part = Window.partitionBy("shard", "part").orderBy("hash", "tie")
    return (placed.withColumn("slot", F.row_number().over(in_part) - 1)
            .join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("start")).cast("long").alias("slot")))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    placed = shards_by_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
