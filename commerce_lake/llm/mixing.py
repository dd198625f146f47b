"""Mixes documents of several sources to target weights by capped water-filling.

Targets: every source gets its share of the budget by weight; a source that
would be read more often than allowed is clamped there, and what it leaves is
shared among the others by weight, until nobody is above the limit.

Samples: whole repetitions of a source take every document. The fractional one
takes documents in a seeded random order up to the target. Running totals come
from a histogram of that order, so a source of any size is never in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_lake.llm.rows import unused_name
from commerce_lake.operators.ordering import ranked_running_sum
from commerce_lake.session import checkpointed

BINS = 1024


def n_words(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_filled(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Adds `target` to sources with (source_size, weight): shares of `budget` by weight, capped at `max_epochs` sizes.

    When the budget exceeds what all sources may give, each one gets its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        rest = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)).alias("clamped"),
                           F.sum(F.when(full, 0.0).otherwise(F.col("weight").cast("double"))).alias("weight")).first()
        raised = (budget - rest["clamped"]) / rest["weight"] if rest["weight"] else level
        if raised <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))
        level = raised


def _fill(sized: DataFrame, gaps: DataFrame) -> DataFrame:
    """Takes further documents in random order while they fit into their source's gap."""
    # Gaps are joined bin by bin, so the rows of a large source are spread over many tasks.
    gaps = gaps.withColumn("bin", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))))
    fitting = (sized.where("not extra and size > 0").withColumn("bin", F.floor(F.col("draw") * BINS))
               .join(gaps, ["source_key", "bin"]).where("size <= gap")
               .select("row", "source_key", "size", "draw", "gap", "bin"))
    by_bin = Window.partitionBy("source_key").orderBy("bin")
    bins = (fitting.groupBy("source_key", "bin").agg(F.sum("size").alias("held"))
            .withColumn("before", F.sum("held").over(by_bin) - F.col("held")))
    placed = fitting.join(bins, ["source_key", "bin"]).where("before < gap")
    whole = placed.where("before + held <= gap").select("row")
    in_bin = Window.partitionBy("source_key", "bin").orderBy("draw", "row")
    cut = (placed.where("before + held > gap").withColumn("sum", F.sum("size").over(in_bin))
           .where("before + sum <= gap").select("row"))
    return whole.unionByName(cut)


def mixed_documents(documents: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: int = 2,
                    seed: int = 0) -> DataFrame:
    """How often each document is read in a mixture of sources.

    `weights` holds one row (source, weight) per source, NULL included; documents
    of sources without a weight are not read. The mixture has `share` times the
    words of all documents, as far as `max_epochs` readings of each source allow.

    Returns one row per input row: doc_id, key (a hash of doc_id, text and source),
    size in words, source_size, target (words wanted from the source) and times. A
    source comes as near to its target as its documents fit: what is missing is
    less than the smallest document left out. Texts without
    words have size 0 and are read as often as the whole repetitions of their
    source. The same rows and seed give the same mixture.
    """
    sized = checkpointed(documents.select(
        "doc_id", F.xxhash64("doc_id", "text", "source").alias("key"), F.xxhash64("source").alias("source_key"),
        n_words("text").alias("size"))
        .withColumn("draw", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 52)) / float(1 << 52))
        .withColumn("row", F.monotonically_increasing_id()))
    weights = weights.select(F.xxhash64("source").alias("source_key"), "weight")
    sources = checkpointed(sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
                           .join(weights, "source_key", "left").fillna(0, ["weight"]))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = checkpointed(
        water_filled(sources, share * total, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0)))
    sized, filled = sized.withColumn("extra", F.lit(False)), None
    while True:
        held = checkpointed(sized.groupBy("source_key").agg(F.sum(F.when(F.col("extra"), F.col("size")).otherwise(0)).alias("held")))
        before, filled = filled, held.agg(F.sum("held")).first()[0]
        if filled == before:
            break
        gaps = sources.join(held, "source_key").select(
            "source_key", (F.col("target") - F.col("epochs") * F.col("source_size") - F.col("held")).alias("gap"))
        taken = _fill(sized, gaps).withColumn("now", F.lit(True))
        sized = checkpointed(sized.join(taken, "row", "left")
                             .withColumn("extra", F.col("extra") | F.coalesce("now", F.lit(False))).drop("now"))
    return sized.join(sources, "source_key").select(
        "doc_id", "key", "size", "source_size", "target",
        (F.col("epochs") + F.col("extra").cast("int")).cast("int").alias("times"))


def repeated_weights(documents: DataFrame, weights: list[int]) -> DataFrame:
    """Gives the sources, by code point with NULL last, the weights in turn; there may be any number of sources."""
    sources = documents.select("source").distinct().withColumn("one", F.lit(1))
    turn = (F.col("rank") - 1) % len(weights)
    return ranked_running_sum(sources, [F.col("source").asc_nulls_last()], "one").select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"))


def mixture(documents: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: int = 2,
            seed: int = 0) -> DataFrame:
    """The documents of the mixture with all their columns, each as many times as it is read.

    Columns stay, whatever their names. Rows with equal doc_id, text and source are
    read equally often, rounded up.
    """
    key, times, copy = (unused_name(documents, name) for name in ("mixture_key", "mixture_times", "mixture_copy"))
    taken = (mixed_documents(documents, weights, share, max_epochs, seed).where("times > 0").groupBy("key")
             .agg(F.ceil(F.sum("times") / F.count("*")).cast("int").alias("times")).toDF(key, times))
    return (documents.join(taken, F.xxhash64(documents["doc_id"], documents["text"], documents["source"]) == F.col(key))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(key, times, copy))


def mixed_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Sources weighing 3, 1, 2 in turn share one and a half times the words of all documents, each read twice at most."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    mixed = mixed_documents(documents, repeated_weights(documents, [3, 1, 2]), share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("times")).alias("taken"))
