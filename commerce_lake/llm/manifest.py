"""A Merkle manifest of a dataset: one root digest, and for each row the proof that it belongs to it.

Rows are leaves. The leaves of one language form a tree, and the roots of all
languages form the tree above them. Each level joins runs of `FANOUT` nodes. A
node lives in the row of its first leaf, so its siblings stand at fixed distances:
lag and lead columns at those offsets fetch them, masked by the node's slot in its
run and by the length of the run, and the row of the first child hashes the parent.

Trees are cut into pieces of `FANOUT` ** `LEVELS` leaves. One window over each piece
climbs `LEVELS` levels; the tops of all pieces are the leaves of the next climb. So
a language may hold any share of the rows, and no task sees more of it than pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_lake.session import checkpointed

FANOUT = 8
LEVELS = 3
PIECE = FANOUT ** LEVELS
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(*values: Column) -> Column:
    """SHA-256 of values that can't be taken for one another: "-" for NULL, else UTF-8 byte count, colon, value."""
    texts = [value.cast("string") for value in values]
    parts = [F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
             for text in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _placed(rows: DataFrame, tree: str, order: list[Column]) -> DataFrame:
    """Adds `at`, each row's place in its tree from 0, and `leaves`, the size of the tree.

    Rows are range-partitioned, so a large tree spans many tasks. Only one row for
    each tree in each partition is needed to count what stands before it.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(tree).asc_nulls_first(), *order]
    ranged = checkpointed(rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                          .withColumn("line", F.monotonically_increasing_id())
                          .withColumn("part", F.spark_partition_id()))
    runs = ranged.groupBy("part", tree).agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy(tree).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("part").alias("run_part"), F.col(tree).alias("run_tree"), "first",
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                       F.sum("rows").over(Window.partitionBy(tree)).alias("leaves"))
    return (ranged.join(runs, (F.col("part") == F.col("run_part")) & F.col(tree).eqNullSafe(F.col("run_tree")))
            .withColumn("at", F.col("line") - F.col("first") + F.col("before"))
            .drop("line", "part", "first", "before", "run_part", "run_tree"))


def _climbed(nodes: DataFrame) -> DataFrame:
    """Adds `top`, the node above each piece (in its first row), and `path`, the siblings on the way there."""
    piece = Window.partitionBy("tree", "piece").orderBy("at")
    so_far = piece.rowsBetween(Window.unboundedPreceding, 0)
    climbed = nodes.withColumn("piece", F.floor(F.col("at") / PIECE)).withColumn("top", F.col("node"))
    for level in range(LEVELS):
        stride = FANOUT ** level
        number = F.floor(F.col("at") / stride)
        slot, level_nodes = number % FANOUT, F.ceil(F.col("leaves") / stride)
        left = [F.when(slot >= i, F.lag("top", i * stride).over(piece)) for i in range(FANOUT - 1, 0, -1)]
        right = [F.when((slot + i < FANOUT) & (number + i < level_nodes), F.lead("top", i * stride).over(piece))
                 for i in range(1, FANOUT)]
        # A tree with one node left is complete; its higher levels have no siblings and no hashes.
        is_node = (F.col("at") % stride == 0) & (level_nodes > 1)
        climbed = climbed.withColumn("siblings", F.when(is_node, F.struct(
            F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))))
        parent = F.when(level_nodes > 1, F.sha2(F.concat("top", "siblings.right"), 256)).otherwise(F.col("top"))
        climbed = (climbed.withColumn(f"step{level}", F.last("siblings", ignorenulls=True).over(so_far))
                   .withColumn("top", F.when(F.col("at") % (stride * FANOUT) == 0, parent)))
    steps = [f"step{level}" for level in range(LEVELS)]
    return climbed.withColumn("path", F.filter(F.array(*steps), lambda step: step.isNotNull())).drop("siblings", *steps)


def _rooted(nodes: DataFrame) -> DataFrame:
    """Adds `root` and the whole `path` to it to nodes with `tree`, `at`, `leaves` and `node`."""
    largest = nodes.agg(F.max("leaves")).first()[0] or 0
    climbed = _climbed(nodes)
    tops = checkpointed(climbed.where(F.col("at") % PIECE == 0).select(
        "tree", F.col("piece").alias("at"), F.ceil(F.col("leaves") / PIECE).alias("leaves"), F.col("top").alias("node")))
    above = (_rooted(tops) if largest > PIECE else
             tops.withColumn("root", F.col("node")).withColumn("path", F.array().cast(climbed.schema["path"].dataType)))
    above = above.select("tree", F.col("at").alias("piece"), "root", F.col("path").alias("above"))
    return (climbed.drop("top").join(above, ["tree", "piece"])
            .withColumn("path", F.concat("path", "above")).drop("piece", "above"))


def with_proofs(leaves: DataFrame, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Adds the manifest's root and each row's proof to rows that hold their digest in `leaf`.

    Within a group, leaves ascend by `order`, equal ones by their digest. Groups
    ascend by value; NULL is a group of its own and comes first, as does a NULL in
    `order`. Every run of 8 nodes becomes one, until one is left. A group with a
    single row has that leaf as its root.

    All rows and columns stay. Added, or replaced if the input has them: `subroot`,
    the root of the row's group; `root`, that of all groups; and `path`, the digests
    to the left and right of the row's node at each level. `folded` leads from a leaf
    along its path to the root. An empty table has no root.
    """
    rows = leaves.drop("subroot", "root", "path")
    packed = rows.select(F.col(group).alias("tree_name"), F.col(order).alias("place"), F.col("leaf").alias("node"),
                         F.struct("*").alias("row"))
    placed = _placed(packed, "tree_name", [F.col("place").asc_nulls_first(), F.col("node").asc()])
    # Trees are told apart by number, which NULL has as well.
    names = placed.where("at = 0").select("tree_name", F.lit(0).alias("tree"))
    numbered = checkpointed(_placed(names, "tree", [F.col("tree_name").asc_nulls_first()]).select(
        F.col("tree_name").alias("name"), F.col("at").alias("number"), F.col("leaves").alias("trees")))
    nodes = (placed.join(numbered, F.col("tree_name").eqNullSafe(F.col("name")))
             .select("row", "node", "at", "leaves", F.col("number").alias("tree"), "trees"))
    rooted = _rooted(nodes).withColumnsRenamed({"root": "subroot", "path": "below"})
    subroots = checkpointed(rooted.where("at = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("at"), F.col("trees").alias("leaves"), F.col("subroot").alias("node")))
    above = _rooted(subroots).select(F.col("at").alias("tree"), "root", "path")
    return rooted.join(above, "tree").select("row.*", "subroot", "root", F.concat("below", "path").alias("path"))


def documents_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, and what it finds when a third of them have lost their capital letters.

    `folded_root` is what a document leads to as it is found, and `verified` tells
    whether that is the root. A document without capitals is not changed by losing them.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = F.when(changed, F.translate("text", UPPER, UPPER.lower())).otherwise(F.col("text"))
    leaves = checkpointed(documents.select("doc_id", "lang", digest(*others, F.col("text")).alias("leaf"),
                                           digest(*others, found).alias("found_leaf")))
    proof = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return (with_proofs(leaves)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
                    folded(F.col("found_leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
