"""Documents whose sets of word n-grams overlap strongly, as connected components.

The join is a sparse matrix product: documents are rows, n-grams are columns,
and the product of the matrix with its transpose counts the n-grams that two
documents share. Three steps keep it small while no link is lost:

1. The columns are hashed into blocks, more of them than the n-grams in which two
   linked documents of that size can differ. Linked documents agree on at least
   one whole block, so only documents that share the content of a block can link.
   Linked documents agree on more blocks than needed, so the most frequent ones
   are left out.
2. Documents connected by such shared blocks are brought together once, by
   their text. Very large sets are cut into parts, and each pair of parts is a
   task of its own.
3. Each task multiplies its incidence matrix in bands of columns. Pairs whose
   count, with all columns still to come, cannot reach the size-derived bound
   are dropped, and documents without an open pair leave the matrix.

Only one link per document and task leaves a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_lake.llm import words
from commerce_lake.llm.components import block_roots, connected_components, first_of_key
from commerce_lake.session import checkpointed

PART_DOCUMENTS = 1024
PART_NGRAMS = 1 << 19
COLUMN_BAND = 2048
CLASS_GROWTH = 1.5


def shared_bound(sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Fewest common n-grams with which sets of these sizes reach `percent` of their union."""
    return -(-percent * (sizes + others) // (100 + percent))


def _size_classes(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower bounds of the size classes up to `largest` and beyond, with differences and blocks for each.

    Differences are the most n-grams by which linked sets of a class can differ.
    There are enough blocks that even its smallest sets leave hardly ever so many
    of them empty that no filled one is sure to agree.
    """
    # A class spans so much that no set links with one beyond the next class.
    growth = max(CLASS_GROWTH, 100 / percent)
    bounds = [1, 2]
    while bounds[-2] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * growth)))
    lower, upper = np.array(bounds[:-1]), np.array(bounds[1:]) - 1
    differences = (100 - percent) * 2 * upper // (100 + percent)
    blocks, least = differences + 1.0, lower * percent / 100
    for _ in range(100):
        empty = blocks * np.exp(-least / blocks)
        short = (differences > 0) & (blocks - empty - 3 * np.sqrt(empty) < differences + 1)
        blocks = np.where(short & (blocks < 4 * differences + 4), blocks * 1.02 + 1, blocks)
    return lower, differences, blocks.astype(np.int64)


def block_keys(sets: words.Words, percent: int) -> tuple[words.Words, np.ndarray]:
    """Keys of each set's column blocks; two sets that link have keys in common.

    A set is cut up for its own size class, and for the next one if a larger set
    from there can still link with it. Linked sets differ in fewer blocks than
    either has filled, so they agree on a filled one. A set with too few filled
    blocks for that shows its empty ones as well.

    The lowest bit of a key tells its size class from the neighbouring ones. For
    each value of that bit, the second result says how many of a set's keys may be
    left out: linked sets agree on more than that, so if each leaves out its most
    frequent keys, by one order for all, they still have one in common.
    """
    sizes = np.diff(sets.offsets)
    lower, differences, blocks = _size_classes(int(sizes.max(initial=0)), percent)
    own = np.searchsorted(lower, sizes, "right") - 1
    up = np.flatnonzero((sizes > 0) & (100 * sizes >= percent * lower[own + 1]))
    rows = np.concatenate([np.flatnonzero(sizes), up])
    classes = np.concatenate([own[sizes > 0], own[up] + 1])
    blocks, counts = blocks[classes], sizes[rows]
    starts, firsts = (np.concatenate([[0], np.cumsum(n)]) for n in (blocks, counts))
    which = np.repeat(np.arange(len(rows)), counts)
    spread = words.mixed(sets.hashes[np.arange(firsts[-1]) - firsts[which] + sets.offsets[rows][which]])
    cells = starts[which] + ((spread >> np.uint64(32)) * blocks[which].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    content, filled = np.zeros(starts[-1], np.uint64), np.zeros(starts[-1], bool)
    np.add.at(content, cells, words.mixed(spread))
    filled[cells] = True
    row = np.repeat(np.arange(len(rows)), blocks)
    n_filled = np.bincount(row[filled], minlength=len(rows))
    shown = filled | (n_filled <= differences[classes])[row]
    place = (classes[row].astype(np.uint64) << np.uint64(32)) + (np.arange(starts[-1]) - starts[row]).astype(np.uint64)
    parity = classes & 1
    spare = np.zeros((len(sizes), 2), np.int64)
    spare[rows, parity] = np.maximum(n_filled - differences[classes] - 1, 0)
    keys = words.mixed(content + words.mixed(place + np.uint64(1))) & ~np.uint64(1) | parity[row].astype(np.uint64)
    keys, owner = keys[shown], rows[row[shown]]
    order = np.argsort(owner, kind="stable")
    return words.Words(keys[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1))), spare


def _ngram_sets(texts: pa.Array, size: int) -> words.Words:
    return words.distinct_of(words.ngrams_of(words.words_of(texts, lower=True), size, whole_if_short=True))


def _profiles(size: int, percent: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch):
                sets = _ngram_sets(part.column("text"), size)
                _, spare = block_keys(sets, percent)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(sets.offsets)),
                     pa.array(words.digests_of(sets).view(np.int64)), pa.array(spare[:, 0]), pa.array(spare[:, 1])],
                    ["doc_id", "n_ngrams", "digest", "spare_even", "spare_odd"])
    return profile


def _keys(size: int, percent: int):
    """Block keys of the documents; of equal sets that a task meets, only the first one shows them."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for part in words.text_slices(batch):
                sets = _ngram_sets(part.column("text"), size)
                digests, first = np.unique(words.digests_of(sets), return_index=True)
                new = np.zeros(part.num_rows, bool)
                new[first[[digest not in met for digest in digests.tolist()]]] = True
                met.update(digests.tolist())
                sizes = np.diff(sets.offsets)
                sets = words.Words(sets.hashes[np.repeat(new, sizes)], np.concatenate([[0], np.cumsum(sizes[new])]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").filter(pa.array(new)),
                                                  words.arrow_lists(block_keys(sets, percent)[0])], ["doc_id", "keys"])
    return keys


def _same_key_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each document to the first one with the same key."""
    for batch, first in first_of_key(batches, "key", "doc_id"):
        docs = batch.column("doc_id").to_numpy()
        pairs = np.unique(np.stack([docs, first], 1)[docs != first], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["doc_id", "other"])


def linked_rows(sets: words.Words, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose sets share at least `percent` of their union, from a banded matrix product."""
    sizes = np.diff(sets.offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, column, uses = np.unique(sets.hashes, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], column[shared]
    rank = np.cumsum(uses > 1) - 1
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], rank[column[order]]
    rows, bound = np.arange(len(sizes)), shared_bound(sizes[:, None], sizes[None, :], percent)
    left = np.bincount(owner, minlength=len(sizes))
    counts = np.zeros(bound.shape, np.float32)
    found = [np.zeros((0, 2), np.int64)]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_BAND):
        open_ = counts + np.minimum(left[rows][:, None], left[rows]) >= bound
        np.fill_diagonal(open_, False)
        keep = open_.any(1)
        rows, counts, bound = rows[keep], counts[np.ix_(keep, keep)], bound[np.ix_(keep, keep)]
        if not len(rows):
            break
        band = slice(*np.searchsorted(column, [start, start + COLUMN_BAND]))
        place = np.full(len(sizes), -1)
        place[rows] = np.arange(len(rows))
        at = place[owner[band]]
        incidence = np.zeros((len(rows), COLUMN_BAND), np.float32)
        incidence[at[at >= 0], column[band][at >= 0] - start] = 1
        counts += incidence @ incidence.T
        left = left - np.bincount(owner[band], minlength=len(sizes))
    if len(rows) and len(column):
        one, other = np.nonzero(np.triu(counts >= bound, 1))
        found.append(np.stack([rows[one], rows[other]], 1))
    pairs = np.concatenate(found)
    return pairs[:, 0], pairs[:, 1]


def _block_product(size: int, percent: int):
    def product(table: pa.Table) -> pa.Table:
        docs = table.column("doc_id").to_numpy()
        sets = _ngram_sets(table.column("text").combine_chunks(), size)
        order = np.argsort(docs, kind="stable")
        place = np.empty(len(docs), np.int64)
        place[order] = np.arange(len(docs))
        one, other = linked_rows(sets, percent)
        root = order[block_roots(place[one], place[other], len(docs))[place]]
        linked = root != np.arange(len(docs))
        return pa.table({"doc_id": docs[linked], "other": docs[root[linked]]})
    return product


def ngram_components(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents linked by word n-gram similarity, exactly.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A document's set holds its distinct runs of `size` words; a shorter
    text has its whole word sequence as the only one. Two documents link when
    their common n-grams make up at least `percent` of their union.

    Returns (doc_id, n_ngrams, component_id), one row per input row;
    `component_id` is the smallest doc_id that can be reached by links. NULL,
    empty and blank texts have an empty set and link with nothing. Rows that
    share a doc_id count as one document in the graph. A row without a doc_id
    joins the component of equal sets, and has none if there is no such set.
    Other columns of `documents` are ignored.
    """
    texts = documents.select("doc_id", "text")
    profiles = checkpointed(texts.mapInArrow(
        _profiles(size, percent), "doc_id long, n_ngrams long, digest long, spare_even long, spare_odd long"))
    # Equal sets are represented by their smallest document from here on.
    unique = checkpointed(profiles.where("n_ngrams > 0").groupBy("digest")
                          .agg(F.min("doc_id").alias("doc_id"), F.max("n_ngrams").alias("n_ngrams"))
                          .where("doc_id is not null"))
    # Keys take more room than anything else here, so they are made on the way to their only exchange.
    # Equal sets of different tasks show the same keys, which makes them candidates of each other.
    odd = F.col("key").bitwiseAND(F.lit(1))
    repeated = (texts.where("doc_id is not null").mapInArrow(_keys(size, percent), "doc_id long, keys array<long>")
                .select("doc_id", F.explode("keys").alias("key"))
                .withColumn("uses", F.count("*").over(Window.partitionBy("key"))).where("uses > 1"))
    # What many documents share, like a common line, is left out as far as it can't decide.
    frequent_first = Window.partitionBy("doc_id", odd).orderBy(F.desc("uses"), "key")
    spare = profiles.where("n_ngrams > 0").groupBy("doc_id").agg(F.min("spare_even").alias("even"), F.min("spare_odd").alias("odd"))
    keys = (repeated.withColumn("place", F.row_number().over(frequent_first)).join(spare, "doc_id")
            .where(F.col("place") > F.when(odd == 1, F.col("odd")).otherwise(F.col("even")))
            .select("doc_id", "key"))
    candidates = connected_components(
        keys.repartition("key").sortWithinPartitions("key")
        .mapInArrow(_same_key_links, "doc_id long, other long"), "doc_id", "other")

    member = unique.join(candidates.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    member = member.select("doc_id", "n_ngrams", F.coalesce("component", "doc_id").alias("near"))
    groups = member.groupBy("near").agg(
        F.count("*").alias("members"),
        F.ceil(F.greatest(F.count("*") / PART_DOCUMENTS, F.sum("n_ngrams") / PART_NGRAMS)).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), "parts")
    other = F.explode(F.expr("filter(sequence(0L, parts - 1), i -> parts = 1 or i <> part)"))
    placed = (member.join(groups.where("members > 1"), "near").withColumn("part", part)
              .select("doc_id", "near", "part", other.alias("with"))
              .select("doc_id", "near", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high")))
    links = (texts.join(placed, "doc_id").groupBy("near", "low", "high")
             .applyInArrow(_block_product(size, percent), "doc_id long, other long"))
    found = connected_components(links, "doc_id", "other").withColumnRenamed("node", "doc_id")

    by_digest = unique.join(found, "doc_id", "left").select(
        "digest", F.coalesce("component", "doc_id").alias("component_id"))
    return profiles.join(by_digest, "digest", "left").select(
        "doc_id", "n_ngrams", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those linked to one with a smaller doc_id; see `ngram_components`.

    Rows that repeat a doc_id stay together, and so do rows without one.
    """
    dropped = (ngram_components(documents, size, percent).where("component_id <> doc_id")
               .select("doc_id").distinct())
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share at least 90 % of their three-word shingles, with the component of each."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return ngram_components(documents, size=3, percent=90).withColumnRenamed("n_ngrams", "n_shingles")
