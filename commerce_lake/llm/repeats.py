"""Long word passages that repeat an earlier document, found by seeding and extending.

Every window of `length` words holds seeds: the hashes of its runs of a few
words. The smallest one is its anchor, so equal windows have equal anchors
wherever they stand, and neighbouring windows mostly share theirs. Documents
meet on anchors first; that leaves out all text without a repeated anchor. Each
repeated anchor is then extended to the left and right through the windows that
hold it, and what matches an earlier document is merged into maximal passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.llm import words
from commerce_lake.llm.components import first_of_key
from commerce_lake.session import checkpointed

SEED_WORDS = 15


def _sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each `span` consecutive values."""
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def window_anchors(found: words.Words, length: int, seed: int) -> tuple[words.Words, np.ndarray]:
    """Hashes of all windows of `length` words, and the anchor of each."""
    windows = words.ngrams_of(found, length)
    if not len(windows.hashes):
        return windows, windows.hashes
    seeds = words.ngrams_of(found, seed)
    smallest = _sliding_min(seeds.hashes, length - seed + 1)
    shift = np.repeat(seeds.offsets[:-1] - windows.offsets[:-1], np.diff(windows.offsets))
    return windows, smallest[np.arange(len(windows.hashes)) + shift]


def _anchors(length: int, seed: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch):
                windows, anchor = window_anchors(words.words_of(part.column("text")), length, seed)
                lists = words.arrow_lists(words.distinct_of(words.Words(anchor, windows.offsets)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "anchors"])
    return anchors


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, anchor) for each anchor that stands in more than one document."""
    for batch, first in first_of_key(batches, "anchor", "doc_id"):
        docs, anchors = batch.column("doc_id").to_numpy(), batch.column("anchor").to_numpy()
        other = docs != first
        firsts = np.unique(np.stack([first[other], anchors[other]], 1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([docs[other], firsts[:, 0]])),
                                          pa.array(np.concatenate([anchors[other], firsts[:, 1]]))],
                                         ["doc_id", "anchor"])


def _extended(length: int, seed: int):
    """The windows around the shared anchors of each text."""
    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch):
                windows, anchor = window_anchors(words.words_of(part.column("text")), length, seed)
                shared = part.column("anchors")
                keep = np.zeros(len(anchor), bool)
                for row in range(part.num_rows):
                    own = slice(windows.offsets[row], windows.offsets[row + 1])
                    keep[own] = np.isin(anchor[own].view(np.int64), shared[row].values.to_numpy())
                at = np.flatnonzero(keep)
                # A word said over and over makes equal windows in a row; they go as one.
                new = np.ones(len(at), bool)
                owner = np.repeat(np.arange(part.num_rows), np.diff(windows.offsets))[at]
                new[1:] = (np.diff(windows.hashes[at]) != 0) | (np.diff(at) > 1) | (np.diff(owner) > 0)
                runs = np.diff(np.append(np.flatnonzero(new), len(at)))
                at, owner = at[new], owner[new]
                starts = at - windows.offsets[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows.hashes[at].view(np.int64)), pa.array(part.column("doc_id").to_numpy()[owner]),
                     pa.array(starts.astype(np.int32)), pa.array((starts + runs - 1 + length).astype(np.int32))],
                    ["window", "doc_id", "start", "end"])
    return extended


def _seen_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that also stand in a document with a smaller id; rows come sorted by window and id."""
    for batch, first in first_of_key(batches, "window", "doc_id"):
        later = pa.array(batch.column("doc_id").to_numpy() != first)
        yield batch.select(["doc_id", "start", "end"]).filter(later)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins overlapping and touching ranges of each document."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        passages = []
        for ranges in batch.column("ranges"):
            starts, ends = (np.sort(ranges.values.field(side).to_numpy()) for side in ("start", "end"))
            cut = np.flatnonzero(starts[1:] > ends[:-1])
            passages.append([{"start": start, "end": end} for start, end in
                             zip(starts[np.append(0, cut + 1)].tolist(), ends[np.append(cut, -1)].tolist())])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(passages, kind)], ["doc_id", "passages"])


def repeated_passages(documents: DataFrame, length: int = 50, seed: int = SEED_WORDS) -> DataFrame:
    """Word passages of at least `length` words that stand in a document with a smaller doc_id.

    Words are runs of characters other than ASCII white space, compared exactly.
    Every run of `length` words is compared with all documents as they came, so a
    passage counts as repeated even if its first occurrence repeats something
    itself. Repeats within one document do not count.

    Returns (doc_id, passages) for documents that have any; `passages` holds
    maximal, non-overlapping ranges {start, end} of word positions, end exclusive.
    NULL, empty and shorter texts have none, and so have rows without a doc_id.
    Rows that share a doc_id count as one document. Other columns are ignored.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    anchors = texts.mapInArrow(_anchors(length, seed), "doc_id long, anchors array<long>")
    shared = checkpointed(
        anchors.select("doc_id", F.explode("anchors").alias("anchor"))
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_shared_anchors, "doc_id long, anchor long")
        .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    windows = texts.join(shared, "doc_id").mapInArrow(
        _extended(length, seed), "window long, doc_id long, start int, end int")
    ranges = (windows.repartition("window").sortWithinPartitions("window", "doc_id")
              .mapInArrow(_seen_before, "doc_id long, start int, end int")
              .groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges")))
    return ranges.mapInArrow(_merged, "doc_id long, passages array<struct<start: int, end: int>>")


def _without_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for text, passages in zip(batch.column("text"), batch.column("passages")):
            found = (text.as_py() or "").encode().split()
            kept, last = [], 0
            for passage in passages.as_py() or []:
                kept += found[last:passage["start"]]
                last = passage["end"]
            kept += found[last:]
            counts.append((len(found), len(found) - len(kept), b" ".join(kept).decode()))
        n_words, n_removed, text = zip(*counts) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(text, pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def without_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Texts without the passages that repeat an earlier document.

    Returns (doc_id, n_words, n_removed, text), one row per input row, with the
    words that stay joined by single spaces. See `repeated_passages`.
    """
    texts = documents.select("doc_id", "text")
    return texts.join(repeated_passages(documents, length), "doc_id", "left").mapInArrow(
        _without_passages, "doc_id long, n_words long, n_removed long, text string")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeat an earlier document in passages of 50 words or more, and a digest of the rest."""
    cleaned = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
