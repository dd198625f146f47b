"""Removes lines that several documents repeat, and keeps them in one document.

Most lines of a corpus occur once, so they needn't leave the task that reads them.
Two Bloom filters tell which may occur more often: one holds the lines seen once,
the other those seen again. Every task fills its own pair; where the first filters of
two tasks overlap, a line may have been seen by both, so the overlap goes to the
second. Only lines that the second filter knows are exchanged, counted exactly, and
given a document to stay in.

The filters have a fixed size. In a corpus with far more lines than they have bits, they let
more lines through to the exact count, and the result is the same.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.llm.rows import packed, unpacked
from commerce_lake.llm.words import text_slices
from commerce_lake.session import checkpointed

MIN_CHARS = 20
MIN_DOCUMENTS = 3
FILTER_BYTES = 1 << 24
SEGMENT_BYTES = 1 << 16
SPACE = b" \t\n\v\f\r"


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z in lower case; None for a short line."""
    key = line.strip(SPACE).lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _keys_of(texts: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """The different line keys of each text as pairs of 64-bit integers, and the row of each."""
    keys, rows = [], []
    for row, text in enumerate(texts):
        lines = (text.as_py() or "").encode().split(b"\n")
        found = {line_key(line, min_chars) for line in lines} - {None}
        keys += found
        rows += [row] * len(found)
    return np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2), np.array(rows, np.int64)


def _probes(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit of the two places of each key in a filter of `size` bytes."""
    places = keys.view(np.uint64) % np.uint64(8 * size)
    return (places >> np.uint64(3)).astype(np.int64), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8)


class SeenTwice:
    """A pair of Bloom filters: bits set by one key or more, and bits set by keys that may have come twice."""

    def __init__(self, size: int = FILTER_BYTES) -> None:
        self.once, self.twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)

    def add(self, keys: np.ndarray) -> None:
        """Notes keys, one row for each time that a key is seen."""
        _, first, counts = np.unique(keys[:, 0], return_index=True, return_counts=True)
        at, bit = _probes(keys[first], len(self.once))
        again = (counts > 1) | ((self.once[at] & bit) > 0).all(1)
        np.bitwise_or.at(self.twice, at[again], bit[again])
        np.bitwise_or.at(self.once, at, bit)


def maybe_repeated(twice: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the second filter knows each key; it knows all that were seen twice."""
    at, bit = _probes(keys, len(twice))
    return ((twice[at] & bit) > 0).all(1)


def _partial_filters(min_chars: int, size: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, any_row = SeenTwice(size), False
        for batch in batches:
            for part in text_slices(batch):
                keys, _ = _keys_of(part.column("text"), min_chars)
                if len(keys):
                    seen.add(keys)
                    any_row = True
        for start in range(0, size if any_row else 0, SEGMENT_BYTES):
            once, twice = (bits[start:start + SEGMENT_BYTES] for bits in (seen.once, seen.twice))
            if once.any():
                yield pa.RecordBatch.from_pydict({
                    "segment": [start // SEGMENT_BYTES], "once": [zlib.compress(once.tobytes(), 1)],
                    "twice": [zlib.compress(twice.tobytes(), 1)]})
    return fill


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter of all tasks together, segment by segment; rows come sorted by segment."""
    current, once, twice = None, None, None
    for batch in batches:
        for segment, *parts in zip(*(batch.column(name).to_pylist() for name in ("segment", "once", "twice"))):
            new_once, new_twice = (np.frombuffer(zlib.decompress(bits), np.uint8) for bits in parts)
            if segment != current:
                if current is not None:
                    yield pa.RecordBatch.from_pydict({"segment": [current], "twice": [zlib.compress(twice.tobytes(), 1)]})
                current, once, twice = segment, new_once, new_twice
            else:
                twice = twice | new_twice | (once & new_once)
                once = once | new_once
    if current is not None:
        yield pa.RecordBatch.from_pydict({"segment": [current], "twice": [zlib.compress(twice.tobytes(), 1)]})


def repeat_filter(texts: DataFrame, min_chars: int = MIN_CHARS, size: int = FILTER_BYTES) -> np.ndarray:
    """A Bloom filter of `size` bytes that knows every line key of more than one row of `texts`."""
    segments = (texts.select("text").mapInArrow(_partial_filters(min_chars, size), "segment long, once binary, twice binary")
                .repartition("segment").sortWithinPartitions("segment")
                .mapInArrow(_merged, "segment long, twice binary"))
    twice = np.zeros(size, np.uint8)
    for row in segments.collect():
        start = row.segment * SEGMENT_BYTES
        twice[start:start + SEGMENT_BYTES] = np.frombuffer(zlib.decompress(row.twice), np.uint8)
    return twice


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                   filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """The lines to drop from each document: (text_key, keys), where text_key hashes doc_id and text.

    See `without_repeated_lines` for the rules.
    """
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text").where("text is not null")
    twice = documents.sparkSession.sparkContext.broadcast(
        zlib.compress(repeat_filter(texts, min_chars, filter_bytes).tobytes(), 1))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(zlib.decompress(twice.value), np.uint8)
        for batch in batches:
            for part in text_slices(batch):
                keys, rows = _keys_of(part.column("text"), min_chars)
                maybe = maybe_repeated(known, keys)
                rows = pa.array(rows[maybe])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), part.column("text_key").take(rows),
                     pa.array(keys[maybe, 0]), pa.array(keys[maybe, 1])], ["doc_id", "text_key", "high", "low"])

    held = checkpointed(texts.mapInArrow(suspects, "doc_id long, text_key long, high long, low long"))
    kept_in = checkpointed(
        held.groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents).drop("documents"))
    return (held.join(kept_in, ["high", "low"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("text_key").agg(F.collect_set(F.struct("high", "low")).alias("keys")))


def _without(min_chars: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts, counts = [], []
                for text, keys in zip(part.column("text"), part.column("keys")):
                    text = text.as_py()
                    kept = lines = (text or "").split("\n")
                    if keys.is_valid:
                        pairs = np.stack([keys.values.field(name).to_numpy() for name in ("high", "low")], 1)
                        gone = {pair.tobytes() for pair in pairs}
                        kept = [line for line in lines if line_key(line.encode(), min_chars) not in gone]
                        text = "\n".join(kept)
                    texts.append(text)
                    counts.append((len(lines), len(lines) - len(kept)))
                n_lines, n_dropped = zip(*counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.string()), part.column("row"), pa.array(n_lines, pa.int64()),
                     pa.array(n_dropped, pa.int64())], ["text", "row", "n_lines", "n_dropped"])
    return drop


def without_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                           filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """The documents without lines that others repeat.

    Lines are told apart without outer ASCII white space, and A-Z count as a-z. A
    line of at least `min_chars` characters in at least `min_documents` documents
    stays only in the one with the largest doc_id, as often as it stands there.
    Shorter lines and all others are kept.

    All rows and columns stay. Added, or replaced if the input has them: `n_lines`,
    the lines that a text had, and `n_dropped`, those that it lost. NULL and empty
    texts have one empty line and stay as they are. Repeated rows count as documents
    of their own; rows that share the largest doc_id all keep the line. A missing
    doc_id counts as the smallest.
    """
    keys = repeated_lines(documents, min_chars, min_documents, filter_bytes)
    documents = documents.drop("n_lines", "n_dropped")
    rows = packed(documents, F.xxhash64("doc_id", "text").alias("text_key")).join(keys, "text_key", "left")
    schema = rows.select("text", "row", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    return unpacked(rows.mapInArrow(_without(min_chars), schema), documents.columns, "n_lines", "n_dropped")


def lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, how many of them other documents repeat, and a digest of what is kept."""
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(texts).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
