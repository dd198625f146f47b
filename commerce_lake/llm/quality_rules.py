"""Quality rules for documents, with lines that many documents of one source share counted as boilerplate.

Lines are compared by a hash of their words in lower case, so white space and
case do not matter. A line is boilerplate when more than a share of the distinct
texts of its source hold it. Copies of one text count once, so a text that was
crawled many times does not turn into boilerplate by that alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.llm import words
from commerce_lake.llm.rows import unused_name
from commerce_lake.session import checkpointed

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LINE_TEXTS = 10
MAX_LINE_PERCENT = 5
MIN_OWN_PERCENT = 30
SYMBOLS = "#*$%&|<>"

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated_words(found: words.Words) -> np.ndarray:
    """Words of each text that lie in a three-word window found more than once in it."""
    grams = words.ngrams_of(found, 3)
    owner = np.repeat(np.arange(len(found.offsets) - 1), np.diff(grams.offsets))
    order = np.lexsort((grams.hashes, owner))
    same = (np.diff(grams.hashes[order]) == 0) & (np.diff(owner[order]) == 0)
    repeated = np.zeros(len(order), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    starts = (np.arange(len(order)) - grams.offsets[owner] + found.offsets[owner])[repeated]
    covered = np.zeros(len(found.hashes) + 1, bool)
    for step in range(3):
        covered[starts + step] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[found.offsets])


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in (text or "").encode().split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def line_hashes(texts: pa.Array) -> tuple[words.Words, np.ndarray]:
    """Hashes of each text's lines that hold a word, and the number of words in each line."""
    data, offsets = words.text_bytes(texts)
    starts, _ = words.word_bounds(data, offsets)
    breaks = np.cumsum(data == ord("\n"))[starts] if len(starts) else starts
    found = words.words_of(texts, lower=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(breaks) > 0) | (np.diff(owner) > 0)
    bounds = np.append(np.flatnonzero(new), len(starts))
    return (words.Words(words.digests_of(words.Words(found.hashes, bounds)),
                        np.searchsorted(owner[new], np.arange(len(texts) + 1))), np.diff(bounds))


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch):
            texts = part.column("text")
            data, offsets = words.text_bytes(texts)
            found = words.words_of(texts)
            lines, sizes = line_hashes(texts)
            starts, ends = words.word_bounds(data, offsets)
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            chars = np.concatenate([[0], np.cumsum(points[ends] - points[starts])])
            symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("key"), part.column("host"),
                 pa.array(np.diff(found.offsets)), pa.array(np.diff(chars[found.offsets])),
                 pa.array(np.diff(symbols[offsets])), pa.array([_repeated_lines(t.as_py()) for t in texts], pa.int64()),
                 pa.array(_repeated_words(found)), pa.array(words.digests_of(found).view(np.int64)),
                 words.arrow_lists(lines), pa.ListArray.from_arrays(pa.array(lines.offsets, pa.int32()), pa.array(sizes))],
                ["doc_id", "key", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "digest", "lines", "line_words"])


def judged(documents: DataFrame) -> DataFrame:
    """Quality metrics and verdict of each document.

    A document fails the base rules with fewer than 50 words, or when more than
    half of its words lie in three-word windows that repeat within it. Otherwise
    it is kept unless lines shared across its source hold more than 70 % of its
    words. A line is shared when it stands in more than 10 distinct texts and in
    more than 5 % of the distinct texts of the source.

    Returns one row per input row: doc_id, key (a hash of doc_id and text),
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_shared_words,
    shared_lines (their hashes), base_failed, kept. NULL and empty texts have no
    words and fail. Rows without a source form a source of their own. Other
    columns are ignored.
    """
    profile = checkpointed(
        documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.xxhash64("source").alias("host"), "text")
        .mapInArrow(_profile, f"doc_id long, key long, host long, {_METRICS}, digest long, lines array<long>, "
                              "line_words array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    texts = profile.groupBy("host").agg(F.countDistinct("digest").alias("texts"))
    shared = (profile.select("host", "digest", F.explode(F.array_distinct("lines")).alias("line"))
              .groupBy("host", "line").agg(F.countDistinct("digest").alias("used"))
              .where(F.col("used") > MIN_LINE_TEXTS)
              .join(texts, "host").where(F.col("used") * 100 > F.col("texts") * MAX_LINE_PERCENT)
              .select("host", "line"))
    found = (profile.select("row", "host", F.inline(F.arrays_zip("lines", "line_words")))
             .withColumnRenamed("lines", "line").join(shared, ["host", "line"]).groupBy("row")
             .agg(F.sum("line_words").alias("n_shared_words"), F.collect_set("line").alias("shared_lines")))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    n_shared = F.coalesce("n_shared_words", F.lit(0))
    own = 100 * (F.col("n_words") - n_shared) >= MIN_OWN_PERCENT * F.col("n_words")
    return profile.join(found, "row", "left").select(
        "doc_id", "key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        n_shared.alias("n_shared_words"), "shared_lines", base_failed.alias("base_failed"),
        (~base_failed & own).alias("kept"))


def _without_lines(dropped: str):
    """Takes the lines whose hashes stand in the column `dropped` out of each text."""
    def without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.text_slices(batch):
                texts, shared = part.column("text"), part.column(dropped)
                hashes, _ = line_hashes(texts)
                cleaned = []
                for row, text in enumerate(texts.to_pylist()):
                    if shared[row].is_valid:
                        own = hashes.hashes[hashes.offsets[row]:hashes.offsets[row + 1]].view(np.int64)
                        drop = iter(np.isin(own, shared[row].values.to_numpy()).tolist())
                        text = "\n".join(line for line in text.split("\n")
                                         if not words.has_word(line) or not next(drop))
                    cleaned.append(text)
                at = part.schema.get_field_index("text")
                yield part.set_column(at, "text", pa.array(cleaned, pa.string())).drop_columns([dropped])
    return without_lines


def filtered(documents: DataFrame) -> DataFrame:
    """The documents that pass all quality rules, without the lines shared across their source.

    All columns stay as they were, whatever their names, `n_chars` follows the text
    if there is one, and repeated rows stay repeated. See `judged` for the rules.
    """
    key, dropped = unused_name(documents, "verdict_key"), unused_name(documents, "shared_lines")
    verdicts = (judged(documents).where("kept").select("key", "shared_lines").dropDuplicates(["key"])
                .toDF(key, dropped))
    kept = documents.join(verdicts, F.xxhash64(documents["doc_id"], documents["text"]) == F.col(key)).drop(key)
    cleaned = kept.mapInArrow(_without_lines(dropped), documents.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else cleaned


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality metrics and verdict of every document."""
    return judged(spark.read.parquet(f"{root}/documents.parquet")).drop("key", "shared_lines")
