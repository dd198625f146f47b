"""Turns raw documents into training tokens: quality rules, near-copy removal, sanitising, mixing, tokenising.

Each stage takes the documents that the one before it kept and returns the
columns of documents, the last one its tokens. `run` writes every stage to the
shared working folder, so a lost executor never sets a run back further than
the current stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commerce_lake.llm import byte_bpe, disclosure, mixing, ngram_join, quality_rules
from commerce_lake.session import job_folder

SOURCE_WEIGHTS = [3, 1, 2]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and lines that a source repeats everywhere."""
    return quality_rules.filtered(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return ngram_join.without_near_copies(docs, size=5, percent=80)


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and the names that reveal it."""
    return disclosure.sanitised(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and samples documents so that sources reach their target weights."""
    return mixing.mixture(docs, mixing.repeated_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return byte_bpe.encoded(docs, byte_bpe.read_ranks(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("PII", sanitise),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_folder(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
