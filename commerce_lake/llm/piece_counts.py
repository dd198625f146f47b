"""Counts the word pieces of texts by greedy longest match, in time linear in the text.

Greedy matching takes the longest piece of the vocabulary at the start of a
word, then the longest one of the rest, and so on. Done directly it reads
characters again whenever a long match fails. Here the vocabulary is a trie in
which every node knows where matching goes on when no longer piece fits (its
failure link) and how many pieces are complete by then. With both worked into
one table, each byte is a single step that moves on and adds to the count; no
piece is ever built, and all words of a block take their steps together.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from commerce_lake.llm import words
from commerce_lake.llm.byte_bpe import read_ranks

DEAD, ROOT = 0, 1


class PieceAutomaton:
    """Longest-match automaton over bytes.

    Words are read with `marker` in front, so pieces that start a word begin with
    it and pieces that continue one do not. A word that the vocabulary cannot
    spell counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes], marker: bytes = b" ") -> None:
        self.marker = marker
        children: list[dict[int, int]] = [{}, {}]
        complete = [False, False]
        for piece in pieces:
            node = ROOT
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    complete.append(False)
                node = children[node][byte]
            complete[node] |= node != ROOT
        # Only nodes that a longer piece passes need a row; the others fail at once.
        inner = [DEAD, ROOT, *(n for n in range(2, len(children)) if children[n])]
        row = {node: i for i, node in enumerate(inner)}
        self.next = np.zeros((len(inner), 256), np.int32)
        self.popped = np.zeros((len(inner), 256), np.uint16)
        self.rest = np.zeros(len(inner), np.int64)
        self.spelled = np.zeros(len(inner), bool)
        self.spelled[ROOT] = True
        level = [(ROOT, DEAD, 0)]
        while level:
            below = []
            for node, link, count in level:
                here = row[node]
                self.next[here], self.popped[here] = self.next[link], self.popped[link] + count
                if node != ROOT:
                    self.rest[here], self.spelled[here] = self.rest[link] + count, self.spelled[link]
                for byte, child in children[node].items():
                    to, done = (ROOT, 1) if complete[child] else (int(self.next[link, byte]), int(self.popped[link, byte]) + count)
                    if children[child]:
                        below.append((child, to, done))
                        to, done = row[child], 0
                    self.next[here, byte], self.popped[here, byte] = to, done
            level = below

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of pieces of each word data[start:end]."""
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        table, popped = self.next.reshape(-1), self.popped.reshape(-1)
        state, total = np.full(len(starts), ROOT, np.int32), np.zeros(len(starts), np.int64)
        for byte in self.marker:
            at = state * 256 + byte
            state, total = table[at], total + popped[at]
        active = len(starts)
        for step in range(int(lengths[0]) if len(lengths) else 0):
            while lengths[active - 1] <= step:
                active = int(np.searchsorted(-lengths, -step, "left"))
            at = state[:active] * 256 + data[starts[:active] + step]
            state[:active] = table[at]
            total[:active] += popped[at]
        result = np.empty(len(starts), np.int64)
        result[order] = np.where(self.spelled[state], total + self.rest[state], 1)
        return result


def piece_counts(documents: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Number of words and of greedy word pieces in each text.

    Words are runs of characters other than ASCII white space. Returns (doc_id,
    n_words, n_pieces), one row per input row; NULL and empty texts have none.
    Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"data": list(pieces)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = words.made_once(shared, PieceAutomaton)
        for batch in batches:
            for part in words.text_slices(batch):
                data, offsets = words.text_bytes(part.column("text"))
                starts, ends = words.word_bounds(data, offsets)
                found = np.concatenate([[0], np.cumsum(automaton.counts(data, starts, ends))])
                bounds = np.searchsorted(starts, offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(found[bounds]))],
                    ["doc_id", "n_words", "n_pieces"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")


def document_lengths(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Length of every document in words and in greedy pieces of a byte vocabulary.

    `ranks_path` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return piece_counts(spark.read.parquet(f"{root}/documents.parquet"), ranks)
