"""Byte-level BPE: encodes texts with a transducer built from the merge ranks, and decodes ids as a stream.

Plain BPE merges a word's bytes over and over. The same tokens can be read off
from left to right: two neighbouring tokens are right exactly if merging their
joint bytes yields just these two, and each prefix of a word has one last token
for which that holds. So a finite-state transducer can follow all token starts
that are still open, and emit tokens as soon as every open start agrees on them;
the longest token bounds how far it looks ahead. Its states are made when a text
first needs them, and kept for all later texts of a task.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.llm.words import made_once, text_slices

#: The split pattern of the byte-level vocabularies: each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 100_000
MAX_PIECES = 500_000
DECODE_IDS = 4096


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file of base64 tokens and ranks, one pair a line."""
    lines = open(path, "rb").read().splitlines() if os.path.exists(path) else [
        row.value.encode() for row in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class Arc(NamedTuple):
    """A step of the transducer: the state after one more byte, and the last token of what was read so far."""

    state: int
    token: int
    settled: bool


class Transducer:
    """Finite-state transducer from the bytes of a word to BPE tokens; states are made on demand.

    A state is the set of places where a token may still start: for each the trie
    node of the bytes read since, and the token before it, packed into one number.
    Once only the current position is left, all tokens before it are settled and can
    be emitted.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: dict[int, int] = {}
        self.token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node * 256 + byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(None)
            self.token_at[node] = rank
        self.inner = {key // 256 for key in self.children}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, float]]] = {}
        self.clear()

    def clear(self) -> None:
        """Forgets all states but the first, and which tokens fit."""
        self.states, self.numbers = [(0,)], {(0,): 0}
        self.arcs: dict[int, Arc] = {}
        self.fits: dict[tuple[int, int], bool] = {}

    def edge(self, token: int, right: bool) -> list[tuple[bytes, float]]:
        """Pieces that stand at one edge of a token while it is merged, each with the rank of the merge that ends it."""
        known = self.edges.get((token, right))
        if known is None:
            parts = [self.tokens[token][i:i + 1] for i in range(len(self.tokens[token]))]
            known, at = [], -1 if right else 0
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if i == (len(parts) - 2 if right else 0):
                    known.append((parts[at], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.edges[token, right] = known = [*known, (parts[0], float("inf"))]
        return known

    def follows(self, token: int, other: int) -> bool:
        """Whether `other` can stand right after `token`: no merge across their border comes before those within."""
        fits = self.fits.get((token, other))
        if fits is None:
            left, right, i, j, fits = self.edge(token, True), self.edge(other, False), 0, 0, True
            while i < len(left) and j < len(right):
                (before, left_ends), (after, right_ends) = left[i], right[j]
                across = self.ranks.get(before + after)
                # Of equal merges the leftmost comes first.
                if across is not None and across < left_ends and across <= right_ends:
                    fits = False
                    break
                i, j = (i + 1, j) if left_ends <= right_ends else (i, j + 1)
            self.fits[token, other] = fits
        return fits

    def arc(self, number: int, byte: int) -> Arc:
        """Makes the step from a state by one byte."""
        starts, last, width = [], None, len(self.token_at)
        for start in self.states[number]:
            # The token before is counted from 1; 0 is the start of the word.
            before, node = divmod(start, width)
            node = self.children.get(node * 256 + byte)
            if node is None:
                continue
            token = self.token_at[node]
            if token is not None and last is None and (not before or self.follows(before - 1, token)):
                last = token
            if node in self.inner:
                starts.append(before * width + node)
        if last is None:
            raise ValueError(f"the vocabulary has no token for byte {byte}")
        state = (*starts, (last + 1) * width)
        following = self.numbers.setdefault(state, len(self.states))
        if following == len(self.states):
            self.states.append(state)
        self.arcs[number * 256 + byte] = found = Arc(following, last, not starts)
        return found

    def encode(self, word: bytes) -> list[int]:
        """Tokens of one word."""
        if len(self.states) > MAX_STATES:
            self.clear()
        number, emitted, ends, arcs = 0, [], [], self.arcs
        for byte in word:
            number, token, settled = arcs.get(number * 256 + byte) or self.arc(number, byte)
            ends.append(token)
            if settled:
                emitted += self.path(ends)
                ends.clear()
        return emitted + self.path(ends)

    def path(self, ends: list[int]) -> list[int]:
        """The tokens that lead to the end, given the last token at each byte since those emitted."""
        tokens, at = [], len(ends)
        while at > 0:
            tokens.append(ends[at - 1])
            at -= len(self.tokens[tokens[-1]])
        return tokens[::-1]


class PackedPieces(dict):
    """Packed ids of the pieces met so far, so that frequent ones pass the transducer once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.transducer = Transducer(ranks)

    def __missing__(self, piece: str) -> bytes:
        packed = b"".join(token.to_bytes(4, "little") for token in self.transducer.encode(piece.encode()))
        if len(piece) <= 64:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = packed
        return packed


def decode_stream(tokens: dict[int, bytes], ids: Iterable[int]) -> Iterator[str]:
    """Text of a stream of ids, piece by piece.

    A character may span tokens; its bytes are held back until it is complete.
    Bytes that are not UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    ids = iter(ids)
    while some := b"".join(map(tokens.__getitem__, islice(ids, DECODE_IDS))):
        yield decoder.decode(some)
    yield decoder.decode(b"", final=True)


def encoded(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """Adds `token_ids`: the BPE ids of `text` as little-endian unsigned 32-bit integers.

    Each match of `pattern` is encoded by itself; strings of special tokens are
    ordinary text. NULL and empty texts have no ids. All rows and columns stay;
    an input column named token_ids is replaced.
    """
    documents = documents.drop("token_ids")
    shared = documents.sparkSession.sparkContext.broadcast({"data": ranks})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = made_once(shared, PackedPieces), regex.compile(pattern)
        for part in chain.from_iterable(map(text_slices, batches)):
            ids = [b"".join(map(pieces.__getitem__, split.findall(text.as_py() or ""))) for text in part.column("text")]
            yield part.append_column("token_ids", pa.array(ids, pa.binary()))

    return documents.mapInArrow(encode, documents.withColumn("token_ids", F.lit(b"")).schema)


def decoded(tokenised: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds `decoded_text`: the text of `token_ids`; NULL ids give an empty text. See `encoded`."""
    tokenised = tokenised.drop("decoded_text")
    shared = tokenised.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for batch in batches:
            texts = ["".join(decode_stream(tokens, memoryview(ids.as_py() or b"").cast("I")))
                     for ids in batch.column("token_ids")]
            yield batch.append_column("decoded_text", pa.array(texts, pa.string()))

    return tokenised.mapInArrow(decode, tokenised.withColumn("decoded_text", F.lit("")).schema)


def encoded_and_decoded(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's BPE ids and of the text that they decode to.

    `ranks_path` defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    tokens = encoded(texts, ranks).select("doc_id", "token_ids")
    return decoded(tokens, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))
