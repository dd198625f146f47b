"""Ranked lexical search: the best documents of a corpus for each text of a query set.

A document scores the impacts of the query terms that it holds: rare terms, and
terms that fill more of a short document, weigh more. The index holds the query
terms of every document, and tasks search it in blocks of documents, each on its own.

In a block, every term has its documents sorted by impact. A search reads these lists
side by side from the top and never looks a document up (no random access). What
a document was seen with is the least that it scores; the heads of the lists where
it is still missing are the most that it can gain. Once documents not seen yet can't
reach the best ones any more, reading goes on for those that still can, until each
of them has its final score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commerce_lake.session import checkpointed

#: Postings of query terms that a task searches at once.
BLOCK_POSTINGS = 1 << 21
#: Query terms that are searched together; a larger query set takes several turns over the index.
BATCH_TERMS = 1 << 20
FIRST_READ = 256
PIECE_BYTES = 1 << 20

_TERM_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256))
_FOLDED = _TERM_BYTES.lower()


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece: runs of ASCII letters, digits and all non-ASCII characters, A-Z as a-z."""
    data = (text or "").encode().translate(_FOLDED)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


class Postings(NamedTuple):
    """Documents of a term by falling impact."""

    documents: np.ndarray
    impacts: np.ndarray


def best_of_block(lists: list[Postings], n_documents: int, count: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the `count` best of the block with a score of `floor` or more, and their scores.

    Ties with the last of them are included, so callers can settle them by another order.
    """
    lists = [postings for postings in lists if len(postings.documents)]
    lower = np.zeros(n_documents, np.int64)
    seen = np.zeros((len(lists), n_documents), bool)
    read, step, among = 0, FIRST_READ, None
    while True:
        heads = np.zeros(len(lists), np.int64)
        for at, (documents, impacts) in enumerate(lists):
            new, gained = documents[read:read + step], impacts[read:read + step]
            if among is not None:
                wanted = among[new]
                new, gained = new[wanted], gained[wanted]
            lower[new] += gained
            seen[at, new] = True
            if read + step < len(documents):
                heads[at] = impacts[read + step]
        read, step = read + step, step * 2
        bound = floor
        if n_documents > count:
            bound = max(bound, int(np.partition(lower, n_documents - count)[n_documents - count]))
        if among is None and heads.sum() >= bound:
            continue
        # Nothing unseen can rise to the bound any more.
        open_ = np.flatnonzero(lower if among is None else among)
        missing = heads @ ~seen[:, open_]
        open_, missing = (part[lower[open_] + missing >= bound] for part in (open_, missing))
        if not missing.any():
            return open_, lower[open_]
        among = np.zeros(n_documents, bool)
        among[open_] = True


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive index rows with about `BLOCK_POSTINGS` postings."""
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += len(batch.column("terms").flatten())
        if postings >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(held)
            held, postings = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _searched(shared: Any, count: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries, scale = shared.value
        best = {query: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query in range(len(queries))}
        for block in _blocks(batches):
            ids = block.column("doc_id").to_numpy()
            terms = block.column("terms").combine_chunks()
            sizes = np.diff(terms.offsets.to_numpy())
            term = terms.flatten().to_numpy()
            uses = block.column("uses").combine_chunks().flatten().to_numpy()
            document = np.repeat(np.arange(len(ids)), sizes)
            length = 10 + 90 * block.column("n_terms").to_numpy() * scale[0] // scale[1]
            impact = weights[term] * (10**9 * uses // (1000 * uses + 8 * length[document]))
            order = np.lexsort((-impact, term))
            term, document, impact = term[order], document[order], impact[order]
            starts = np.searchsorted(term, np.arange(len(weights) + 1))
            lists = [Postings(document[a:b], impact[a:b]) for a, b in zip(starts, starts[1:])]
            for query, wanted in enumerate(queries):
                documents, scores = best[query]
                floor = int(scores[-1]) if len(scores) == count else 1
                found, gained = best_of_block([lists[i] for i in wanted], len(ids), count, floor)
                documents, scores = np.concatenate([documents, ids[found]]), np.concatenate([scores, gained])
                first = np.lexsort((documents, -scores))[:count]
                best[query] = documents[first], scores[first]
        for query, (documents, scores) in best.items():
            if len(documents):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(documents), query)), pa.array(documents),
                                                  pa.array(scores)], ["query", "doc_id", "score"])
    return search


def _batches_of(queries: DataFrame, query_id: str) -> Iterator[tuple[list, list[set[bytes]]]]:
    """Ids and terms of the queries, in batches of about `BATCH_TERMS` terms."""
    ids, terms, size = [], [], 0
    for row in queries.select(query_id, "text").toLocalIterator():
        ids.append(row[0])
        terms.append({term for piece in terms_of(row[1]) for term in piece})
        size += len(terms[-1])
        if size >= BATCH_TERMS:
            yield ids, terms
            ids, terms, size = [], [], 0
    if ids:
        yield ids, terms


def _index(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, uses): how many terms each document has, and which query terms how often."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, offsets, terms, uses = [], [0], [], []
            for text in batch.column("text"):
                length, found = 0, {}
                for piece in terms_of(text.as_py()):
                    length += len(piece)
                    for number in map(known.get, piece):
                        if number is not None:
                            found[number] = found.get(number, 0) + 1
                lengths.append(length)
                terms += found.keys()
                uses += found.values()
                offsets.append(len(terms))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 *(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))
                   for values in (terms, uses))], ["doc_id", "n_terms", "terms", "uses"])

    return documents.select("doc_id", "text").mapInArrow(
        index, "doc_id long, n_terms long, terms array<long>, uses array<long>")


def ranked(documents: DataFrame, queries: DataFrame, query_id: str, count: int = 10) -> DataFrame:
    """The `count` documents that score highest for the text of each query: (query_id, rank, doc_id, score).

    Terms are runs of ASCII letters, digits and non-ASCII characters; only A-Z are
    folded to lower case. With N documents that have terms, of which `df` hold a term,
    it weighs w = floor(1000 ln((2 N + 2) / (2 df + 1))). A document that holds it `tf`
    times gets w * (10^9 tf div (1000 tf + 8 m)), where m is 10 plus 90 times its
    length over the mean one. Each different term of a query counts once.

    Only scores above 0 are ranked, from 1, and equal ones by ascending doc_id. A query
    without any has no row; NULL and empty texts match nothing. Repeated rows are ranked
    one by one. Documents without a doc_id can't be named: they count in N and `df`
    but have no rank.
    """
    spark = documents.sparkSession
    found = None
    for ids, terms in _batches_of(queries, query_id):
        numbers = {term: number for number, term in enumerate(sorted(set().union(*terms)))}
        index = checkpointed(_index(documents, numbers).where("n_terms > 0"))
        n, total = index.agg(F.count("*"), F.sum("n_terms")).first()
        weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2) / (2 * F.count("*") + 1)))
        weights = np.zeros(len(numbers), np.int64)
        for number, value in index.select(F.explode("terms").alias("term")).groupBy("term").agg(weight).collect():
            weights[number] = value
        wanted = [[numbers[term] for term in sorted(one)] for one in terms]
        shared = spark.sparkContext.broadcast((weights, wanted, (n, total or 1)))
        best = index.where("doc_id is not null and size(terms) > 0").mapInArrow(
            _searched(shared, count), "query long, doc_id long, score long")
        highest = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, name {queries.schema[query_id].dataType.simpleString()}")
        one = (best.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= count)
               .join(names, "query").select(F.col("name").alias(query_id), "rank", "doc_id", "score"))
        found = one if found is None else found.union(one)
    if found is None:
        kind = queries.schema[query_id].dataType.simpleString()
        return spark.createDataFrame([], f"`{query_id}` {kind}, rank int, doc_id long, score long")
    return found


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to see which items the corpus may have leaked."""
    documents, items = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked(documents, items, "item_id", 10)
