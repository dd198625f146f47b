"""The dataset manifest, repeated lines and ranked search against plain versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from commerce_lake.llm import lexical_search, manifest, repeated_lines

COLUMNS = "doc_id long, lang string, text string, row string, leaves string, keys string, terms string, n_dropped string"
CLASH = ("row", "leaves", "keys", "terms", "n_dropped")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _rows(documents: list[tuple]) -> list[tuple]:
    """Rows whose other columns are named as working columns of the operators are."""
    return [(*document, *CLASH) for document in documents]


def _sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root above some nodes and the siblings of each, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(start, min(start + 8, len(nodes))) for start in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for leaf in members[at]:
                    paths[leaf].append(("".join(nodes[run.start:at]), "".join(nodes[at + 1:run.stop])))
        members = [[leaf for at in run for leaf in members[at]] for run in runs]
        nodes = [_sha(*nodes[run.start:run.stop]) for run in runs]
    return nodes[0], paths


def test_manifest_matches_trees_built_level_by_level(spark):
    # One language needs two climbs, one has a run of a single node, one a single row.
    sizes = {"en": 1100, "de": 65, "fr": 9, "é": 1, None: 3, "": 8}
    documents = [(i if i % 50 else None, lang, None if i % 7 == 0 else f"Text {i // 2}")
                 for lang, size in sizes.items() for i in range(size)]
    documents += documents[:3]
    leaf = manifest.digest(F.col("doc_id"), F.col("text"))
    rows = spark.createDataFrame(_rows(documents), COLUMNS).repartition(5).withColumn("leaf", leaf)
    proven = manifest.with_proofs(rows)
    assert proven.columns == [*rows.columns, "subroot", "root", "path"]

    def encoded(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    by_lang = defaultdict(list)
    for doc_id, lang, text in documents:
        by_lang[lang].append((doc_id is not None, doc_id or 0, _sha(encoded(doc_id), encoded(text))))
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([node for *_, node in sorted(by_lang[lang])]) for lang in langs}
    root, tops = _tree([trees[lang][0] for lang in langs])
    expected = Counter()
    for lang, top in zip(langs, tops):
        for (*_, node), path in zip(sorted(by_lang[lang]), trees[lang][1]):
            expected[lang, node, trees[lang][0], root, tuple(path + top)] += 1
    found = proven.withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert Counter((r.lang, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in found) == expected
    assert {row.again for row in found} == {root}


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, "en", f"Text {i}", *CLASH) for i in range(20)], COLUMNS)
    proven = manifest.with_proofs(rows.withColumn("leaf", manifest.digest(F.col("text"))))
    changed = manifest.digest(F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text")))
    wrong = proven.where(manifest.folded(changed, F.col("path")) != F.col("root"))
    assert [row.doc_id for row in wrong.collect()] == [7]


@pytest.fixture(scope="module")
def lined() -> list[tuple]:
    """Documents that share lines, some only after trimming and folding; with missing ids, repeated rows and a long text."""
    rng = random.Random(3)
    shared = [f"This line {word} stands in many documents" for word in ("one", "two", "three", "ÄÖÜ")]
    shared += ["short line", "é" * 19, "é" * 20]
    documents = []
    for i in range(60):
        lines = [rng.choice([line, f"\t{line.upper()} ", f"own line {i} {rng.random()}", ""]) for line in rng.choices(shared, k=6)]
        documents.append((i, "en", "\n".join(lines)))
    documents += [(None, "en", "\n".join(shared)), (100, None, None), (101, None, ""), (102, None, "\n"), documents[5], documents[5],
                  (103, "en", "\n".join(f"line {i} of a very long text" for i in range(60_000)) + f"\n{shared[0]}")]
    return documents


@pytest.mark.parametrize("filter_bytes", [repeated_lines.SEGMENT_BYTES, 64])
def test_repeated_lines_stay_in_one_document(spark, lined, filter_bytes):
    def key(line: str) -> bytes:
        return line.encode().strip(b" \t\n\v\f\r").lower()

    holders = defaultdict(list)
    for doc_id, _, text in lined:
        for line in set(map(key, (text or "").split("\n"))):
            if len(line.decode()) >= 20:
                holders[line].append(-1 if doc_id is None else doc_id)
    keeper = {line: max(ids) for line, ids in holders.items() if len(ids) >= 3}
    expected = Counter()
    for doc_id, _, text in lined:
        lines = (text or "").split("\n")
        kept = [line for line in lines if keeper.get(key(line), doc_id) == doc_id]
        expected[doc_id, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept), "row"] += 1
    rows = spark.createDataFrame(_rows(lined), COLUMNS).repartition(4)
    found = repeated_lines.without_repeated_lines(rows, filter_bytes=filter_bytes)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped, r.row) for r in found.collect()) == expected
    assert set(found.columns) == {*rows.columns, "n_lines"} and len(keeper) > 4


def test_filters_know_every_key_seen_twice_and_few_others():
    rng = np.random.default_rng(4)
    keys = rng.integers(-2**63, 2**63 - 1, (20_000, 2))
    one, other = (repeated_lines.SeenTwice(1 << 16) for _ in range(2))
    one.add(keys[:12_000])
    one.add(keys[:500])
    other.add(keys[11_000:])
    both = one.twice | other.twice | (one.once & other.once)
    known = repeated_lines.maybe_repeated(both, keys)
    assert known[:500].all() and known[11_000:12_000].all() and known.mean() < 0.15


def _search(documents: list[tuple], queries: list[tuple], count: int) -> list[tuple]:
    def terms(text: str | None) -> list[str]:
        return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or "")]

    held = [(doc_id, Counter(terms(text))) for doc_id, _, text in documents if terms(text)]
    n, total = len(held), sum(counts.total() for _, counts in held)
    found = []
    for query, text in queries:
        weights = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in counts for _, counts in held) + 1)))
                   for term in set(terms(text))}
        scores = []
        for doc_id, counts in held:
            m = 10 + 90 * counts.total() * n // total
            score = sum(w * (10**9 * counts[term] // (1000 * counts[term] + 8 * m)) for term, w in weights.items())
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(query, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return found


def test_search_ranks_as_a_scan_of_all_documents(spark, monkeypatch):
    rng = random.Random(5)
    words = ["The", "the", "a-b", "É", "é", "naïve", "x_y", *(f"w{i}" for i in range(60))]
    documents = [(i, "en", " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(1, 80)))) for i in range(700)]
    documents += [(None, "en", "w1 w2 w3"), (900, None, None), (901, None, ""), (902, None, " ,.-"), *documents[:2],
                  (903, "en", "w59 " * 400_000)]
    queries = [(1, "w1 w2 w59 THE"), (2, "w40, w40; É naïve"), (3, None), (4, ""), (5, "nothing known"), (6, " ".join(words)), (1, "w7")]
    rows = spark.createDataFrame(_rows(documents), COLUMNS).repartition(3)
    asked = spark.createDataFrame(queries[:6], "item_id int, text string")
    found = lexical_search.ranked(rows, asked, "item_id", 5)
    assert sorted(map(tuple, found.collect())) == sorted(_search(documents, queries[:6], 5))
    # Queries that come in several batches get the same answers.
    monkeypatch.setattr(lexical_search, "BATCH_TERMS", 3)
    assert sorted(map(tuple, lexical_search.ranked(rows, asked, "item_id", 5).collect())) == sorted(_search(documents, queries[:6], 5))


def test_reading_by_impact_finds_all_ties_and_final_scores():
    rng = np.random.default_rng(6)
    for _ in range(60):
        n, lists, scores = 3000, [], np.zeros(3000, np.int64)
        for _ in range(rng.integers(1, 7)):
            documents = rng.permutation(n)[:rng.integers(0, n)]
            impacts = np.sort(rng.integers(0, rng.choice([3, 10**6]), len(documents)))[::-1]
            scores[documents] += impacts
            lists.append(lexical_search.Postings(documents, impacts))
        found, gained = lexical_search.best_of_block(lists, n, 10)
        bound = max(1, np.sort(scores)[-10])
        assert dict(zip(found.tolist(), gained.tolist())) == {i: scores[i] for i in np.flatnonzero(scores >= bound).tolist()}


def test_empty_tables_give_empty_results(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    queries = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert manifest.with_proofs(nothing.withColumn("leaf", F.lit("x"))).count() == 0
    assert repeated_lines.without_repeated_lines(nothing).count() == 0
    assert lexical_search.ranked(nothing, queries, "item_id").count() == 0
    assert lexical_search.ranked(nothing, queries.limit(0), "item_id").count() == 0
