"""Corpus operators against plain versions, on small texts made up for the tests."""

from __future__ import annotations

import base64
import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from commerce_lake.llm import (byte_bpe, chat_format, disclosure, mixing, ngram_join, piece_counts, quality_rules,
                               repeats, sharding, vector_join)

COLUMNS = "doc_id long, text string, source string, key string, n_chars long"


def _sentence(rng: random.Random, size: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(size))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, shared passages, short, blank and missing texts; `key` clashes with working columns."""
    rng = random.Random(5)
    base, passage = _sentence(rng, 120).split(" "), _sentence(rng, 70)
    rows = [" ".join(base), " ".join(base), " ".join([*base[:-1], "changed"]), " ".join(["new", *base[1:60], "x", *base[61:]]),
            f"{_sentence(rng, 30)} {passage} {_sentence(rng, 9)}", f"{passage} {_sentence(rng, 40)}",
            "", None, " \t\n", "one", "one", "One two", "la " * 90, "la " * 70 + "lu", _sentence(rng, 4000)]
    rows += [_sentence(rng, rng.randint(1, 90)) for _ in range(25)]
    return [(i * 3 + 1, text, None if i % 7 == 0 else f"s{i % 3}", "clash", len(text or "")) for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _reachable(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    lowest = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 50), (1, 20)])
def test_ngram_components_match_all_pairs(documents, texts, size, percent):
    sets = {}
    for doc_id, text, *_ in texts:
        words = _words((text or "").lower())
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = _reachable(list(sets), links)
    found = {row.doc_id: (row.n_ngrams, row.component_id)
             for row in ngram_join.ngram_components(documents, size, percent).collect()}
    assert links and found == {i: (len(sets[i]), expected[i]) for i in sets}


def test_passages_match_a_scan_of_all_windows(documents, texts):
    seen, expected = set(), {}
    for doc_id, text, *_ in texts:
        words = _words(text)
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        dropped = {j for i, window in enumerate(windows) if window in seen for j in range(i, i + 50)}
        seen.update(windows)
        expected[doc_id] = (len(words), len(dropped), b" ".join(w for i, w in enumerate(words) if i not in dropped).decode())
    found = {row.doc_id: tuple(row)[1:] for row in repeats.without_repeats(documents).collect()}
    assert found == expected and any(removed for _, removed, _ in expected.values())


def test_shared_lines_are_dropped_and_clean_documents_stay(spark):
    rng = random.Random(6)
    shared = " ".join(["menu"] + [f"item{i}" for i in range(60)])
    good = [(i, f"{_sentence(rng, 80)}\n{shared.upper()}", "s", None, 0) for i in range(30)]
    empty = [(100 + i, f"{shared}\nonly {i}", "s", None, 0) for i in range(5)]
    odd = [(200, None, None, None, None), (None, "", "s", None, 0), (201, "word " * 60, "s", None, 0)]
    rows = spark.createDataFrame([*good, *good[:1], *empty, *odd], COLUMNS)
    kept = quality_rules.filtered(rows).collect()
    assert sorted(row.doc_id for row in kept) == [0, *range(30)]
    assert all("MENU" not in row.text and len(row.text) == row.n_chars for row in kept)
    verdicts = {row.doc_id: row for row in quality_rules.judged(rows).collect()}
    assert not verdicts[100].base_failed and not verdicts[100].kept and verdicts[201].n_repeat_words == 60


def _merge(ranks: dict[bytes, int], word: bytes) -> list[int]:
    parts = [bytes([byte]) for byte in word]
    while True:
        ranked = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not ranked:
            return [ranks[part] for part in parts]
        at = min(ranked)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


@pytest.fixture(scope="module")
def ranks(tmp_path_factory) -> dict[bytes, int]:
    """All single bytes and some merges, each of two earlier tokens."""
    rng = random.Random(7)
    tokens = [bytes([byte]) for byte in range(256)]
    letters = [b"a", b"b", b"c", b"d", b"e", b" "]
    while len(letters) < 90:
        token = b"".join(rng.choices(letters, k=2))
        if token not in tokens and len(token) < 12 and _merge({t: i for i, t in enumerate(tokens + [token])}, token) == [len(tokens)]:
            tokens.append(token)
            letters.append(token)
    return {token: rank for rank, token in enumerate(tokens)}


def test_transducer_gives_the_tokens_of_repeated_merging(ranks):
    rng, transducer = random.Random(8), byte_bpe.Transducer(ranks)
    for _ in range(4000):
        word = bytes(rng.choices(b" aabbcde\xc3\xa9", k=rng.randint(1, 25)))
        assert transducer.encode(word) == _merge(ranks, word)


def test_encoded_texts_decode_to_themselves(spark, documents, texts, ranks, tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(token) + f" {rank}\n".encode() for token, rank in ranks.items()))
    assert byte_bpe.read_ranks(spark, str(path)) == ranks
    back = byte_bpe.decoded(byte_bpe.encoded(documents, ranks), ranks)
    assert {row.doc_id: row.decoded_text for row in back.collect()} == {row[0]: row[1] or "" for row in texts}


def test_piece_counts_match_greedy_matching(documents, texts):
    pieces = {b" a", b" ab", b"b", b"a", b"c", b"bc", b"cab", b"d", b" d", b" b", b" c", b"e", b"abcde"}

    def greedy(word: bytes) -> int:
        count = 0
        while word:
            end = next((end for end in range(len(word), 0, -1) if word[:end] in pieces), None)
            if end is None:
                return 1
            word, count = word[end:], count + 1
        return count

    found = {row.doc_id: (row.n_words, row.n_pieces) for row in piece_counts.piece_counts(documents, pieces).collect()}
    assert found == {i: (len(_words(t)), sum(greedy(b" " + w) for w in _words(t))) for i, t, *_ in texts}


def test_conversations_can_be_read_back(spark):
    marks = ["<|im_end|>", "<\\|im_sep|>", "</s>[INST] ok [/INST]", "a <", "", None, "\\", "<\\\\|x", "[\\INST]"]
    rng = random.Random(9)
    rows = [(conv, turn, rng.choice(["user", "assistant", None, "<|x"]), rng.choice(marks), "clash")
            for conv in (1, 2, None) for turn in range(30)]
    rows += [(3, 0, "user", "b", ""), (3, 0, "user", "a", ""), (3, None, "assistant", "first", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns string")
    formatted = chat_format.formatted_conversations(turns)
    back = formatted.select("conv_id", chat_format.read_back("formatted").alias("turns"),
                            chat_format.trained_text("formatted", "loss_spans").alias("trained"))
    expected = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    for row in back.collect():
        wanted = [turn[1:] for turn in sorted(expected.pop(row.conv_id))]
        assert [tuple(turn) for turn in row.turns] == wanted
        assert row.trained == "".join(text for role, text in wanted if role == "assistant")
    assert not expected


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(12, 20))
    vectors = [(centres[i % 12] + rng.normal(size=20) * rng.choice([0, 0.2, 0.35])).tolist() for i in range(150)]
    rows = [(i, vector, i % 2, "clash") for i, vector in enumerate(vectors)]
    rows += [(200, None, 1, ""), (201, [0.0] * 20, 1, ""), (202, [float("nan")] * 20, 1, ""), (203, [None, 1.0], 1, ""),
             (204, vectors[0], None, ""), (205, [], 1, "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, size string")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(range(150), 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.93]
    lowest, counts = _reachable([row[0] for row in rows], links), Counter(itertools.chain(*links))
    found = {row.vec_id: tuple(row)[1:] for row in vector_join.similar_vectors(df).collect()}
    assert links and found == {i: (counts[i], lowest[i], lowest[i] == i) for i in lowest}


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(11)
    rows = [(i, "copy " * 20 if i % 3 == 0 else _sentence(rng, rng.randint(1, 40)), None, None, 0) for i in range(3000)]
    rows += [(None, None, None, None, None), (5, "", None, None, 0), (5, "", None, None, 0)]
    placed = sharding.shards_by_bytes(spark.createDataFrame(rows, COLUMNS), shards=7).collect()
    sizes, slots = Counter(), defaultdict(list)
    for row in placed:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert max(sizes.values()) <= 1.03 * min(sizes.values())
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())
    assert sorted(row.text_crc32 for row in placed) == sorted(zlib.crc32((row[1] or "").encode()) for row in rows)


def test_personal_data_and_revealing_names_are_replaced(spark):
    rng = random.Random(12)
    # Made-up people and addresses.
    known = [(i, f"{_sentence(rng, 5)} Orsolya Quint wrote from o.q@mail.example.com {_sentence(rng, 5)}", None, None, 0)
             for i in range(6)]
    others = [(10 + i, f"The {_sentence(rng, 12)} call +1 (555) 010-99{i:02} or 10.0.0.{i}", None, None, 0) for i in range(40)]
    odd = [(90, None, None, None, None), (91, "", None, None, 0), (92, "4111 1111 1111 1111 and 300.1.1.1", None, None, 0)]
    cleaned = {row.doc_id: row.text for row in disclosure.sanitised(
        spark.createDataFrame([*known, *others, *odd], COLUMNS)).collect()}
    assert all("[NAME] [NAME] wrote from [EMAIL]" in cleaned[i] for i in range(6))
    assert all(cleaned[10 + i].startswith("The ") and cleaned[10 + i].endswith("call [PHONE] or [IP]") for i in range(40))
    assert (cleaned[90], cleaned[91], cleaned[92]) == (None, "", "[CARD] and 300.1.1.1")


def _cleaned(spark, texts: list[str]) -> list[str]:
    rows = [(i, text, None, None, 0) for i, text in enumerate(texts)]
    return [row.text for row in disclosure.sanitised(spark.createDataFrame(rows, COLUMNS)).orderBy("doc_id").collect()]


def test_names_next_to_an_address_of_a_single_text_are_replaced(spark):
    # Made-up person and address.
    cleaned = _cleaned(spark, ["Today Orsolya wrote from o.q@mail.example.com", *(f"Today {i}" for i in range(40))])
    assert cleaned[0] == "Today [NAME] wrote from [EMAIL]"


def test_copies_do_not_hide_a_revealing_name(spark):
    # Made-up person and address.
    letters = [f"Today {i} Orsolya wrote from o.q@mail.example.com" for i in range(3)]
    cleaned = _cleaned(spark, [*letters, *letters[:1] * 60, *(f"Today {i}" for i in range(40))])
    assert all(text.endswith("[NAME] wrote from [EMAIL]") for text in cleaned[:63])


def test_revealing_names_are_replaced_in_the_whole_text(spark):
    # Made-up people and addresses.
    letter = f"Orsolya {'reads ' * 40}o.q@mail.example.com {'writes ' * 40}Orsolya"
    lists = [f"Today {' '.join(f'p{i}@mail.example.com' for i in range(300))} Quint {n}" for n in range(2)]
    cleaned = _cleaned(spark, [letter, *lists, *(f"Today {i}" for i in range(40))])
    assert cleaned[0] == f"[NAME] {'reads ' * 40}[EMAIL] {'writes ' * 40}[NAME]"
    assert cleaned[1:3] == [f"Today {'[EMAIL] ' * 300}[NAME] {n}" for n in range(2)]


def test_names_of_all_scripts_and_cases_are_replaced(spark):
    # Made-up people and addresses.
    names = ["Łukasz", "Šárka", "Їжак", "Ώρα", "سلمى", "नंदिनी", "王小明", "oquint"]
    texts = [f"today {name} 7: p{i}@mail.example.com" for i, name in enumerate(names)]
    cleaned = _cleaned(spark, [*texts, *(f"today {i % 10}" + " again" * i for i in range(2000))])
    assert cleaned[:len(names)] == ["today [NAME] 7: [EMAIL]"] * len(names)


def test_mixture_meets_capped_targets(spark):
    rng = random.Random(13)
    sizes = {"a": 40, "b": 900, "c": 400, None: 300}
    rows = [(i, _sentence(rng, rng.randint(0, 30)), source, None, 0) for source, n in sizes.items() for i in range(n)]
    documents = spark.createDataFrame(rows, COLUMNS)
    weights = mixing.repeated_weights(documents, [3, 1, 2])
    assert {row.source: row.weight for row in weights.collect()} == {"a": 3, "b": 1, "c": 2, None: 3}
    mixed = mixing.mixed_documents(documents, weights).collect()
    assert mixed and sorted(mixed) == sorted(mixing.mixed_documents(documents, weights).collect())
    taken, wanted = Counter(), {}
    for row in mixed:
        taken[row.source_size] += row.size * row.times
        wanted[row.source_size] = row.target
        assert row.times <= 2 and row.target <= 2 * row.source_size + 1e-6
    assert sum(wanted.values()) == pytest.approx(1.5 * sum(wanted))
    assert all(abs(taken[source] - wanted[source]) <= 30 for source in wanted)
    assert mixing.mixture(documents, weights).count() == sum(row.times for row in mixed)


def test_empty_tables_give_empty_results(spark, nothing, ranks):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    results = [ngram_join.without_near_copies(nothing), repeats.without_repeats(nothing), quality_rules.filtered(nothing),
               disclosure.sanitised(nothing), byte_bpe.decoded(byte_bpe.encoded(nothing, ranks), ranks),
               piece_counts.piece_counts(nothing, [b"a"]), sharding.shards_by_bytes(nothing),
               mixing.mixture(nothing, mixing.repeated_weights(nothing, [1])), vector_join.similar_vectors(vectors),
               chat_format.formatted_conversations(turns)]
    assert [df.count() for df in results] == [0] * len(results)


def test_everyday_words_in_texts_with_personal_data_stay(spark):
    # Made-up people and addresses; the words of other sentences are as rare as the names.
    rng = random.Random(14)

    def rare() -> str:
        return "".join(rng.choices("abcdefghij", k=9))

    texts = [f"{rare().capitalize()} {rare()} {rare()}. {rare().capitalize()} {rare()} {rare()} {rare()}! Today at any time ask Orsolya{i} at "
             f"p{i}@mail.example.com, and ask her today at any time. {rare().capitalize()} {rare()} {rare()}." for i in range(50)]
    cleaned = _cleaned(spark, [*texts, *(f"Today at any time, and ask her {i}" for i in range(2000))])
    for i, text in enumerate(texts):
        assert cleaned[i] == text.replace(f"Orsolya{i}", "[NAME]").replace(f"p{i}@mail.example.com", "[EMAIL]")


def test_addresses_with_any_number_of_leading_zeros_are_found(spark):
    assert _cleaned(spark, [f"at {'0' * 5000}1.1.1.1 or 0.0.0.0 or {'0' * 5000}999.1.1.1"]) == [
        f"at [IP] or [IP] or {'0' * 5000}999.1.1.1"]


def test_long_conversations_are_formatted_as_turns_follow(spark):
    # Made-up turns with characters outside the basic plane, longer together than one piece of the text.
    rng = random.Random(15)
    said = [(turn, rng.choice(["user", "assistant"]), "".join(rng.choices("ab \U0001f600\u00e9\n", k=rng.choice([0, 9, 5000]))))
            for turn in range(400)]
    turns = spark.createDataFrame([(1, *turn) for turn in said], "conv_id long, turn int, role string, text string")
    row = chat_format.formatted_conversations(turns).select(
        "formatted", "loss_spans", chat_format.trained_text("formatted", "loss_spans").alias("trained")).first()
    blocks = [(role, [text for _, _, text in block]) for role, block in itertools.groupby(said, key=lambda turn: turn[1])]
    assert row.formatted == "".join(
        f"<|im_start|>{role}<|im_sep|>{'<|im_sep|>'.join(texts)}<|im_end|>" for role, texts in blocks)
    trained = [text for _, role, text in said if role == "assistant"]
    assert [row.formatted[span.start:span.start + span.length] for span in row.loss_spans] == trained
    assert row.trained == "".join(trained)


def test_columns_named_like_working_columns_stay(spark):
    rng = random.Random(16)
    names = ["shared_lines", "verdict_key", "disclosing_names", "disclosing_key", "mixture_key", "mixture_times", "mixture_copy"]
    documents = spark.createDataFrame(
        [(i, _sentence(rng, 60), "s", *[f"{name} {i}" for name in names]) for i in range(9)],
        ", ".join(["doc_id long, text string, source string", *[f"{name} string" for name in names]]))
    for changed in (quality_rules.filtered(documents), disclosure.sanitised(documents),
                    mixing.mixture(documents, mixing.repeated_weights(documents, [1]), share=1.0)):
        assert sorted(changed.collect()) == sorted(documents.collect())
