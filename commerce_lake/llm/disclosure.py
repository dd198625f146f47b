"""Finds personal data and the names that give it away, and replaces both.

E-mail addresses, IP addresses, card numbers and phone numbers are protected
entities. Removing them is not enough when a name in the text tells whose they were,
so the corpus is asked how much each name reveals: the pointwise mutual
information of a name and an entity, as a share of the entity's own information
content. It is 1 for a name that only ever occurs with the entity and 0 for one
that is independent of it. Names above a threshold are replaced as well.

Any word can be a name, in any script; upper and lower case are the same name. A
capital at the start of a sentence says nothing, so a name has to show one elsewhere. A
word in lower case is mostly everyday language, so it has to be rare and to stand next to
the data. A corpus of fewer than `RARE_TEXTS` texts cannot show that and keeps such words.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_lake.llm.rows import unused_name
from commerce_lake.session import checkpointed

KINDS = ("email", "ip", "card", "phone")
MAX_DISCLOSURE = 0.9
#: A word is rare if at most one in this many texts has it.
RARE_TEXTS = 1000
NEAR_CHARS = 24

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = regex.compile(r"\w+")
#: Scripts written without spaces between words.
_UNSPACED = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for dotted in _DOTTED.finditer(text):
        parts, start = dotted[0].split("."), dotted.start()
        for first in range(0, len(parts) - 3, 4):
            four = parts[first:first + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in four)):
                yield start, end
            start = end + 1


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _numbers(text: str, pattern: re.Pattern[str], least: int, most: int) -> Iterator[tuple[int, int, str]]:
    for found in pattern.finditer(text):
        digits = "".join(_DIGIT.findall(found[0]))
        if least <= len(digits) <= most:
            yield found.start(), found.end(), digits


def personal_spans(text: str) -> list[Span]:
    """(start, kind, end) of each piece of personal data, by start; kind counts from 0 in the order of `KINDS`."""
    spans = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        spans += [(start, 1, end) for start, end in _addresses(text)]
        spans += [(start, 2, end) for start, end, digits in _numbers(text, _CARD, 14, 19) if _passes_luhn(digits)]
        if "+" in text:
            spans += [(start, 3, end) for start, end, _ in _numbers(text, _PHONE, 10, 15)]
    return sorted(spans)


def _parts(word: str) -> list[tuple[int, int]]:
    """What to judge in a word: all of it, or each pair of neighbours where no spaces tell words apart."""
    if word.isascii() or not _UNSPACED.search(word):
        return [(0, len(word))]
    parts, last = [], 0
    for run in _UNSPACED.finditer(word):
        start, end = run.span()
        parts += [(last, start)] if last < start else []
        parts += [(at, min(at + 2, end)) for at in range(start, max(end - 1, start + 1))]
        last = end
    return parts + ([(last, len(word))] if last < len(word) else [])


def _names(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Start and end of each possible name outside the personal data at `spans`."""
    taken: list[tuple[int, int]] = []
    for start, _, end in spans:
        if taken and start < taken[-1][1]:
            start, end = taken[-1][0], max(end, taken.pop()[1])
        taken.append((start, end))
    at = 0
    for word in _WORD.finditer(text):
        for first, last in _parts(word[0]):
            start, end = word.start() + first, word.start() + last
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or end <= taken[at][0]:
                yield start, end


def _is_proper(text: str, start: int) -> bool:
    """Whether the word at `start` is written like a name: not in lower case, though no sentence starts there."""
    before = text[max(start - 4, 0):start].rstrip(" \t\"'([")
    return text[start].isalpha() and not text[start].islower() and bool(before) and before[-1] not in ".!?\n\r"


def _is_near(spans: list[Span], start: int, end: int) -> bool:
    """Whether a word stands within `NEAR_CHARS` characters of personal data."""
    at = bisect_left(spans, (start,))
    after = at < len(spans) and spans[at][0] - end <= NEAR_CHARS
    return after or at > 0 and start - spans[at - 1][2] <= NEAR_CHARS


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different entities and names of each text that holds personal data, and which names are not in lower case."""
    for batch in batches:
        keys, entities, names, proper = [], [], [], []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            if spans := personal_spans(text):
                keys.append(key)
                entities.append(list({f"{KINDS[kind]}:{text[start:end].lower()}" for start, kind, end in spans}))
                found: dict[str, bool] = {}
                near: set[str] = set()
                for start, end in _names(text, spans):
                    name = text[start:end].casefold()
                    found[name] = found.get(name, False) or _is_proper(text, start)
                    if _is_near(spans, start, end):
                        near.add(name)
                # Far from personal data, a word in lower case is no name.
                found = {name: is_proper for name, is_proper in found.items() if is_proper or name in near}
                names.append(list(found))
                proper.append(list(found.values()))
        strings = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int64()), pa.array(entities, strings), pa.array(names, strings),
             pa.array(proper, pa.list_(pa.bool_()))], ["key", "entities", "name", "proper"])


def _different_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different names of each text, compressed: they are far smaller to exchange than the texts."""
    for batch in batches:
        packed = []
        for text in batch.column("text"):
            different = set(_WORD.findall((text.as_py() or "").casefold()))
            names = {word[start:end] for word in different for start, end in _parts(word)}
            packed.append(zlib.compress("\n".join(names).encode(), 1))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(packed, pa.binary())], ["key", "names"])


def _name_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each batch a name occurs."""
    for batch in batches:
        counts: Counter[str] = Counter()
        for names in batch.column("names"):
            counts.update(zlib.decompress(names.as_py()).decode().split("\n"))
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         ["name", "texts"])


def _entity_groups(holders: DataFrame) -> DataFrame:
    """(key, entity, holding): entities by text, with the number of texts that hold them.

    Entities that stand in exactly the same texts reveal the same, so one of them
    speaks for all. A long list of addresses then costs no more than one address.
    """
    entities = holders.select("key", F.explode("entities").alias("entity")).withColumn("entity", F.xxhash64("entity"))
    places = [F.bit_xor(F.xxhash64("key", F.lit(seed))).alias(f"p{seed}") for seed in range(2)]
    alike = entities.groupBy("entity").agg(F.count("*").alias("holding"), *places)
    return entities.join(alike.groupBy("holding", "p0", "p1").agg(F.min("entity").alias("entity"))
                         .select("entity", "holding"), "entity")


def revealing_names(documents: DataFrame, max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """The names that reveal personal data of the same text: (key, names), with `key` a hash of the text.

    Counts cover all distinct texts, so copies change nothing. Most personal data
    stands in a single text; there a name reveals it if hardly any other text has
    that name.
    """
    texts = documents.select(F.xxhash64("text").alias("key"), "text").where("text is not null")
    total = max(texts.select("key").distinct().count(), 1)
    holders = checkpointed(
        texts.mapInArrow(_holders, "key long, entities array<string>, name array<string>, proper array<boolean>")
        .dropDuplicates(["key"]))
    counts = (texts.mapInArrow(_different_names, "key long, names binary").dropDuplicates(["key"])
              .mapInArrow(_name_counts, "name string, texts long").groupBy("name").agg(F.sum("texts").alias("texts")))
    # A name and an entity share at most `holding` texts, which rules out most pairs before they are counted.
    least_share = F.pow(F.col("holding") / F.lit(total), F.lit(1 - max_disclosure))
    pairs = checkpointed(
        holders.select("key", F.inline(F.arrays_zip("name", "proper"))).join(counts, "name")
        .join(_entity_groups(holders).where(F.col("holding") < total), "key")
        .where(F.col("holding") >= least_share * F.col("texts")))
    rare = F.col("texts") * RARE_TEXTS <= total
    several = pairs.where("holding > 1")
    revealing = (several.groupBy("entity", "name", "holding", "texts")
                 .agg(F.count("*").alias("together"), F.max("proper").alias("proper"))
                 .where((F.col("together") >= least_share * F.col("texts")) & (F.col("proper") | rare))
                 .select("entity", "name"))
    return (pairs.where((F.col("holding") == 1) & (F.col("proper") | rare)).select("key", "name")
            .union(several.join(revealing, ["entity", "name"]).select("key", "name"))
            .groupBy("key").agg(F.collect_set("name").alias("names")))


def _name_spans(text: str, spans: list[Span], names: list[str] | None) -> list[tuple[int, int]]:
    """Every place of the given names in a text."""
    wanted = set(names or [])
    return [place for place in _names(text, spans) if text[slice(*place)].casefold() in wanted] if wanted else []


def _labelled_spans(text: str, names: list[str] | None) -> list[tuple[int, str, int]]:
    spans = personal_spans(text)
    every = spans + [(start, len(KINDS), end) for start, end in _name_spans(text, spans, names)]
    return [(start, (*KINDS, "name")[kind], end) for start, kind, end in sorted(every)]


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_PLACES = "array<struct<start: int, end: int>>"


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Personal data of each text; only texts that have some are passed on."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        texts = batch.column("text").to_pylist()
        found = [[{"kind": KINDS[which], "start": start, "end": end}
                  for start, which, end in personal_spans(text or "")] for text in texts]
        held = [text if spans else None for text, spans in zip(texts, found)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("key"), pa.array(found, kind), pa.array(held, pa.string())],
            ["doc_id", "key", "spans", "text"])


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the revealing names of each text stand."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        texts, revealing = batch.column("text").to_pylist(), batch.column("names").to_pylist()
        places = [[{"start": start, "end": end} for start, end in _name_spans(text, personal_spans(text), names)]
                  if names else [] for text, names in zip(texts, revealing)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("spans"), pa.array(places, kind)],
                                         ["doc_id", "spans", "names"])


def disclosing_spans(documents: DataFrame) -> DataFrame:
    """Personal data of each document and the names that reveal it.

    Returns (doc_id, spans, names), one row per input row. `spans` holds {kind,
    start, end} for e-mail addresses, IP addresses, card numbers that pass the
    Luhn check and phone numbers, by start; `names` holds {start, end} for every
    place of a revealing name. Positions are code points, end exclusive. NULL and
    empty texts have none.
    """
    keyed = documents.select("doc_id", F.xxhash64("text").alias("key"), "text")
    found = keyed.mapInArrow(_found, f"doc_id long, key long, spans {_SPANS}, text string")
    return found.join(revealing_names(documents), "key", "left").mapInArrow(
        _placed, f"doc_id long, spans {_SPANS}, names {_PLACES}")


def replaced(text: str, spans: list[tuple[int, str, int]]) -> str:
    """`text` with a label like [EMAIL] in place of each span; overlapping spans share the first one's label."""
    pieces, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            pieces += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*pieces, text[last:]])


def _sanitised(revealing: str):
    """Replaces personal data and the names in the column `revealing` in each text."""
    def sanitised_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text").to_pylist(), batch.column(revealing).to_pylist()
            cleaned = [text and replaced(text, _labelled_spans(text, names)) for text, names in zip(texts, found)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(cleaned, pa.string())).drop_columns([revealing])
    return sanitised_texts


def sanitised(documents: DataFrame) -> DataFrame:
    """The documents with personal data and revealing names replaced by labels.

    All rows and columns stay, whatever their names; `n_chars` follows the text if there is one.
    """
    key, revealing = unused_name(documents, "disclosing_key"), unused_name(documents, "disclosing_names")
    names = revealing_names(documents).select(F.col("key").alias(key), F.col("names").alias(revealing))
    joined = documents.join(names, F.xxhash64(documents["text"]) == F.col(key), "left")
    cleaned = joined.drop(key).mapInArrow(_sanitised(revealing), documents.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else cleaned


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document, with the names that reveal it."""
    found = disclosing_spans(spark.read.parquet(f"{root}/documents.parquet"))
    listed = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    every = F.array_sort(F.concat(
        F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"),
            s["kind"].alias("kind"), s["end"].alias("end"))),
        F.transform("names", lambda n: F.struct(
            n["start"].alias("start"), F.lit(len(KINDS) + 1).cast("long").alias("order"), F.lit("name").alias("kind"),
            n["end"].alias("end")))))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join(listed, ","), 256).alias("base_sha256"),
        F.array_join(F.transform(every, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias("spans"))
