"""Words and word n-grams of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Texts are
handled as UTF-8 bytes, so no Python object is made per word, and in pieces of
bounded size, so memory follows one text at most, never a whole batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Odd bases have inverses modulo 2**64, which lets a prefix sum yield the hash of any range.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def has_word(text: str) -> bool:
    """Whether `text` has any character that is not ASCII white space."""
    return bool(text.strip(" \t\n\v\f\r"))


class Words(NamedTuple):
    """Word hashes of several texts, one after the other; text i has `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of each values[start:end], the same wherever the range lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(base, len(values))[:len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _power_table(pow(base, -1, 1 << 64), len(values) + 1)[starts]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that similar inputs end up far apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def made_once(shared: Broadcast, make: Callable[[Any], Any]) -> Any:
    """What `make` builds from the "data" of a broadcast dictionary, built once for all tasks of a worker."""
    if "made" not in shared.value:
        shared.value["made"] = make(shared.value["data"])
    return shared.value["made"]


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """`batch` in runs of rows whose texts hold about `size` bytes; a longer text makes a run of its own."""
    if not batch.num_rows:
        return
    lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of `texts` and the offset of each text in them; NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; no word spans two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Hashes of the words of each text; with `lower`, A-Z count as a-z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    starts, ends = word_bounds(data, offsets)
    found = [np.zeros(0, np.uint64)]
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, "right")))
        base = starts[first]
        piece = data[base:ends[last - 1]].astype(np.uint64) + np.uint64(1)
        found.append(_range_hashes(piece, starts[first:last] - base, ends[first:last] - base, _BYTE_BASE))
        first = last
    return Words(mixed(np.concatenate(found)), np.searchsorted(starts, offsets))


def ngrams_of(words: Words, size: int, whole_if_short: bool = False) -> Words:
    """Hashes of the runs of `size` consecutive words within each text, in order.

    With `whole_if_short`, a text with fewer words (but any) has its whole word
    sequence as its only run.
    """
    counts = np.diff(words.offsets)
    runs = np.maximum(counts - size + 1, (counts > 0) if whole_if_short else 0)
    offsets = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], runs)
    ends = np.minimum(starts + size, np.repeat(words.offsets[1:], runs))
    return Words(mixed(_range_hashes(words.hashes, starts, ends, _WORD_BASE)), offsets)


def distinct_of(grams: Words) -> Words:
    """The distinct hashes of each text, in ascending order."""
    owner = np.repeat(np.arange(len(grams.offsets) - 1), np.diff(grams.offsets))
    order = np.lexsort((grams.hashes, owner))
    hashes, owner = grams.hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return Words(hashes[new], np.searchsorted(owner[new], np.arange(len(grams.offsets))))


def digests_of(sets: Words) -> np.ndarray:
    """One 64-bit hash of each text's hashes in their order; 0 for none."""
    digests = _range_hashes(sets.hashes, sets.offsets[:-1], sets.offsets[1:], _WORD_BASE)
    return np.where(np.diff(sets.offsets) > 0, mixed(digests), np.uint64(0))


def arrow_lists(words: Words) -> pa.ListArray:
    """The hashes of each text as an Arrow list of signed 64-bit integers."""
    return pa.ListArray.from_arrays(pa.array(words.offsets, pa.int32()), pa.array(words.hashes.view(np.int64)))
