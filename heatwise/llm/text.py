"""Words and word shingles of whole texts as NumPy arrays, for use inside Arrow tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are handled in slices of about a megabyte, so memory follows the
longest text and not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK = 1 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(length: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``length`` of each."""
    if len(_POWERS[0]) < length:
        length = max(length, 2 * len(_POWERS[0]), 1 << 16)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(length, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all bits (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts: ``starts`` and ``ends`` are offsets into ``data``, and text
    ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` reads A-Z as a-z."""
        table, starts, ends = (_LOWER if lower else _BYTES), self.starts, self.ends
        out = np.empty(len(starts), dtype=np.uint64)
        i = 0
        while i < len(starts):
            j = max(int(np.searchsorted(ends, starts[i] + BLOCK, "right")), i + 1)
            low, high = starts[i], ends[j - 1]
            power, inverse = _powers(high - low + 1)
            sums = np.zeros(high - low + 1, dtype=np.uint64)
            np.cumsum(table[self.data[low:high]] * power[: high - low], out=sums[1:])
            out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * inverse[starts[i:j] - low]
            i = j
        return mix(out)


def with_id(texts: DataFrame, columns: str) -> T.StructType:
    """The schema of a task's output: the ``id`` of ``texts``, of whatever type, and ``columns``."""
    return T.StructType([texts.schema["id"], *T.StructType.fromDDL(columns).fields])


def text_slices(texts: pa.Array, limit: int = BLOCK) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``limit`` bytes, or of one longer text."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    i = 0
    while i < len(texts):
        before = ends[i - 1] if i else 0
        j = max(int(np.searchsorted(ends, before + limit, "right")), i + 1)
        yield texts.slice(i, j - i)
        i = j


def words_of(texts: pa.Array, separators: np.ndarray = _SPACE) -> Words:
    """The words of every text of an Arrow string array; a null text has none. ``separators`` says
    for each of the 256 bytes whether it lies between words."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(data, offsets, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the text each lies in. A shorter text that
    has words gives its whole sequence as one shingle."""
    step = np.uint64(_BASE)
    counts = np.diff(bounds)
    runs = np.zeros(max(len(hashes) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        runs = runs * step + hashes[k : k + len(runs)]
    text = np.repeat(np.arange(len(counts)), counts)
    whole = text[: len(runs)] == text[size - 1 :] if len(runs) else np.empty(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < size))
    ends = np.empty(len(short), dtype=np.uint64)
    for i, t in enumerate(short):
        h = np.uint64(counts[t])
        with np.errstate(over="ignore"):
            for w in hashes[bounds[t] : bounds[t + 1]]:
                h = h * step + w
        ends[i] = h
    found = np.concatenate([runs[whole], ends])
    owner = np.concatenate([text[: len(runs)][whole], short])
    if len(short):
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    return mix(found), owner


def distinct_per_text(values: np.ndarray, owner: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text in ascending order, and the bounds of each text in them.
    ``owner`` must ascend."""
    bounds = np.searchsorted(owner, np.arange(n_texts + 1))
    parts = [np.unique(values[bounds[i] : bounds[i + 1]]) for i in range(n_texts)]
    sizes = np.fromiter(map(len, parts), np.int64, n_texts)
    return np.concatenate([np.empty(0, np.uint64), *parts]), np.concatenate([[0], np.cumsum(sizes)])
