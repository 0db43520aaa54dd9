"""Text fingerprints by consistent weighted sampling.

Every word of a text is a term weighted by its count. Each of ``SAMPLES`` draws picks one
(term, level) with gamma-distributed variables that depend only on the term and the draw, so
two texts pick the same one with a probability equal to their generalised Jaccard similarity:
the sum of the smaller weights over the sum of the larger ones. A fingerprint keeps one byte
per draw, in hexadecimal.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from heatwise.llm.text import mix, text_slices, words_of

SAMPLES = 128
TABLE_BITS = 16
TABLE_COUNTS = 16  # counts whose values are computed once for every table place
LOW = np.uint64(0xFFFFFFFF)


def _ordered(x: np.ndarray) -> np.ndarray:
    """Unsigned integers in the order of the given floats."""
    bits = x.astype(np.float32).view(np.uint32)
    return np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)


class _Draws:
    """The random variables: a table of (r, log c, beta) that a term's hash points into."""

    def __init__(self):
        rng = np.random.default_rng(1)
        size = 1 << TABLE_BITS
        self.r = rng.gamma(2.0, 1.0, size)
        self.log_c = np.log(rng.gamma(2.0, 1.0, size))
        self.beta = rng.random(size)
        self.factors = rng.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        places = np.arange(size)
        self.known = np.concatenate([self.keys(places, np.log(n)) for n in range(1, TABLE_COUNTS + 1)])

    def keys(self, at: np.ndarray, log_weight: np.ndarray | float) -> np.ndarray:
        """The value whose smallest wins the draw, as the upper half of an integer."""
        r, beta = self.r[at], self.beta[at]
        level = np.floor(log_weight / r + beta)
        return _ordered(self.log_c[at] - r * (level - beta) - r) << np.uint64(32)


def _weighted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes of each text, their counts, and the bounds of each text in them."""
    words = words_of(texts)
    hashes = words.hashes()
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return hashes[first], np.diff(np.append(first, len(hashes))), np.searchsorted(owner[first], np.arange(len(words.bounds)))


def fingerprint_bytes(texts: pa.Array, draws: _Draws) -> np.ndarray:
    """A row of ``SAMPLES`` bytes per text; all zero for a text without words."""
    out = np.zeros((len(texts), SAMPLES), dtype=np.uint8)
    done = 0
    for part in text_slices(texts, 1 << 18):  # small enough for the processor's cache
        terms, counts, bounds = _weighted_terms(part)
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            often = np.flatnonzero(counts > TABLE_COUNTS)
            log_weight = np.log(counts[often])
            row = (np.minimum(counts, TABLE_COUNTS) - 1) << TABLE_BITS
            starts = bounds[filled]
            for k, factor in enumerate(draws.factors):
                product = terms * factor
                at = (product >> np.uint64(64 - TABLE_BITS)).view(np.int64)
                keys = draws.known.take(at + row)
                if len(often):
                    keys[often] = draws.keys(at[often], log_weight)
                product &= LOW  # tells terms of one table place apart
                keys |= product
                out[done + filled, k] = mix(np.minimum.reduceat(keys, starts)) >> np.uint64(56)
        done += len(part)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity, 0 to 1, of texts by their fingerprint bytes, row by row. Bytes that
    agree by chance are taken off."""
    same = (a == b).mean(axis=1)
    return np.clip((same - 1 / 256) / (1 - 1 / 256), 0.0, 1.0)


def to_hex(samples: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in samples], pa.string())


def from_hex(fingerprints: pa.Array) -> np.ndarray:
    flat = bytes.fromhex("".join(fingerprints.to_pylist()))
    return np.frombuffer(flat, np.uint8).reshape(len(fingerprints), SAMPLES)


def with_fingerprints(texts: DataFrame, columns: Mapping[str, str] = {"text": "fingerprint"}) -> DataFrame:
    """Adds the fingerprint of each text column named in ``columns`` under the name given there.

    Equal texts have equal fingerprints. A null text counts as an empty one, and all texts
    without words share one fingerprint. Rows keep their order and other columns.
    """

    def add(batches):
        draws = _Draws()
        for batch in batches:
            found = [to_hex(fingerprint_bytes(batch.column(batch.schema.get_field_index(c)), draws)) for c in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *columns.values()])

    added = [T.StructField(name, T.StringType()) for name in columns.values()]
    return texts.mapInArrow(add, T.StructType([*texts.schema, *added]))
