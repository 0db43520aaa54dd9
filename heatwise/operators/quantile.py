"""Exact and approximate quantiles of a numeric column at any scale.

The exact one selects by digits. The bits of a double, read as an integer with the order of the
numbers, are four digits of 16 bits. Each of four passes counts the values per digit among those that
share the digits found so far. Every task counts its own values, so only counts leave the tasks, at
most 65,536 per wanted rank, and the number of passes never changes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGIT = 16  # bits
_TOP = np.uint64(1 << 63)


def ordered_bits(values: np.ndarray) -> np.ndarray:
    """Integers in the order of the doubles, with -0 equal to 0 and NaN last."""
    bits = np.where(np.isnan(values), np.nan, values + 0.0).view(np.uint64)
    return np.where(bits & _TOP, ~bits, bits | _TOP)


def _double(bits: int) -> float:
    bits = bits ^ (1 << 63) if bits >> 63 else bits ^ (2**64 - 1)
    return float(np.array([bits], dtype=np.uint64).view(np.float64)[0])


def values_at_ranks(values: DataFrame, ranks: list[int]) -> list[float]:
    """The values at 0-based ``ranks`` in ascending order of the double column ``v`` (no nulls)."""
    found = {rank: (0, rank) for rank in ranks}  # the digits so far, and the rank among values that share them
    for shift in range(64 - DIGIT, -1, -DIGIT):
        heads = sorted({head for head, _ in found.values()})

        def count(batches, shift=shift, heads=heads):
            for batch in batches:
                bits = ordered_bits(batch.column(0).to_numpy(zero_copy_only=False)) >> np.uint64(shift)
                if shift + DIGIT < 64:
                    bits = bits[np.isin(bits >> np.uint64(DIGIT), np.array(heads, dtype=np.uint64))]
                digits, n = np.unique(bits, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(digits.view(np.int64)), pa.array(n)], ["digits", "n"])

        counted = values.select("v").mapInArrow(count, "digits bigint, n bigint").groupBy("digits").agg(F.sum("n").alias("n"))
        table = sorted((row["digits"] % 2**64, row["n"]) for row in counted.collect())
        for rank, (head, left) in found.items():
            for digits, n in table:
                if shift + DIGIT < 64 and digits >> DIGIT != head:
                    continue
                if left < n:
                    found[rank] = (digits, left)
                    break
                left -= n
            else:
                raise IndexError(f"rank {rank} is beyond the last value")
    return [_double(found[rank][0]) for rank in ranks]


def exact_quantile(df: DataFrame, col: str, q: float, n: int | None = None) -> float | None:
    """The linearly interpolated ``q`` quantile of the non-null values of ``col``; None without any.

    With n values sorted ascending and pos = q (n - 1), the result lies between the values at
    floor(pos) and ceil(pos), in proportion to the rest of pos. Give ``n`` if it is known.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where("v is not null")
    n = values.count() if n is None else n
    if n == 0:
        return None
    pos = q * (n - 1)
    low, high = values_at_ranks(values, [math.floor(pos), math.ceil(pos)])
    rest = pos - math.floor(pos)
    if low == high or rest == 0:
        return low
    if math.isinf(low) or math.isinf(high):
        return low + high
    return low + rest * (high - low)


def approx_quantile(df: DataFrame, col: str, q: float, accuracy: int = 10_000) -> float | None:
    """``percentile_approx``: one pass with a bounded sketch per task; the rank error is at
    most n / accuracy."""
    return df.agg(F.percentile_approx(col, q, accuracy)).first()[0]
