"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per text. The ledger holds the measurements and one integer,
``failures``, with a bit for each rule the text fails. A policy is a named, versioned set of
rules, so applying it, changing it, or asking what one of its rules costs only masks that
integer; texts are never read again.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.llm.text import Words, shingles, text_slices, words_of

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A text fails the rule when ``fails``, SQL over the measurements, is true. ``bit`` is the
    rule's place in the ledger and is never given to another rule."""

    name: str
    bit: int
    fails: str


RULES = (
    Rule("few_words", 0, "n_words < 50"),
    Rule("repeated_runs", 1, "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", 2, "10 * n_symbols > n_words"),
    Rule("repeated_lines", 3, "20 * n_dup_lines > n_words"),
    Rule("short_words", 4, "word_chars < 3 * n_words"),
    Rule("long_words", 5, "word_chars > 12 * n_words"),
)

POLICIES = {
    "base": ("few_words", "repeated_runs"),
    "standard": ("few_words", "repeated_runs", "symbols", "short_words", "long_words"),
    "strict": ("few_words", "repeated_runs", "symbols", "repeated_lines", "short_words", "long_words"),
}


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the marks of each text's bytes."""
    out = np.zeros(len(offsets) - 1, dtype=np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        out[filled] = np.add.reduceat(marks, offsets[filled], dtype=np.int64)
    return out


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in a run of three found twice or more in it."""
    runs, owner = shingles(words.hashes(), words.bounds, 3)
    bounds = np.searchsorted(owner, np.arange(len(words.bounds)))
    out = np.zeros(len(words.counts), dtype=np.int64)
    for i in np.flatnonzero(words.counts > 3):
        own = runs[bounds[i] : bounds[i + 1]]
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        if same.any():
            again = np.zeros(len(own) + 2, dtype=bool)
            for shift in range(3):
                again[order[1:][same] + shift] = True
                again[order[:-1][same] + shift] = True
            out[i] = again.sum()
    return out


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The measurements of each text, in the order of ``MEASURES``."""
    symbol = np.zeros(256, dtype=np.uint8)
    symbol[list(SYMBOLS.encode())] = 1
    parts = []
    for part in text_slices(texts):
        words = words_of(part)
        data, offsets = words.data, words.offsets
        first_bytes = ((data & 0xC0) != 0x80).view(np.uint8)
        blank = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8)).view(np.uint8)
        lines = [_repeated_lines(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])]
        parts.append(
            (
                words.counts,
                _per_text(first_bytes, offsets) - _per_text(blank, offsets),
                _per_text(symbol[data], offsets),
                np.array(lines, dtype=np.int64),
                _repeated_words(words),
            )
        )
    return [np.concatenate([np.empty(0, np.int64), *column]) for column in zip(*parts)] or [np.empty(0, np.int64)] * 5


def ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: Iterable[Rule] = RULES) -> DataFrame:
    """One row per text: the id, the measurements and ``failures``.

    - ``n_words``, ``word_chars``: words and the code points in them.
    - ``n_symbols``: characters of ``SYMBOLS``.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words in runs of three found twice or more in the text.

    A null text measures as an empty one: all zero, which fails ``few_words``. Repeated rows
    and null ids are measured like any other; other columns are ignored.
    """

    kinds = T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])

    @F.arrow_udf(kinds)  # only the text goes to Python, and the row stays where it is
    def measured(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(column) for column in measure(texts)], list(MEASURES))

    rows = docs.select(F.col(id_column).alias("id"), measured(F.col(text_column)).alias("found")).select("id", "found.*")
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("bigint") for r in rules]
    return rows.select(F.col("id").alias(id_column), *MEASURES, sum(bits[1:], bits[0]).alias("failures"))


def policy_mask(names: Iterable[str], rules: Iterable[Rule] = RULES) -> int:
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in names)


def passes(policy: str, policies: Mapping[str, Iterable[str]] = POLICIES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policies[policy]))) == 0


def ablations(
    entries: DataFrame, policies: Mapping[str, Iterable[str]] = POLICIES, rules: Iterable[Rule] = RULES
) -> DataFrame:
    """What each rule does in each policy: ``policy``, ``rule``, texts ``failing`` the rule, and
    texts that ``only`` this rule rejects, which dropping it from the policy would bring back.

    The ledger is first summed by its distinct failure patterns, so texts are counted once
    for all policies. An empty ledger gives no rows.
    """
    patterns = entries.groupBy("failures").agg(F.count("*").alias("texts"))
    rules = list(rules)
    cases = [
        F.struct(F.lit(p).alias("policy"), F.lit(r.name).alias("rule"), F.lit(policy_mask(names, rules)).cast("bigint").alias("mask"), F.lit(1 << r.bit).cast("bigint").alias("bit"))
        for p, names in policies.items()
        for r in rules
        if r.name in names
    ]
    each = patterns.select("failures", "texts", F.explode(F.array(*cases)).alias("case")).select("failures", "texts", "case.*")
    failed = F.col("failures").bitwiseAND(F.col("mask"))
    return each.groupBy("policy", "rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("texts")).otherwise(0)).alias("failing"),
        F.sum(F.when(failed == F.col("bit"), F.col("texts")).otherwise(0)).alias("only"),
    )
