"""A toxicity classifier that is held to the same score when identity terms are swapped.

Mentions of a group are frequent in toxic sentences, so a plain classifier learns to distrust
the mention itself. Here every labelled text that names a group gets a counterfactual twin
that names others instead, and training penalises the squared difference of their scores.
Neutral mentions then carry no weight of their own.

Terms are counted over all labelled texts by Spark; the logistic regression over the most
telling ones is fitted on at most ``max_rows`` texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms that name people by group; within one list each can stand for any other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)
TERM = re.compile(r"[^\W\d_]+")


def terms_of(text: str | None) -> set[str]:
    """The distinct lower-case runs of letters in a text."""
    return set(TERM.findall((text or "").lower()))


def swapped(terms: set[str], groups: Sequence[Sequence[str]]) -> set[str]:
    """The terms with every identity term replaced by the next of its list."""
    follow = {a: g[(i + 1) % len(g)] for g in groups for i, a in enumerate(g)}
    return {follow.get(t, t) for t in terms}


def features_of(terms: set[str]) -> set[str]:
    """The terms and the beginnings of longer ones, which inflected forms share."""
    return terms | {t[:4] + "*" for t in terms if len(t) > 4}


@dataclass
class ToxicityModel:
    """Weights per feature. The score is the logistic function of ``bias`` plus the weights of the
    distinct features of a text."""

    bias: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        weights = self.weights
        known = weights.keys()
        total = [self.bias + sum(sorted(weights[t] for t in known & features_of(terms_of(x)))) for x in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(total, dtype=float), -500, 500)))


def _term_counts(labelled: DataFrame) -> DataFrame:
    """Per term, the toxic and the clean texts that hold it; combined per batch, then by Spark."""

    def count(batches):
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                (toxic if label else clean).update(features_of(terms_of(text.as_py())))
            names = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_pydict(
                {"term": pa.array(names, pa.string()), "toxic": pa.array([toxic[n] for n in names], pa.int64()), "clean": pa.array([clean[n] for n in names], pa.int64())}
            )

    rows = labelled.select("text", "label").mapInArrow(count, "term string, toxic bigint, clean bigint")
    return rows.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _telling_terms(labelled: DataFrame, totals, n_terms: int, min_gain: float) -> list[str]:
    """The terms whose presence says most about the label, by the log-likelihood ratio. Below
    ``min_gain`` the ratio may be chance among so many terms."""
    n_toxic, n_clean = totals
    counts = _term_counts(labelled).where("toxic + clean >= 3")

    def part(seen, total, share):
        expected = F.lit(float(total)) * share
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / expected)).otherwise(0.0)

    share = (F.col("toxic") + F.col("clean")) / F.lit(float(n_toxic + n_clean))
    gain = part("toxic", n_toxic, share) + part("clean", n_clean, share)
    gains = counts.select("term", gain.alias("gain")).where(F.col("gain") >= min_gain)
    return [r.term for r in gains.orderBy(F.desc("gain"), "term").limit(n_terms).collect()]


def _fit(rows, size: int, penalty: float, ridge: float, steps: int) -> np.ndarray:
    """Logistic regression by Adam steps; the last weight is the bias. ``rows`` has (ids, twin,
    label), where twin is None or the ids of the counterfactual text."""
    labels = np.array([r[2] for r in rows], dtype=float)
    owner = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    ids = np.concatenate([np.empty(0, np.int64), *(np.array(r[0], np.int64) for r in rows)])
    pairs = [r for r in rows if r[1] is not None]
    change_owner = np.repeat(np.arange(len(pairs)), [len(r[0]) + len(r[1]) for r in pairs])
    change_ids = np.concatenate([np.empty(0, np.int64), *(np.array(r[0] + r[1], np.int64) for r in pairs)])
    signs = np.concatenate([np.empty(0), *(np.repeat([1.0, -1.0], [len(r[0]), len(r[1])]) for r in pairs)])
    w, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        logits = np.bincount(owner, w[ids], len(rows)) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(logits, -500, 500))) - labels
        slope = np.append(np.bincount(ids, error[owner], size), error.sum()) / len(rows)
        if len(pairs):
            gap = np.bincount(change_owner, signs * w[change_ids], len(pairs))
            slope[:-1] += 2 * penalty * np.bincount(change_ids, signs * gap[change_owner], size) / len(pairs)
        slope[:-1] += ridge * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def fit_toxicity(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    n_terms: int = 20_000,
    min_gain: float = 10.0,
    max_rows: int = 20_000,
    penalty: float = 1.0,
    ridge: float = 1e-5,
    steps: int = 300,
) -> ToxicityModel:
    """Fits the classifier on labelled texts; rows with a null label are ignored and a null
    text is an empty one.

    Terms are chosen from counts over all rows. Weights are fitted on the ``max_rows`` rows
    lowest by a hash of the text, or on all if they are fewer. Without rows of both labels
    there is nothing to tell apart, and every text gets the observed share of toxic rows, or
    0 without rows.
    """
    labelled = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")).where("label is not null")
    n_toxic, n_clean = labelled.agg(F.count(F.when(F.col("label") == 1, 1)), F.count(F.when(F.col("label") != 1, 1))).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(bias=500.0 if n_toxic else -500.0)
    identity = [t for g in identity_terms for t in g]
    terms = list(dict.fromkeys([*identity, *_telling_terms(labelled, (n_toxic, n_clean), n_terms, min_gain)]))
    place = labelled.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def features(batches):
        places, names = place.value, set(identity)
        for batch in batches:
            ids, twins = [], []
            for text in batch.column(0):
                found = terms_of(text.as_py())
                twin = features_of(swapped(found, identity_terms)) if found & names else None
                found = features_of(found)
                ids.append([places[t] for t in found & places.keys()])
                twins.append(None if twin is None else [places[t] for t in twin & places.keys()])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(twins, kind), batch.column(1)], ["ids", "twin", "label"])

    order = F.xxhash64("text")
    share = min(1.0, 1.2 * max_rows / (n_toxic + n_clean) + 1e-4)  # a little over what is needed
    near = labelled.where(F.pmod(order, F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = near.orderBy(F.pmod(order, F.lit(1 << 20)), order).limit(max_rows).select("text", "label")
    rows = sample.mapInArrow(features, "ids array<int>, twin array<int>, label int").collect()
    w = _fit([(r.ids, r.twin, r.label == 1) for r in rows], len(terms), penalty, ridge, steps)
    return ToxicityModel(float(w[-1]), {t: float(x) for t, x in zip(terms, w) if x})


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Adds ``score_column``, 0 to 1, higher for texts that are likelier toxic. Only the text
    counts: equal texts have equal scores, and null or empty ones get the model's base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(shared.value.score(texts))

    return docs.withColumn(score_column, score(F.col(text_column)))
