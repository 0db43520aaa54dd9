"""Cross-entropy difference, against models kept in plain dictionaries."""

from collections import Counter
from math import log2

import numpy as np
import pytest

from heatwise.llm.selection import WORD_BITS, cross_entropy_difference

SCHEMA = "doc_id bigint, text string, score string"


def plain_scores(texts, targets, weight=10.0):
    def pairs(text):
        words = (text or "").split()
        return list(zip([None, *words], words))

    def losses(chosen):
        both = Counter(pair for text in chosen for pair in pairs(text))
        word, context = Counter(), Counter()
        for (before, after), n in both.items():
            word[after] += n
            context[before] += n
        total = sum(word.values()) + 2**WORD_BITS
        return lambda before, after: -log2((both[before, after] + weight * (word[after] + 1) / total) / (context[before] + weight))

    target, background = losses([texts[i] for i in targets]), losses(texts)
    return [np.mean([target(*p) - background(*p) for p in pairs(text)]) if pairs(text) else None for text in texts]


def test_scores_equal_plain_models(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(w)}" for w in rng.zipf(1.3, int(n)) if w < 10**6) for n in rng.integers(0, 60, 80)]
    texts += [None, "", " \n", texts[0], texts[0], "é ü " * 30_000]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    targets = docs.where("doc_id < 20")
    found = {r.doc_id: r for r in cross_entropy_difference(docs, targets.union(targets)).collect()}
    for i, expected in enumerate(plain_scores(texts, range(20))):
        assert found[i].score == (None if expected is None else pytest.approx(expected, abs=1e-4)), i
        assert found[i].n_words == len((texts[i] or "").split())


def test_rare_words_count(spark):
    common = "the same words stand in every one of these texts "
    texts = [common * 3 + f"rare{i} " for i in range(3000)] + [common * 3 + "rare1 ", common * 3 + "rare2999 "]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.score for r in cross_entropy_difference(docs, docs.where("doc_id < 10")).where("doc_id >= 3000").collect()}
    assert found[3000] < found[3001]


def test_no_texts(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert cross_entropy_difference(docs, docs).collect() == []
    docs = spark.createDataFrame([(1, "a b", None)], SCHEMA)
    assert cross_entropy_difference(docs, docs.limit(0)).first().score > 0
