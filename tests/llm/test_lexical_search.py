"""Ranked search against a plain ranking of all documents, over texts made up for the tests."""

import math
import random
import re
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from heatwise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranking(docs, queries, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n, words = len(counts), sum(length for *_, length in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    found = []
    for item, query in queries:
        scores = []
        for i, c, length in counts:
            m = 50 + 50 * length * n // words
            each = (
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(terms(query))
                if c[t]
            )
            scores.append((-sum(each), i))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("k, shard_bytes, block", [(5, 1 << 23, 100), (50, 2000, 3), (1, 300, 100)])
def test_search_equals_a_ranking_of_all_documents(spark, monkeypatch, k, shard_bytes, block):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", block)
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", 2)
    rng = random.Random(5)
    names = [f"w{i}" for i in range(60)] + ["Ünï", "ünï", "A-b", "x_y"]
    texts = [" ".join(rng.choices(names, [1 / (i + 1) for i in range(64)], k=rng.choice([1, 5, 40]))) for _ in range(150)]
    texts += [texts[0]] * 60 + [None, "", "?!", "w1 " * 30_000]
    docs = [(3 * i % 1000, text) for i, text in enumerate(texts)]
    queries = [(1, "W1 w2, w3!"), (2, texts[0]), (3, texts[7]), (4, None), (5, "unknown"), (6, "a B x"), (7, "w1"), (8, " ".join(names))]
    index = lexical_search.build_index(spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, score string"))
    found = lexical_search.search(index, spark.createDataFrame(queries, "item_id bigint, text string"), k)
    assert sorted(map(tuple, found.collect())) == ranking(docs, queries, k)


def test_search_without_documents_or_queries_and_with_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (4, "c")], "doc_id int, text string")
    queries = spark.createDataFrame([("q", "a"), ("q", "a")], "item_id string, text string")
    found = lexical_search.search(lexical_search.build_index(docs), queries, 2).collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in found if r.doc_id) == [("q", 2, 2)] * 2 and len(found) == 4
    assert lexical_search.search(lexical_search.build_index(docs.limit(0)), queries).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), queries.limit(0)).count() == 0


def test_shards_are_written_and_read_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 300)
    docs = spark.createDataFrame([(i, f"made up text {i} " * 5) for i in range(40)], "doc_id long, text string").coalesce(1)
    files = lexical_search.build_index(docs).inputFiles()
    parts = [pq.ParquetFile(urlparse(file).path).metadata for file in files]
    assert sum(part.num_rows for part in parts) > 5
    assert all(part.num_row_groups == part.num_rows for part in parts)
