"""Ranked search for words, by the Best Position Algorithm over impact-ordered lists.

The index is a table of shards. A shard has the documents of some megabytes of text with, for each
term, the documents that hold it and how often. Building it reads every text once and shuffles
nothing, and any number of searches can use it.

A search sums, over the terms of a query, what each adds to a document's score (its impact). Every
shard is searched where it lies:

1. Each term's documents are put in order of impact, highest first.
2. All lists of a query are read some positions deep. Each document found is looked up in the
   query's other lists, which gives its whole score and marks its positions there as seen.
3. A document that was never found stands behind the first unseen position of every list. The sum
   of the impacts there bounds its score, and falls faster than the impacts last read.
4. Reading stops once this bound is below the k-th best score, not equal to it, since equal scores
   are ranked by id.

A task keeps the best k over all its shards, so later shards start with a high k-th score and only
k documents per query and task are shuffled.

Terms are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.llm.text import text_slices, words_of
from heatwise.session import stored

SHARD_BYTES = 8 << 20  # text of a shard, or one longer text
# A row group per shard: otherwise a writer holds a hundred of them before it looks at their size, and a
# reader all that were written together.
SHARD_FILES = {"parquet.block.row.count.limit": 1}
QUERY_BLOCK = 2_000  # queries that are searched together
FIRST_DEPTH = 64
NO_ID = np.iinfo(np.int64).min  # stands for a null id within tasks, and sorts first like it
LISTS = {"ids": pa.int64(), "lengths": pa.int32(), "terms": pa.int64(), "bounds": pa.int32(), "places": pa.int32(), "counts": pa.int32()}
SHARD = pa.schema([(name, pa.list_(kind)) for name, kind in LISTS.items()] + [("documents", pa.int64()), ("words", pa.int64())])

_BETWEEN = np.zeros(256, dtype=bool)
_BETWEEN[:128] = [not chr(b).isalnum() for b in range(128)]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the texts, A-Z read as a-z, and the text it lies in."""
    words = words_of(texts, _BETWEEN)
    return words.hashes(lower=True).view(np.int64), np.repeat(np.arange(len(texts), dtype=np.int64), words.counts)


def _shard(ids: pa.Array, texts: pa.Array) -> tuple[list[np.ndarray], tuple]:
    """One row of the index: its lists, and its numbers of documents with terms and of terms."""
    lengths, found, at = np.zeros(len(texts), np.int32), [], 0
    for part in text_slices(texts):
        terms, owner = _terms(part)
        lengths[at : at + len(part)] = np.bincount(owner, minlength=len(part))
        order = np.lexsort((owner, terms))
        terms, owner = terms[order], owner[order]
        starts = np.flatnonzero(np.r_[len(terms) > 0, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])])
        found.append((terms[starts], owner[starts] + at, np.diff(np.r_[starts, len(terms)])))
        at += len(part)
    terms, places, counts = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(terms, kind="stable")
    terms, starts = np.unique(terms[order], return_index=True)
    bounds = np.r_[starts, len(order)]
    keys = ids.fill_null(NO_ID).to_numpy(zero_copy_only=False)
    return [keys, lengths, terms, bounds, places[order], counts[order]], ((lengths > 0).sum(), lengths.sum())


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The index of whole texts, written to the work folder. Ids are integers and may be null or
    repeat; a null text has no terms. Other columns are ignored."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1), SHARD_BYTES):
                lists, totals = _shard(batch.column(0).slice(at, len(part)), part)
                at += len(part)
                columns = [
                    pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values.astype(kind.to_pandas_dtype())))
                    for values, kind in zip(lists, LISTS.values())
                ]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array([int(total)]) for total in totals)], schema=SHARD)

    columns = [f"{name} array<{'bigint' if kind == pa.int64() else 'int'}>" for name, kind in LISTS.items()]
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return stored(texts.mapInArrow(shards, ", ".join([*columns, "documents bigint, words bigint"])), "search-index", **SHARD_FILES)


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of each shard as arrays."""
    for batch in batches:
        for i in range(len(batch)):
            yield [column[i].values.to_numpy(zero_copy_only=False) for column in batch.columns]


class _Best:
    """The ``k`` best documents of each query so far, by score and then by id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = [np.empty(0, np.int64)] * queries
        self.ids = [np.empty(0, np.int64)] * queries

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.r_[self.scores[query], scores], np.r_[self.ids[query], ids]
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]

    def least(self, query: int) -> int:
        """The k-th best score, or 0 while there are fewer."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.k else 0


class _Lists:
    """The lists of one shard for the terms that any query has, in order of impact."""

    def __init__(self, shard: list[np.ndarray], terms: np.ndarray, documents: int, words: int):
        self.ids, lengths, own, bounds, places, counts = shard
        self.size = len(self.ids)
        at = np.minimum(np.searchsorted(own, terms), max(len(own) - 1, 0))
        held = np.flatnonzero(own[at] == terms) if len(own) else np.empty(0, np.int64)
        sizes = (bounds[at[held] + 1] - bounds[at[held]]).astype(np.int64)
        self.starts = np.r_[0, np.cumsum(sizes)]
        self.number = np.full(len(terms), -1)
        self.number[held] = np.arange(len(held))
        rows = np.arange(self.starts[-1]) + np.repeat(bounds[at[held]] - self.starts[:-1], sizes)
        places, counts = places[rows].astype(np.int64), counts[rows].astype(np.int64)
        lists = np.repeat(np.arange(len(held)), sizes)
        weight = 50 + 50 * lengths.astype(np.int64) * documents // max(words, 1)
        impact = 1_000_000_000 * counts // (1000 * counts + 20 * weight[places])
        self.keys = lists * self.size + places  # ascending, to look documents up
        order = np.lexsort((-impact, lists))
        self.places, self.impact = places[order], impact[order]
        self.rank = np.empty(len(order), np.int64)  # of each key, its position in the lists
        self.rank[order] = np.arange(len(order))
        self.seen = np.zeros(len(order), bool)

    def search(self, query: int, terms: np.ndarray, weights: np.ndarray, best: _Best) -> None:
        """Adds the shard's best documents for a query with these terms."""
        lists = self.number[terms]
        weights, lists = weights[lists >= 0], lists[lists >= 0]
        starts, ends = self.starts[lists], self.starts[lists + 1]
        unseen, read, depth, marked = starts.copy(), starts.copy(), FIRST_DEPTH, []
        scored = np.zeros(self.size, bool)
        while True:
            bound = int((weights * np.where(unseen < ends, self.impact[np.minimum(unseen, len(self.impact) - 1)], 0)).sum()) if len(lists) else 0
            if bound == 0 or bound < best.least(query):
                break
            upto = np.minimum(read + depth, ends)
            found = np.unique(np.concatenate([self.places[a:b] for a, b in zip(read, upto)]))
            found = found[~scored[found]]
            scored[found] = True
            read, depth = upto, depth * 2
            wanted = lists[:, None] * self.size + found
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            held, at = self.keys[at] == wanted, self.rank[at]
            scores = (np.where(held, self.impact[at], 0) * weights[:, None]).sum(axis=0)
            marked.append(at[held])
            self.seen[marked[-1]] = True
            best.add(query, scores[scores > 0], self.ids[found[scores > 0]])
            for i, (a, b) in enumerate(zip(unseen, ends)):
                step = FIRST_DEPTH
                while a < b and self.seen[a]:  # to the first position that isn't seen
                    gap = np.flatnonzero(~self.seen[a : min(a + step, b)])
                    a, step = a + (gap[0] if len(gap) else min(step, b - a)), step * 2
                unseen[i] = a
        for positions in marked:
            self.seen[positions] = False


def _search_block(index: DataFrame, queries: list[tuple], documents: int, words: int, k: int) -> DataFrame:
    """(query, doc_id, score) with the best documents of every task, for a block of queries."""
    hashes, owner = _terms(pa.array([text for _, text in queries], pa.string()))
    terms = np.unique(hashes)
    uses = [np.searchsorted(terms, np.unique(hashes[owner == i])) for i in range(len(queries))]

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for own, bounds in _arrays(batches):
            _, at, mine = np.intersect1d(own, terms, assume_unique=True, return_indices=True)
            counts[mine] += bounds[at + 1] - bounds[at]
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["term", "documents"])

    holding = np.zeros(len(terms), np.int64)
    for row in index.select("terms", "bounds").mapInArrow(held, "term bigint, documents bigint").groupBy("term").sum("documents").collect():
        holding[row[0]] = row[1]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(uses), k)
        for shard in _arrays(batches):
            lists = _Lists(shard, terms, documents, words)
            for query, own in enumerate(uses):
                lists.search(query, own, weights[own], best)
        owner = np.repeat(np.arange(len(uses)), [len(s) for s in best.scores])
        ids = np.concatenate(best.ids)
        columns = [pa.array(owner), pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate(best.scores))]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return index.select(*LISTS).mapInArrow(found, "query bigint, doc_id bigint, score bigint")


def search(index: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The ``k`` best documents of each query with a score above 0: the query's id, ``rank`` from
    1, ``doc_id`` and ``score``. Equal scores are ranked by ascending document id.

    Queries are searched in blocks of ``QUERY_BLOCK``, each against the whole index. A null text
    finds nothing. Repeated queries are answered one by one.
    """
    spark = index.sparkSession
    documents, words = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    asked = queries.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = T.StructType([T.StructField("query", T.LongType()), T.StructField(id_column, asked.schema["id"].dataType)])
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    results = spark.createDataFrame([], T.StructType([names[1], *T.StructType.fromDDL("rank int, doc_id bigint, score bigint").fields]))
    rows = asked.toLocalIterator()
    while block := [tuple(row) for row in islice(rows, QUERY_BLOCK)]:
        found = _search_block(index, block, documents, words, k).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        ids = F.broadcast(spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], names))
        results = results.unionByName(found.join(ids, "query").select(id_column, "rank", "doc_id", "score"))
    return results
