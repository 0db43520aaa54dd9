"""Near-duplicate texts by an exact Jaccard join of word shingles over a token-group matrix.

The matrix has a row per group of similar texts: the union of its members' tokens (hashed
shingles). How much of a query text lies in a group's union bounds its overlap with every
member, so one look at the union settles the whole group, and only groups that pass are
opened and compared member by member.

1. Texts with equal shingle sets become one node.
2. Two sets of similarity t share k tokens or more among the ``n - ceil(t * n) + k`` first of
   each, in any order common to all (a set of fewer has them all there). Tokens are ordered
   from rare to frequent by a fixed-size table of counts over all texts, so passages that many
   texts share seldom lead anywhere.
3. Nodes that share such tokens are grouped by the most frequent one they share, and large
   groups are split to a bounded size.
4. A node queries the groups whose leading tokens hold k of its own. Each group is opened in one
   task, or several when many nodes query it, and returns a spanning forest of its links,
   never all pairs.
5. Components of the links are the classes.

The order of tokens decides only how much is compared, never which links are found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.llm.components import connected_components
from heatwise.llm.text import distinct_per_text, shingles, text_slices, with_id, words_of
from heatwise.session import stored

COUNT_BUCKETS = 1 << 21  # 8 MB of token counts, whatever the number of texts
COUNT_BLOCK = 1 << 13
LEAST_SHARED = 4  # leading tokens that similar sets have in common
GROUP_NODES = 256  # members of a group, about
GROUP_TOKENS = 1 << 20  # tokens of a group's members, and of the queries of one task, about


def _buckets(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(43)).astype(np.int64)


def _token_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z read as a-z."""
    for part in text_slices(texts):
        words = words_of(part)
        found, owner = shingles(words.hashes(lower=True), words.bounds, size)
        values, bounds = distinct_per_text(found, owner, len(part))
        for i in range(len(part)):
            yield values[bounds[i] : bounds[i + 1]]


def _digest(tokens: np.ndarray) -> bytes:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()


def token_counts(texts: DataFrame, size: int) -> np.ndarray:
    """In how many texts the tokens of each of ``COUNT_BUCKETS`` hash buckets lie, about."""

    def count(batches):
        total = np.zeros(COUNT_BUCKETS, dtype=np.uint32)
        for batch in batches:
            for tokens in _token_sets(batch.column(0), size):
                np.add.at(total, _buckets(tokens), 1)
        blocks = np.minimum(total, 255).astype(np.uint8).reshape(-1, COUNT_BLOCK)  # frequent in any case
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()), "counts": [b.tobytes() for b in blocks]})

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(COUNT_BLOCK, dtype=np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_py(), np.uint8)
        counts = np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()
        return pa.table({"block": table["block"].slice(0, 1), "counts": [counts]})

    schema = "block int, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()
    out = np.zeros((COUNT_BUCKETS // COUNT_BLOCK, COUNT_BLOCK), dtype=np.uint32)
    for row in rows:
        out[row.block] = np.frombuffer(row.counts, np.uint32)
    return out.ravel()


def leading_tokens(texts: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """Per text: ``id``, ``n`` (distinct shingles), ``digest`` of its set (null when empty) and
    ``leading``, the rarest tokens, some of which any similar set must hold."""
    counts = texts.sparkSession.sparkContext.broadcast(token_counts(texts, size))

    def lead(batches):
        for batch in batches:
            sizes, digests, leading = [], [], []
            for tokens in _token_sets(batch.column(1), size):
                n = len(tokens)
                keep = n + LEAST_SHARED + (-n * similarity.numerator // similarity.denominator) if n else 0
                order = np.lexsort((tokens, counts.value[_buckets(tokens)]))[:keep]
                sizes.append(n)
                digests.append(_digest(tokens) if n else None)
                leading.append(tokens[order].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(leading, pa.list_(pa.int64()))],
                ["id", "n", "digest", "leading"],
            )

    columns = "n bigint, digest binary, leading array<bigint>"
    return texts.select("id", "text").mapInArrow(lead, with_id(texts, columns))


def _shared_tokens(nodes: DataFrame) -> DataFrame:
    """(token, node, n, uses) for leading tokens that two nodes or more have."""
    tokens = nodes.select(F.explode("leading").alias("token"), "node", "n")
    uses = tokens.groupBy("token").agg(F.count("*").alias("uses")).where("uses > 1")
    return tokens.join(uses, "token")


def _parts(size) -> F.Column:
    return F.greatest(F.lit(1), F.ceil(size)).cast("int")


def _enough(similarity: float) -> F.Column:
    """Whether ``tokens`` shared leading tokens leave a link possible for a set of ``n``."""
    return F.col("tokens") >= F.least(F.lit(LEAST_SHARED), F.ceil(F.col("n") * similarity - 1e-6))


def _assign_groups(shared: DataFrame, similarity: float) -> DataFrame:
    """(node, group) for nodes that may have a link: by the most used leading token, split to a
    bounded size."""
    home = shared.groupBy("node").agg(
        F.max(F.struct("uses", "token")).alias("top"), F.first("n").alias("n"), F.count("*").alias("tokens")
    )
    home = home.where(_enough(similarity)).select("node", "n", F.col("top.token").alias("home"))
    weight = home.groupBy("home").agg(
        _parts(F.greatest(F.count("*") / GROUP_NODES, F.sum("n") / GROUP_TOKENS)).alias("parts")
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    return home.join(weight, "home").select("node", F.xxhash64("home", part).alias("group"))


def _visits(shared: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """(node, n, group, member): the groups each node belongs to or has to query. Of two groups,
    the nodes of the lower one query the other."""
    placed = shared.join(groups, "node")
    matrix = placed.groupBy("token", F.col("group").alias("other")).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    slack = 1e-9
    near = placed.join(matrix, "token").where(
        (F.col("group") <= F.col("other"))
        & (F.col("n") >= F.col("least") * (similarity - slack))
        & (F.col("most") >= F.col("n") * (similarity - slack))
    )
    visits = near.groupBy("node", "other").agg(
        F.first("n").alias("n"), F.count("*").alias("tokens"), F.max(F.col("group") == F.col("other")).alias("member")
    )
    return visits.where(_enough(similarity)).select("node", "n", F.col("other").alias("group"), "member")


def open_group(table: pa.Table, size: int, similarity: Fraction) -> pa.Table:
    """Compares the texts that visit a group with its members and returns a spanning forest of
    the links found, as (a, b)."""
    sets = list(_token_sets(table["text"].combine_chunks(), size))
    same = [_digest(s) == d.as_py() for s, d in zip(sets, table["digest"])]  # ids may be repeated
    table, sets = table.filter(pa.array(same, pa.bool_())), [s for s, own in zip(sets, same) if own]
    nodes, sizes = table["node"].to_numpy(), np.array([len(s) for s in sets], dtype=np.int64)
    members = np.flatnonzero(table["member"].to_numpy())
    tokens = np.concatenate([np.empty(0, np.uint64), *(sets[i] for i in members)])
    holders = np.repeat(np.arange(len(members)), sizes[members])
    order = np.argsort(tokens, kind="stable")
    holders = holders[order]
    union, first = np.unique(tokens[order], return_index=True)
    first = np.append(first, len(tokens))
    top, bottom = similarity.numerator, similarity.denominator
    parent = list(range(len(nodes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    found = []
    for q in range(len(nodes)) if len(members) else ():
        own = sets[q]
        at = np.minimum(np.searchsorted(union, own), len(union) - 1)
        at = at[union[at] == own]
        if len(at) * bottom < top * len(own):
            continue  # too little of the query lies in the whole group's union
        spans = [holders[first[k] : first[k + 1]] for k in at]
        overlap = np.bincount(np.concatenate(spans), minlength=len(members))
        for k in np.flatnonzero(overlap * bottom >= top * (len(own) + sizes[members] - overlap)):
            a, b = root(q), root(int(members[k]))
            if a != b:
                parent[a] = b
                found.append((nodes[q], nodes[members[k]]))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _links(texts: DataFrame, nodes: DataFrame, visits: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    weight = visits.groupBy("group").agg(_parts(F.sum("n") / GROUP_TOKENS).alias("parts"), F.count("*").alias("nodes"))
    weight = weight.where("nodes > 1").drop("nodes")
    calls = visits.join(weight, "group").withColumn(
        "part",  # members are in every part of their group, queries in one
        F.explode(F.when(F.col("member"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.hash("node"), F.col("parts"))))),
    )
    calls = calls.groupBy("node").agg(F.collect_list(F.struct("group", "part", "member")).alias("calls"))
    wanted = calls.join(nodes.select("node", "id", "digest"), "node")
    sent = texts.join(wanted, "id").select("text", "node", "digest", F.explode("calls").alias("call"))
    groups = sent.select("text", "node", "digest", "call.*").groupBy("group", "part")
    return groups.applyInArrow(lambda table: open_group(table, size, similarity), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, similarity: str | float = "0.8"
) -> DataFrame:
    """Links texts whose sets of ``shingle``-word shingles have a Jaccard similarity of at least
    ``similarity`` and returns one row per input row:

    - the id column,
    - ``n_shingles``: size of the set,
    - ``component_id``: the smallest id reachable by links, the row's own included.

    Letters A-Z are read as a-z. A text of fewer words has its whole sequence as one shingle;
    a null text or one without words has an empty set and links with nothing. A row without an
    id links with nothing either and has a null component. Repeated rows stay, each with the
    same result. Other columns are ignored.
    """
    ratio = Fraction(str(similarity))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sets = stored(leading_tokens(texts, shingle, ratio), "shingle-sets")
    nodes = sets.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("leading").alias("leading")
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "shingle-nodes")
    shared = stored(_shared_tokens(nodes), "shared-tokens")
    visits = stored(_visits(shared, _assign_groups(shared, float(ratio)), float(ratio)), "group-visits")
    roots = connected_components(_links(texts, nodes, visits, shingle, ratio))

    ids = nodes.select("node", "digest", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = ids.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = ids.join(lowest, "root").select("digest", "component_id")
    linked = sets.where("digest is not null and id is not null").join(classes, "digest").select("id", "n", "component_id")
    alone = sets.where("digest is null or id is null").select("id", "n", F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")
