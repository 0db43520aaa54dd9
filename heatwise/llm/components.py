"""Connected components of a link table, by alternating star operations.

Each pass reattaches every node's larger neighbours to its smallest one (large star) and then
its smaller neighbours (small star), until every component is a star around its smallest
node. A node's neighbours are never gathered into one row: each pass is an aggregation and a
join, so a node with very many links is combined before the shuffle and split by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.session import stored


def _reattach(links: DataFrame) -> DataFrame:
    """Links (a, b) to links from each b to the smallest neighbour of a, a itself included."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select("a", F.least("a", "low").alias("low"))
    return links.join(lowest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected links (``a``, ``b``, both non-null and of one type).

    Returns (``node``, ``root``) for every node with a link to another; ``root`` is the
    smallest node of its component. Loops and repeated links change nothing; no links give
    an empty table.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _reattach(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _reattach(large)
        small = small.select("b", "low").union(small.select("a", "low")).toDF("a", "b").where("a <> b").distinct()
        after = stored(small, "links")
        if not after.exceptAll(links).head(1) and not links.exceptAll(after).head(1):
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = after
