"""Mixing sources to target weights by hash thresholds, without sorting.

Every row has a fixed point on a hash scale. Sizes are summed by source and hash bucket; the
bucket in which a source's budget ends is the only one summed again in finer buckets. The
rows below the resulting threshold are the mix. A larger budget moves the threshold up, so a
smaller mix is always part of a larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwise.llm.text import WORD_PATTERN
from heatwise.session import stored

BUCKET_BITS = 12
LEVELS = 3


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def hash_point(*columns: str) -> Column:
    """The row's place on the hash scale, ``LEVELS * BUCKET_BITS`` bits wide."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << LEVELS * BUCKET_BITS) - 1))


def _ranked(sources: DataFrame) -> DataFrame:
    """Adds ``rank``, from 0 by code point with null last, without sorting in one task."""
    parts = sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id())
    parts = stored(parts, "sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = parts.groupBy("part").agg(F.count("*").alias("rows"))
    starts = starts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    return parts.join(starts, "part").withColumn("rank", F.col("start") + own - 1).drop("part", "start")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """(source, source_size, target): ``share`` of all sizes split by weight. No target is above
    ``max_copies`` times its source; what is over goes to the others by weight."""
    totals = _ranked(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    totals = stored(totals.select("source", "source_size", pick.alias("weight")), "source-sizes")
    budget = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, None
    cap = F.col("source_size") * float(max_copies)
    while True:  # raise the level of all open sources until no further one is full
        is_full = cap <= F.lit(level) * F.col("weight")
        row = totals.agg(
            F.count(F.when(is_full, 1)), F.sum(F.when(is_full, cap)), F.sum(F.when(~is_full, F.col("weight")))
        ).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (budget - (row[1] or 0.0)) / row[2]
    return totals.select("source", "source_size", F.least(cap, F.lit(level) * F.col("weight")).alias("target"))


def mixing_plan(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2
) -> DataFrame:
    """Per source: ``source_size``, ``target``, the ``whole`` copies every row gives, and the
    ``threshold`` below which a row's hash point gives one more. ``sizes`` has (source, size,
    point)."""
    plan = source_targets(sizes, weights, share, max_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("int"))
    plan = plan.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("threshold", F.lit(0).cast("bigint"))
    plan = stored(plan, "mixing-plan")
    for level in range(1, LEVELS + 1):
        shift = (LEVELS - level) * BUCKET_BITS
        bounds = plan.select(F.col("source").alias("of"), "left", "threshold")
        inside = F.shiftright("point", shift + BUCKET_BITS) == F.shiftright("threshold", shift + BUCKET_BITS)
        rows = sizes.join(bounds, F.col("source").eqNullSafe(F.col("of")) & inside)
        sums = rows.groupBy("source", F.shiftright("point", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.first("left").alias("left")
        )
        upto = Window.partitionBy("source").orderBy("bucket")  # at most 2 ** BUCKET_BITS rows
        sums = sums.withColumn("sum", F.sum("size").over(upto))
        # The bucket in which the budget ends; a budget for all rows ends behind the last one.
        edge = sums.groupBy("source").agg(
            F.min(F.when(F.col("sum") > F.col("left"), F.struct("bucket", (F.col("sum") - F.col("size")).alias("before"), "size"))).alias("end"),
            F.max("bucket").alias("last"),
            F.max("sum").alias("all"),
        )
        edge = edge.select(
            F.col("source").alias("of"),
            F.coalesce(F.col("end.bucket"), F.col("last") + 1).alias("bucket"),
            F.coalesce(F.col("end.before"), F.col("all")).alias("before"),
            F.coalesce(F.col("end.size"), F.lit(0)).alias("bucket_size"),
        )
        found = plan.join(edge, F.col("source").eqNullSafe(F.col("of")), "left")
        left = F.col("left") - F.coalesce("before", F.lit(0))
        bucket = F.col("bucket")
        if level == LEVELS:  # take the last bucket, mostly a single row, if that comes nearer
            bucket = bucket + (left * 2 > F.col("bucket_size")).cast("int")
        threshold = F.coalesce(F.shiftleft(bucket, shift), F.col("threshold"))
        plan = stored(
            found.select("source", "source_size", "target", "whole", left.alias("left"), threshold.alias("threshold")), "mixing-plan"
        )
    return plan.drop("left")


def copies() -> Column:
    """How often the mix takes a row that is joined with its source's plan."""
    return F.col("whole") + (F.col("point") < F.col("threshold")).cast("int")


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Joins rows having ``source`` and ``point`` with the plan of their source; null is a source."""
    return rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def mixture(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often each row enters a mix of ``share`` times the words of all texts.

    Sources in code point order, null last, weigh ``weights`` in turn. Returns one row per
    input row: the id, ``size`` (words of the text), ``source_size``, ``target`` (words wanted
    of its source), ``taken`` (size times copies) and ``copies``. No row is taken more than
    ``max_copies`` times. A null text has size 0. Rows that are wholly equal share a hash
    point, so they are taken alike. Other columns are ignored; an empty table gives no rows.
    """
    sizes = docs.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"), n_words(text_column).alias("size"),
        hash_point(id_column, text_column).alias("point"),
    )
    sizes = stored(sizes, "text-sizes")
    rows = with_plan(sizes, mixing_plan(sizes, weights, share, max_copies)).withColumn("copies", copies())
    return rows.select(
        F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mixed_rows(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_copies: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mixture`` takes it."""
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_column).alias("source"), hash_point(id_column, text_column).alias("point")
    )
    sizes = stored(docs.select(F.col(source_column).alias("source"), n_words(text_column).alias("size"), hash_point(id_column, text_column).alias("point")), "text-sizes")
    mix = with_plan(rows, mixing_plan(sizes, weights, share, max_copies)).withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies())))
    return mix.select("row.*")
