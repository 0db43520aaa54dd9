"""Cuts the histories of dense sensors into consecutive parts.

A window partitioned by sensor sorts a sensor's whole history in one task. Dense sensors are cut at
some of their own rows, so a burst, a shared reading time or rows without a time are split like any
others. The cuts are a small table that every reader looks up; the rows themselves stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.session import stored

PART_ROWS = 500_000  # rows of a part, about
PART = "_part"
PLACE_BITS = 40  # of a place, for a row's number in its part
SAMPLES = 100  # rows of a part that its cut is chosen from, about


def place_in_history(part: Column, row: Column) -> Column:
    """A row's place in its key's history from its part and its number there, counted from 1. Places
    ascend with the history: by one within a part, by more between parts."""
    return F.shiftleft(part.cast("bigint"), PLACE_BITS) + row


def part_of(place: str) -> Column:
    return F.shiftright(place, PLACE_BITS)


def split_history(df: DataFrame, key: str, order: Sequence[str], part_rows: int = PART_ROWS) -> DataFrame | None:
    """``df`` with the column ``_part``: 0 for keys of at most ``part_rows`` rows; for others it starts
    from 1 or more, ascends with ``order``, nulls first, and has about ``part_rows`` rows. None when no
    key has more rows than that.

    Rows equal in all these columns share a part. ``df`` is read twice to find the cuts.
    """
    dense = df.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > part_rows).select(key).collect()
    if not dense:
        return None
    dense = df.sparkSession.createDataFrame([(row[0],) for row in dense], T.StructType([T.StructField("_of", df.schema[key].dataType)]))
    share = min(1.0, SAMPLES / part_rows)
    place, same = F.struct(*order), F.col(key).eqNullSafe(F.col("_of"))
    some = df.select(key, *[c for c in order if c != key]).join(F.broadcast(dense), same).where(F.rand() < share)
    turn = F.row_number().over(Window.partitionBy("_of").orderBy("_place"))
    cuts = some.select("_of", place.alias("_place")).withColumn("_turn", turn).where(F.col("_turn") % round(part_rows * share) == 0)
    # Chosen by chance, so they are stored: every reader has to see the same ones.
    cuts = stored(dense.join(cuts.withColumnRenamed("_of", "_own"), F.col("_of").eqNullSafe(F.col("_own")), "left")
                  .groupBy("_of").agg(F.sort_array(F.collect_list("_place")).alias("_cuts")), "history-cuts")
    part = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(F.filter("_cuts", lambda cut: cut <= place)) + 1)
    return df.join(F.broadcast(cuts), same, "left").select(*df.columns, part.alias(PART))
