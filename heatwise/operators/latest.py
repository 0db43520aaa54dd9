"""What was last known at the time of each row: a join by key and time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwise.operators.history import PART, PART_ROWS, split_history


def with_latest(rows: DataFrame, events: DataFrame, key: str, time: str, ties: Sequence[str], take: Sequence[str],
                part_rows: int = PART_ROWS) -> DataFrame:
    """Adds to every row the columns ``take`` of the event of the same ``key`` with the latest
    ``time`` not after the row's own; among equal times the one last by ``ties`` counts. They are null
    when there is none, as for rows without a key or time.

    Rows and events are merged into one time line per key, on which the last event is carried
    forward, so nothing is multiplied and no event is compared with every row. Time lines longer than
    ``part_rows`` are cut into parts, and each part starts with the last event before it.
    """
    named = [F.col(c).alias(f"_{c}") for c in ties]
    known = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    found = known.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_kind"), *named, F.struct(*take).alias("_event"))
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_kind"), F.struct("*").alias("_row"))
    line = found.unionByName(asked, allowMissingColumns=True)  # events come before rows of the same time
    order = ["_time", "_kind", *(f"_{c}" for c in ties)]
    parts = split_history(line, "_key", order, part_rows)
    latest = F.last("_event", ignorenulls=True)
    if parts is None:
        line = line.withColumn("_event", latest.over(Window.partitionBy("_key").orderBy(*order)))
    else:
        place = F.struct(*order)
        ends = parts.where("_kind = 0").groupBy("_key", PART).agg(F.max_by("_event", place).alias("_event"))
        every = parts.select("_key", PART).distinct().join(ends, ["_key", PART], "left")
        earlier = Window.partitionBy("_key").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
        carried = every.select("_key", PART, latest.over(earlier).alias("_carried")).where("_carried is not null")
        own = latest.over(Window.partitionBy("_key", PART).orderBy(*order))
        line = parts.withColumn("_event", own).where("_kind = 1").join(carried, ["_key", PART], "left")
        line = line.withColumn("_event", F.coalesce("_event", "_carried"))
    return line.where("_kind = 1").select("_row.*", *[F.col(f"_event.{c}").alias(c) for c in take])
