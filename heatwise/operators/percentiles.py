"""Temperature percentiles of any range of days from one stored summary per sensor and day.

A summary is a quantile sketch (KLL) with the number of its readings. Sketches merge, so a range is
answered from the summaries of its days, and readings are read once, whatever is asked later.
With ``SIZE`` 1,000 a sketch of any number of readings is expected to be off by about 0.3 % of the
rank, and summaries of fewer readings than that are exact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 1000


def daily_sketches(readings: DataFrame, size: int = SIZE) -> DataFrame:
    """Per sensor (null is one) and UTC day of ``event_time``: ``readings`` and their ``sketch``.
    ``readings`` holds valid temperatures; rows without a time are left out."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int"))
    timed = readings.where("event_time is not null")
    return timed.groupBy("sensor_id", day.alias("day")).agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("temperature", F.lit(size)).alias("sketch")
    )


def trailing_percentiles(sketches: DataFrame, quantiles: Mapping[str, float], days: int = 7) -> DataFrame:
    """Per stored sensor and day, over that day and the ``days - 1`` before it: ``readings``, and one
    temperature per entry of ``quantiles`` (name and share)."""
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    reach = sketches.withColumn("later", later).withColumn("day", F.date_add("day", F.col("later")))
    merged = reach.groupBy("sensor_id", "day").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("sketch"), F.min("later").alias("nearest")
    )
    values = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    return merged.where("nearest = 0").select("sensor_id", "day", "readings", *values)
