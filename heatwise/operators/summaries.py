"""Summaries of recorded temperatures: overall, per sensor, per sensor and day, and the
row counts of each stage of the feature flow. All are hash aggregations with partial
aggregation before the shuffle, so a hot sensor is combined map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.functions.timeparse import parse_event_time
from heatwise.functions.validity import is_valid_temperature

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def temperature_summary(df: DataFrame, by: Sequence[str] = (), temp: str = "temperature") -> DataFrame:
    """Count, mean, maximum and minimum of recorded temperatures, without the validity
    filter. Null and NaN are skipped; out-of-range values count."""
    t = F.col(temp)
    real = F.when(~F.isnan(t), t)
    aggs = [
        F.count(real).alias("readings"),
        F.avg(real).alias("mean_temperature"),
        F.max(real).alias("max_temperature"),
        F.min(real).alias("min_temperature"),
    ]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def daily_sensor_summary(valid: DataFrame, key: str = "sensor_id", time: str = "event_time") -> DataFrame:
    """Per sensor and UTC day: count, mean, maximum and minimum of valid temperatures and
    the first and last reading time. Rows without a time are left out."""
    return (
        valid.filter(F.col(time).isNotNull())
        .groupBy(key, utc_day(time).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("temperature").alias("mean_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.min(time).alias("first_event_time"),
            F.max(time).alias("last_event_time"),
        )
    )


def stage_counts(readings: DataFrame, key: str = "sensor_id", time_text: str = "timestamp") -> DataFrame:
    """Rows loaded, rows with a parsed time, valid rows and feature rows, in one pass.

    A feature row is a valid row that is not the first of its sensor group, so the count is
    valid rows minus the number of distinct groups among them (null is one group); no window
    is needed. The distinct count aggregates partially per map task.
    """
    valid = is_valid_temperature("temperature")
    per_group = readings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(parse_event_time(time_text).isNotNull()).alias("with_time"),
        F.count_if(valid).alias("valid"),
    )
    return per_group.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("with_time"), F.lit(0)).cast("bigint").alias("rows_with_time"),
        F.coalesce(F.sum("valid"), F.lit(0)).cast("bigint").alias("rows_valid"),
        (F.coalesce(F.sum("valid"), F.lit(0)) - F.count_if(F.col("valid") > 0)).cast("bigint").alias("feature_rows"),
    )


def hourly_sensor_summary(valid: DataFrame, key: str = "sensor_id", time: str = "event_time") -> DataFrame:
    """Per sensor and UTC hour: count, mean, maximum and minimum of valid temperatures.
    Rows without a time are left out."""
    hour = F.timestamp_micros(F.floor(F.unix_micros(time) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
    return (
        valid.filter(F.col(time).isNotNull())
        .groupBy(key, hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("temperature").alias("mean_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.min("temperature").alias("min_temperature"),
        )
    )


def sensor_id_variants(df: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Sensor ids that differ only in letter case or surrounding spaces: one row per
    spelling of every canonical id (trimmed, upper case) written more than one way, with
    its reading count and the number of spellings.

    Readings are first counted per spelling (partial aggregation, so a hot sensor is
    combined map-side); the window then runs over that small per-spelling table.
    """
    from pyspark.sql import Window

    per_spelling = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("readings"))
    canon = per_spelling.withColumn("canonical_id", F.upper(F.trim(F.col(key))))
    w = Window.partitionBy("canonical_id")
    return (
        canon.withColumn("spellings", F.count(F.lit(1)).over(w))
        .filter(F.col("spellings") > 1)
        .select("canonical_id", key, F.col("readings").cast("bigint"), F.col("spellings").cast("bigint"))
    )
