"""Reading-level operators: time parsing, the validity filter and its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.functions.timeparse import parse_event_time
from heatwise.functions.validity import REASONS, invalid_reason, is_valid_temperature
from heatwise.schemas import VALID_HIGH, VALID_LOW


def with_event_time(df: DataFrame, source: str = "timestamp", target: str = "event_time") -> DataFrame:
    """Adds the parsed UTC reading time and keeps the original text."""
    return df.withColumn(target, parse_event_time(source))


def valid_readings(df: DataFrame, low: float = VALID_LOW, high: float = VALID_HIGH,
                   temp: str = "temperature") -> DataFrame:
    """Keeps rows whose temperature is a real number strictly between ``low`` and ``high``.

    The predicate is built from plain comparisons, so it reaches a Parquet scan as pushed
    filters. Nothing else is checked: null times, null sensors and repeated rows stay.
    """
    return df.filter(is_valid_temperature(temp, low, high))


def invalid_readings(df: DataFrame, low: float = VALID_LOW, high: float = VALID_HIGH,
                     temp: str = "temperature") -> DataFrame:
    """The rows :func:`valid_readings` drops, each with the first rule it breaks."""
    return df.withColumn("reason", invalid_reason(temp, low, high)).filter(F.col("reason").isNotNull())


def invalid_reading_report(df: DataFrame, key: str = "sensor_id", time_text: str = "timestamp",
                           low: float = VALID_LOW, high: float = VALID_HIGH) -> DataFrame:
    """Readings and distinct sensors per validity problem, zeros included.

    Besides the four temperature reasons, ``unparsed_time`` counts rows (valid or not) whose
    time text does not parse. Each row contributes to at most two reasons, so the rows are
    expanded with ``explode`` and grouped once; the distinct-sensor count aggregates
    partially before the shuffle, so a hot sensor does not land in one task.
    """
    reason = invalid_reason("temperature", low, high)
    unparsed = F.when(parse_event_time(time_text).isNull(), F.lit("unparsed_time"))
    tagged = df.select(
        F.col(key).alias("sensor"),
        F.explode(F.filter(F.array(reason, unparsed), lambda r: r.isNotNull())).alias("reason"),
    )
    counts = tagged.groupBy("reason").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("sensor").alias("sensors")
    )
    spark = df.sparkSession
    all_reasons = spark.createDataFrame([(r,) for r in REASONS + ["unparsed_time"]], "reason string")
    return all_reasons.join(counts, "reason", "left").select(
        "reason",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors"),
    )
