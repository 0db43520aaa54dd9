"""Reports over the message log: redelivered copies and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwise.functions.json_fields import computed_once, text_field
from heatwise.operators.history import PART, PART_ROWS, split_history
from heatwise.sources.messages import message_record


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Groups of decodable messages with byte-equal key and value (null keys equal) that
    hold more than one message: first partition and offset in append order (timestamp,
    partition, offset), copies, latest append time and the decoded sensor id.

    One hash aggregation keyed by (key, value); only values that repeat are decoded.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    groups = messages.groupBy("key", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"), first.alias("first"), F.max("timestamp").alias("last_append_time")
    )
    repeated = computed_once(groups.where("copies > 1"), "record", message_record(F.col("value")))
    return repeated.where("record is not null").select(
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "copies",
        "last_append_time",
        text_field(F.col("record.sensor_id")).alias("sensor_id"),
    )


def late_message_report(decoded: DataFrame, part_rows: int | None = PART_ROWS) -> DataFrame:
    """Per sensor: messages considered (non-null sensor and event time), late messages
    (event time earlier than the largest event time among the sensor's earlier messages in
    append order) and the largest such gap in seconds.

    The running maximum is computed per sensor with a window. When a sensor has more than
    ``part_rows`` messages, the window runs per part of its log, and the maximum of all earlier
    parts comes from a small table with a row per part.
    """
    rows = decoded.filter(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "sensor_id", "event_time", F.col("append_time"), "partition", "offset"
    )
    order = ["append_time", "partition", "offset"]
    parts = split_history(rows, "sensor_id", order, part_rows) if part_rows else None
    part = ["sensor_id"] if parts is None else ["sensor_id", PART]
    before = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = (rows if parts is None else parts).withColumn("_seen", F.max("event_time").over(before))
    if parts is not None:
        latest = parts.groupBy(*part).agg(F.max("event_time").alias("_latest"))
        earlier = Window.partitionBy("sensor_id").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
        carry = latest.select(*part, F.max("_latest").over(earlier).alias("_carry"))
        seen = seen.join(carry, part, "left").withColumn("_seen", F.greatest("_seen", "_carry"))
    lateness = F.when(
        F.col("event_time") < F.col("_seen"),
        (F.unix_micros("_seen") - F.unix_micros("event_time")) / F.lit(1_000_000.0),
    )
    return seen.groupBy("sensor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count(lateness).cast("bigint").alias("late_messages"),
        F.max(lateness).alias("max_lateness_seconds"),
    )
