"""Readings topic messages: decoding, the decode quarantine and encoding for publishing.

A record has ``key`` and ``value`` bytes plus ``topic``, ``partition``, ``offset`` and the
broker ``timestamp``. The value is UTF-8 JSON ``{"sensor_id", "temperature", "timestamp",
"unit"}``; extra fields are ignored. A value must be one strict JSON object as a whole, but for
the bare tokens ``NaN`` and ``Infinity``, which the producer may write and which are numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.functions.encoding import reading_message
from heatwise.functions.json_fields import computed_once, json_object, number_field, text_field
from heatwise.functions.timeparse import parse_event_time

TOPIC = "temp-data"
FIELDS = ("sensor_id", "temperature", "timestamp", "unit")


def message_record(value: Column) -> Column:
    """The fields of the value's JSON object, or null when the message cannot be decoded."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), json_object(text, FIELDS))


def decode_reason(value: Column | str = "value") -> Column:
    """Why a message value cannot be decoded, or null when it can."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(v.cast("string")), F.lit("invalid_utf8"))
        .when(message_record(v).isNull(), F.lit("not_json_object"))
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """One canonical reading per decodable message, redeliveries included: partition,
    offset, append_time, sensor_id, temperature, timestamp, unit, event_time. A field of
    the wrong JSON kind is null; no validity filter is applied."""
    sent = messages.select("partition", "offset", F.col("timestamp").alias("append_time"), "value")
    decoded = computed_once(sent, "record", message_record(F.col("value"))).where("record is not null")
    fields = decoded.select(
        "partition",
        "offset",
        "append_time",
        text_field(F.col("record.sensor_id")).alias("sensor_id"),
        number_field(F.col("record.temperature")).alias("temperature"),
        text_field(F.col("record.timestamp")).alias("timestamp"),
        text_field(F.col("record.unit")).alias("unit"),
    )
    return fields.withColumn("event_time", parse_event_time("timestamp"))


def message_decode_errors(messages: DataFrame) -> DataFrame:
    """The quarantine list: partition, offset, length of the value (null for null) and
    reason ``null_value``, ``invalid_utf8`` or ``not_json_object``."""
    return (
        computed_once(messages.select("partition", "offset", "value"), "reason", decode_reason("value"))
        .filter(F.col("reason").isNotNull())
        .select("partition", "offset", F.length("value").cast("bigint").alias("length"), "reason")
    )


def to_messages(readings: DataFrame, topic: str = TOPIC, key: str = "sensor_id") -> DataFrame:
    """Encodes each reading as a message: topic, key (the UTF-8 sensor id, null when null)
    and value (UTF-8 JSON). ``unit`` is always Celsius."""
    value = reading_message(F.col("sensor_id"), F.col("temperature"), F.col("timestamp"))
    return readings.select(
        F.lit(topic).alias("topic"),
        F.col(key).cast("binary").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def publish(messages: DataFrame, servers: str, topic: str = TOPIC, **options) -> None:
    """Sends encoded messages to a Kafka topic with Spark's Kafka sink. Needs the
    spark-sql-kafka package on the classpath."""
    writer = messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.option("topic", topic).save()


def kafka_stream(spark, servers: str, topic: str = TOPIC, **options) -> DataFrame:
    """The topic as a stream from the earliest offset, in the record shape the decoders
    take. Needs the spark-sql-kafka package on the classpath."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")
