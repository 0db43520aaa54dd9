"""One canonical reading shape for every source.

``normalize`` maps each source's columns onto the canonical ones, tags each row with its
source and a text reference to the row in that source, and unions them by name. No
validity filter is applied and repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.functions.timeparse import parse_event_time
from heatwise.functions.validity import invalid_reason

CANONICAL = [
    ("source", "string"),
    ("source_ref", "string"),
    ("reading_id", "bigint"),
    ("sensor_id", "string"),
    ("timestamp", "string"),
    ("event_time", "timestamp"),
    ("temperature", "double"),
    ("humidity", "double"),
    ("pressure_hpa", "double"),
    ("unit", "string"),
    ("location", "string"),
    ("device_status", "string"),
]


def _shape(df: DataFrame, source: str, ref: Column, **cols: Column | str) -> DataFrame:
    given = {"source": F.lit(source), "source_ref": ref, "event_time": parse_event_time("timestamp")}
    for name, value in cols.items():
        given[name] = F.col(value) if isinstance(value, str) else value
    out = []
    for name, kind in CANONICAL:
        expr = given.get(name)
        if expr is None:
            expr = F.col(name) if name in ("sensor_id", "timestamp", "temperature") else F.lit(None)
        out.append(expr.cast(kind).alias(name))
    return df.select(*out)


def normalize(readings: DataFrame | None = None, messages: DataFrame | None = None,
              archive: DataFrame | None = None, exports: DataFrame | None = None) -> DataFrame:
    """Unions the given sources in canonical shape.

    ``readings`` are readings-table rows, ``messages`` decoded messages, ``archive``
    archive records and ``exports`` CSV export rows.
    """
    parts = []
    if readings is not None:
        parts.append(_shape(readings, "readings", F.col("record_id").cast("string"),
                            reading_id="record_id", humidity="humidity", unit="unit"))
    if messages is not None:
        parts.append(_shape(messages, "messages", F.concat_ws(":", F.col("partition").cast("string"),
                                                              F.col("offset").cast("string")),
                            unit="unit"))
    if archive is not None:
        parts.append(_shape(archive, "archive", F.concat_ws("#", "path", F.col("position").cast("string")),
                            reading_id="record_id", humidity="humidity", pressure_hpa="pressure_hpa",
                            location="location", device_status="device_status"))
    if exports is not None:
        parts.append(_shape(exports, "exports", F.concat_ws("#", "path", F.col("line_number").cast("string")),
                            humidity="humidity"))
    if not parts:
        raise ValueError("no source given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unusable_readings(rows: DataFrame) -> DataFrame:
    """Canonical rows without a valid temperature or a time, with the ``reason``."""
    reason = F.coalesce(invalid_reason("temperature"), F.when(F.col("event_time").isNull(), F.lit("no_time")))
    return rows.withColumn("reason", reason).where("reason is not null")


def merged_readings(rows: DataFrame) -> DataFrame:
    """One row per reading (sensor id as exact text, time and temperature) of canonical rows with
    a valid temperature and a time: its UTC day, how many rows were merged, their sources in
    alphabetical order, and any value that a copy has for the other columns."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / 86_400_000_000).cast("int"))
    others = ["humidity", "pressure_hpa", "location", "device_status"]
    usable = rows.where(invalid_reason("temperature").isNull() & F.col("event_time").isNotNull())
    return usable.groupBy("sensor_id", "event_time", "temperature").agg(
        F.count("*").alias("copies"),
        F.sort_array(F.collect_set("source")).alias("sources"),
        *[F.max(c).alias(c) for c in others],
    ).select("sensor_id", "event_time", "temperature", day.alias("day"), "copies", "sources", *others)
