"""Reports on a sensor's time line: runs of alerts, silence between readings, and stuck values."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatwise.functions.grading import severity
from heatwise.operators.history import PART, PART_ROWS, part_of, place_in_history, split_history
from heatwise.session import stored

HOUR = 3_600_000_000  # microseconds


def alert_episodes(scored: DataFrame, order: Sequence[str] = ("event_time", "record_id", "temperature", "anomaly_score"),
                   part_rows: int = PART_ROWS, place: str | None = None) -> DataFrame:
    """Longest runs of flagged rows of a sensor, in ``order``, without an unflagged row between
    them: one row per run with its number, times, first and last record, size, lowest score and
    the severity of that score. A null sensor id is one sensor.

    With ``place``, a column of places in the sensor's history as :func:`rolling_features` adds it, rows
    follow each other as they did there, and only flagged rows are moved. Runs are found per part of a
    dense sensor's history; those that go on in the next part are then joined.
    """
    if place is None:
        place = "_place"
        parts = split_history(scored, "sensor_id", order, part_rows)
        rows = scored.withColumn(PART, F.lit(0)) if parts is None else parts
        number = F.row_number().over(Window.partitionBy("sensor_id", PART).orderBy(*order))
        scored = rows.withColumn(place, place_in_history(F.col(PART), number))
    rows = scored.withColumn(PART, part_of(place))
    sensor = Window.partitionBy("sensor_id")
    edges = rows.groupBy("sensor_id", PART).agg(F.min(place).alias("start"), F.max(place).alias("end")).select(
        F.col("sensor_id").alias("of"), F.col("start").alias("at"), F.lag("end").over(sensor.orderBy(PART)).alias("carried")
    )
    # Neighbours have the same difference between their place and their number among flagged rows.
    number = F.row_number().over(Window.partitionBy("sensor_id", PART).orderBy(place))
    runs = rows.where("is_ml_anomaly").withColumn("run", F.col(place) - number).groupBy("sensor_id", PART, "run").agg(
        F.min(place).alias("start"),
        F.max(place).alias("end"),
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.min_by("record_id", place).alias("first_record_id"),
        F.max_by("record_id", place).alias("last_record_id"),
        F.count("*").alias("alerts"),
        F.min("anomaly_score").alias("peak_score"),
    )
    # A run at the start of a part goes on from one that reaches the end of the part before.
    runs = runs.join(edges.where("carried is not null"), F.col("sensor_id").eqNullSafe(F.col("of")) & (F.col("start") == F.col("at")), "left")
    in_order = sensor.orderBy("start")
    goes_on = F.coalesce(F.lag("end").over(in_order) == F.col("carried"), F.lit(False))
    episode = F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(in_order)
    return runs.withColumn("goes_on", goes_on).withColumn("episode", episode).groupBy("sensor_id", "episode").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.min_by("first_record_id", "start").alias("first_record_id"),
        F.max_by("last_record_id", "start").alias("last_record_id"),
        F.sum("alerts").alias("alerts"),
        F.min("peak_score").alias("peak_score"),
    ).withColumn("worst_severity", severity("peak_score", F.lit(True)))


def sensor_silence(readings: DataFrame) -> DataFrame:
    """Per sensor, written in any case and with any spaces around it: first and last reading, the
    seconds from the last one to the latest reading of any sensor, and the longest gap between two
    readings, the earliest of equal ones. Rows without a sensor or time are left out.

    Gaps are measured within each hour, then between hours, so no task sorts a whole history.
    """
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    sensor = F.translate(F.trim("sensor_id"), lower, upper)
    times = readings.select(sensor.alias("sensor"), F.unix_micros("event_time").alias("at")).where("sensor <> '' and at is not null")
    times = times.distinct().withColumn("hour", F.floor(F.col("at") / HOUR))
    hours = times.groupBy("sensor", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    within = times.select("sensor", F.lag("at").over(Window.partitionBy("sensor", "hour").orderBy("at")).alias("start"), F.col("at").alias("end"))
    between = hours.select("sensor", F.lag("last").over(Window.partitionBy("sensor").orderBy("hour")).alias("start"), F.col("first").alias("end"))
    gaps = within.unionByName(between).where("start is not null").groupBy("sensor").agg(
        F.max(F.struct((F.col("end") - F.col("start")).alias("length"), (-F.col("start")).alias("before"))).alias("gap")
    )
    spans = hours.groupBy("sensor").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    latest = times.agg(F.max("at")).first()[0]
    start = -F.col("gap.before")
    return spans.join(gaps, "sensor", "left").select(
        "sensor",
        F.timestamp_micros("first").alias("first_event_time"),
        F.timestamp_micros("last").alias("last_event_time"),
        ((F.lit(latest).cast("bigint") - F.col("last")) / 1e6).alias("silent_seconds"),
        (F.col("gap.length") / 1e6).alias("longest_gap_seconds"),
        F.timestamp_micros(start).alias("gap_start"),
        F.timestamp_micros(start + F.col("gap.length")).alias("gap_end"),
    )


def stuck_sensors(readings: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Per sensor, written in any case and with any spaces around it, its longest series of readings
    with the same temperature: temperature, start_time, end_time, readings and stuck_seconds. Of
    equally many readings the series that lasts longest counts, then the first.

    Readings equal in sensor, time and temperature are one. ``readings`` holds valid temperatures; rows
    without a sensor or time are left out. Changes are counted per part of a dense sensor's history and
    carried over from its earlier parts.
    """
    sensor = F.translate(F.trim("sensor_id"), ascii_lowercase, ascii_uppercase)
    rows = readings.select(sensor.alias("sensor"), "event_time", "temperature").where("sensor <> '' and event_time is not null").distinct()
    rows = stored(rows, "distinct-readings")  # read several times
    order = ("event_time", "temperature")
    parts = split_history(rows, "sensor", order, part_rows)
    rows = rows.withColumn(PART, F.lit(0)) if parts is None else parts
    in_part = Window.partitionBy("sensor", PART).orderBy(*order)
    changed = (F.col("temperature") != F.lag("temperature").over(in_part)).cast("int")
    rows = rows.withColumn("changed", F.coalesce(changed, F.lit(0)))
    place, by_part = F.struct(*order), Window.partitionBy("sensor").orderBy(PART)
    edges = rows.groupBy("sensor", PART).agg(
        F.sum("changed").alias("changes"), F.min_by("temperature", place).alias("first"), F.max_by("temperature", place).alias("last")
    )
    edges = edges.withColumn("at_start", F.coalesce((F.col("first") != F.lag("last").over(by_part)).cast("int"), F.lit(0)))
    earlier = F.sum(F.col("at_start") + F.col("changes")).over(by_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("changes")
    so_far = F.sum("changed").over(in_part.rowsBetween(Window.unboundedPreceding, 0))
    numbered = rows.withColumn("so_far", so_far).join(edges.select("sensor", PART, earlier.alias("earlier")), ["sensor", PART])
    runs = numbered.groupBy("sensor", (F.col("so_far") + F.col("earlier")).alias("run")).agg(
        F.count("*").alias("readings"), F.min(F.unix_micros("event_time")).alias("start"),
        F.max(F.unix_micros("event_time")).alias("end"), F.first("temperature").alias("temperature"),
    )
    longest = F.max(F.struct("readings", (F.col("end") - F.col("start")).alias("length"), (-F.col("run")).alias("before"), "start", "temperature"))
    return runs.groupBy("sensor").agg(longest.alias("top")).select(
        "sensor", "top.temperature", F.timestamp_micros("top.start").alias("start_time"),
        F.timestamp_micros(F.col("top.start") + F.col("top.length")).alias("end_time"),
        "top.readings", (F.col("top.length") / 1e6).alias("stuck_seconds"),
    )
