"""Alarms for sensors that stop sending, raised on the stream while they are silent.

The state holds, per sensor, the periods in which no message came later than the allowed silence
after the one before it, and so also the time of its last message. A micro-batch adds its messages
to these periods. What lies between two periods is a silence, and so is the time since the last
one, once messages of any sensor show that it has lasted too long: no alarm waits for the sensor's
own next message, and none depends on the clock of the machine.

Messages may arrive in any order. One that falls into a reported silence shortens, splits or
withdraws it.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatwise.streaming.ingest import decoded_stream, epoch_dir, per_epoch

SILENCE_HOURS = 24
HOUR = 3_600_000_000  # microseconds
PERIODS = "sensor string, first bigint, last bigint"  # the row without a sensor holds the latest message of all
CHANGES = "sensor string, last bigint, resumed bigint, change string, epoch int"


def batch_periods(messages: DataFrame, silence: int) -> DataFrame:
    """First and last message per sensor and span of ``silence`` microseconds, within which no silence fits."""
    sensor = F.translate(F.trim("sensor_id"), ascii_lowercase, ascii_uppercase)
    sent = decoded_stream(messages).select(sensor.alias("sensor"), F.unix_micros("append_time").alias("at")).where("sensor <> ''")
    spans = sent.groupBy("sensor", F.floor(F.col("at") / silence)).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    latest = F.max(F.unix_micros("timestamp"))
    clock = messages.agg(latest.alias("first"), latest.alias("last")).select(F.lit(None).cast("string").alias("sensor"), "first", "last")
    return spans.select("sensor", "first", "last").unionByName(clock.where("last is not null"))


def merged_periods(periods: DataFrame, silence: int) -> DataFrame:
    """Joins the periods of a sensor that are at most ``silence`` microseconds apart."""
    line = Window.partitionBy("sensor").orderBy("first", "last")
    apart = F.col("first") - F.max("last").over(line.rowsBetween(Window.unboundedPreceding, -1)) > silence
    starts = periods.withColumn("starts", F.coalesce(apart.cast("int"), F.lit(0)))
    numbered = starts.withColumn("period", F.sum("starts").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("sensor", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.select("sensor", "first", "last")


def silences(periods: DataFrame, silence: int) -> DataFrame:
    """The last message before each silence and the first one after it, null while it lasts."""
    clock = periods.agg(F.max("last")).first()[0]
    resumed = F.lead("first").over(Window.partitionBy("sensor").orderBy("first"))
    gaps = periods.where("sensor is not null").select("sensor", "last", resumed.alias("resumed"))
    return gaps.where(F.coalesce("resumed", F.lit(clock).cast("bigint")) - F.col("last") > silence)


def silence_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How the reported silences differ from those known now: ``raised``, ``resumed`` (its end is new or
    earlier than known) or ``withdrawn`` (a message that arrived late shows that there was none)."""
    known = before.select("sensor", "last", F.col("resumed").alias("known"), F.lit(True).alias("reported"))
    both = after.withColumn("silent", F.lit(True)).join(known, ["sensor", "last"], "full")
    change = (
        F.when(F.col("reported").isNull(), "raised")
        .when(F.col("silent").isNull(), "withdrawn")
        .when(~F.col("resumed").eqNullSafe(F.col("known")), "resumed")
    )
    return both.select("sensor", "last", "resumed", change.alias("change")).where("change is not null")


def silence_alarms(records: DataFrame, out: str, checkpoint: str, hours: float = SILENCE_HOURS) -> None:
    """Writes the changes of all silences longer than ``hours`` to ``out``, a folder per micro-batch.

    The state is kept under ``checkpoint``, also a folder per micro-batch: one that is replayed after
    a failure starts from the same state and replaces its own alarms, so none is raised twice.
    """
    silence, states = int(hours * HOUR), f"{checkpoint}/sensor-periods"

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if epoch:
            state = spark.read.schema(PERIODS).parquet(epoch_dir(states, epoch - 1))
        else:
            state = spark.createDataFrame([], PERIODS)
        merged = merged_periods(state.unionByName(batch_periods(batch, silence)), silence)
        merged.write.mode("overwrite").parquet(epoch_dir(states, epoch))
        periods = spark.read.schema(PERIODS).parquet(epoch_dir(states, epoch))
        changes = silence_changes(silences(state, silence), silences(periods, silence))
        changes.write.mode("overwrite").parquet(epoch_dir(out, epoch))

    per_epoch(records, f"{checkpoint}/silence", write)


def read_alarms(spark: SparkSession, path: str, hours: float = SILENCE_HOURS) -> DataFrame:
    """One row per silence that :func:`silence_alarms` reported to ``path`` and didn't withdraw."""
    newest = F.max_by(F.struct("change", "resumed"), "epoch").alias("newest")
    alarms = spark.read.schema(CHANGES).parquet(path).groupBy("sensor", "last").agg(newest).where("newest.change <> 'withdrawn'")
    return alarms.select(
        "sensor",
        F.timestamp_micros("last").alias("last_append_time"),
        F.timestamp_micros(F.col("last") + int(hours * HOUR)).alias("alarm_time"),
        F.timestamp_micros("newest.resumed").alias("resumed_at"),
    )
