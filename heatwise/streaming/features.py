"""Rolling features on a stream.

Row-frame windows don't run on streams, so each micro-batch is a batch job: the last two valid
readings of each sensor come from a small state table, the window continues from them, and the
next state is written beside the features. Dense sensors are split as in the batch job, so no
task holds all of a sensor's readings.

A reading that sorts before its sensor's last one by (event_time, partition, offset) can't be
placed: it is written with ``is_late`` set and null features and leaves the state as it is. A
missing time sorts first. When readings arrive in order, the stream gives the same features as
the batch job over the whole log.

Given a delay, readings wait in a second table until the broker's clock has passed their own time by
the delay, and then take their place in order. So readings that arrive within the delay also get the
features of the batch job, and only those of the last ``delay`` are kept waiting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.functions.validity import is_valid_temperature
from heatwise.operators.features import rolling_features
from heatwise.session import stored
from heatwise.streaming.ingest import decoded_stream, epoch_dir, per_epoch

COMPUTED = ["prev_temp", "temp_change", "moving_avg_temp", "max_recent_temp", "min_recent_temp"]
STATE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("prev_temp", T.DoubleType()),
    ]
)
FEATURE_STREAM = T.StructType(
    [*STATE.fields[:5], *[T.StructField(c, T.DoubleType()) for c in COMPUTED], T.StructField("is_late", T.BooleanType())]
)
PLACE = ["event_time", "partition", "offset"]


def continue_features(readings: DataFrame, state: DataFrame) -> DataFrame:
    """Features of a micro-batch of valid readings after the readings in ``state``."""
    last = state.select(F.col("sensor_id").alias("of"), F.struct(*PLACE).alias("last"))
    rows = readings.join(last, F.col("sensor_id").eqNullSafe(F.col("of")), "left").withColumn(
        "is_late", F.coalesce(F.struct(*PLACE) < F.col("last"), F.lit(False))
    ).select(*readings.columns, "is_late")
    earlier = state.select("*", F.posexplode(F.array("prev_temp", "temperature")).alias("step", "value")).where("value is not null")
    earlier = earlier.select("partition", "offset", "sensor_id", "event_time", F.col("value").alias("temperature"), "step")
    placed = rows.where("not is_late").drop("is_late").withColumn("step", F.lit(2))
    features = rolling_features(earlier.unionByName(placed), order=("partition", "offset", "step")).where("step = 2")
    late = rows.where("is_late").select("*", *[F.lit(None).cast("double").alias(c) for c in COMPUTED])
    return features.withColumn("is_late", F.lit(False)).select(FEATURE_STREAM.names).unionByName(late.select(FEATURE_STREAM.names))


def next_state(features: DataFrame, state: DataFrame) -> DataFrame:
    """The last placed reading of each sensor, with the temperature before it."""
    rows = state.unionByName(features.where("not is_late").select(STATE.names))
    last = F.max_by(F.struct(*[c for c in STATE.names if c != "sensor_id"]), F.struct(*PLACE))
    return rows.groupBy("sensor_id").agg(last.alias("last")).select("sensor_id", "last.*").select(STATE.names)


def stream_features(records: DataFrame, out: str, checkpoint: str, then: Callable[[DataFrame, int], None] | None = None,
                    delay_seconds: float | None = None) -> None:
    """Writes the features of all valid readings of a stream of topic records to ``out``, a
    folder per micro-batch, and hands each micro-batch's rows and number to ``then``.

    With ``delay_seconds`` each reading waits that long for earlier ones that are still on their way. A
    reading dated after its arrival waits until that time has come. A checkpoint that was started with a
    delay must be continued with one, and one without a delay without.

    The state is kept under ``checkpoint``, also a folder per micro-batch: one that is replayed
    after a failure starts from the same state and replaces its own output.
    """
    states, waiting = f"{checkpoint}/sensor-state", f"{checkpoint}/waiting-readings"

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if epoch:
            state = spark.read.schema(STATE).parquet(epoch_dir(states, epoch - 1))
        else:
            state = spark.createDataFrame([], STATE)
        readings = decoded_stream(batch).where(is_valid_temperature("temperature"))
        readings = readings.select("partition", "offset", "sensor_id", "event_time", "temperature")
        if delay_seconds is not None:
            if epoch:
                readings = readings.unionByName(spark.read.schema(readings.schema).parquet(epoch_dir(waiting, epoch - 1)))
            clock = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
            waits = F.coalesce(F.unix_micros("event_time") > F.lit(clock).cast("bigint") - int(delay_seconds * 1e6), F.lit(False))
            readings.where(waits).write.mode("overwrite").parquet(epoch_dir(waiting, epoch))
            readings = readings.where(~waits)
        readings = stored(readings, "batch-readings")  # decoded once, read several times
        continue_features(readings, state).write.mode("overwrite").parquet(epoch_dir(out, epoch))
        features = spark.read.schema(FEATURE_STREAM).parquet(epoch_dir(out, epoch))
        next_state(features, state).write.mode("overwrite").parquet(epoch_dir(states, epoch))
        if then:
            then(features, epoch)

    per_epoch(records, f"{checkpoint}/features", write)


def complete_rows(features: DataFrame) -> DataFrame:
    """Streamed feature rows that can be scored: in order and with every model feature."""
    return features.filter(~F.col("is_late") & F.col("prev_temp").isNotNull())
