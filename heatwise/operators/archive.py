"""Archive operations: writing named batches, replacing a batch, and reports over the
archive listing and its records."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The batch name inside an archive path: the timestamp after one of these prefixes.
BATCH_IN_PATH = r"(?:temperature_data_|temp_data_|batch=)(\d{8}_\d{6})"
BATCH_FORMAT = "%Y%m%d_%H%M%S"

# Records as the archive writer stores them (JSON Lines, one folder per batch).
STORED_RECORD = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("temperature_celsius", T.DoubleType()),
        T.StructField("humidity_percent", T.DoubleType()),
        T.StructField("pressure_hpa", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("device_status", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)


def batch_name(at: dt.datetime) -> str:
    """The batch name of a batch time: ``yyyyMMdd_HHmmss`` in UTC."""
    if at.tzinfo is not None:
        at = at.astimezone(dt.timezone.utc)
    return at.strftime(BATCH_FORMAT)


def batch_of_path(path_col: str = "path"):
    name = F.regexp_extract(F.col(path_col), BATCH_IN_PATH, 1)
    return F.when(name != "", name)


def to_stored_records(readings: DataFrame) -> DataFrame:
    """Readings in the archive's record shape; columns the readings lack are null."""
    cols = set(readings.columns)

    def pick(*names, kind="string"):
        for n in names:
            if n in cols:
                return F.col(n).cast(kind)
        return F.lit(None).cast(kind)

    return readings.select(
        pick("record_id", "reading_id", kind="bigint").alias("record_id"),
        pick("sensor_id").alias("sensor_id"),
        pick("temperature_celsius", "temperature", kind="double").alias("temperature_celsius"),
        pick("humidity_percent", "humidity", kind="double").alias("humidity_percent"),
        pick("pressure_hpa", kind="double").alias("pressure_hpa"),
        pick("timestamp").alias("timestamp"),
        pick("location").alias("location"),
        pick("device_status").alias("device_status"),
    )


def write_batch(readings: DataFrame, path: str, batch: str | dt.datetime | None = None) -> str:
    """Stores readings as UTF-8 JSON Lines under ``path/batch=<name>``, replacing only a
    batch of the same name (dynamic partition overwrite). Returns the batch name."""
    if batch is None:
        batch = dt.datetime.now(dt.timezone.utc)
    name = batch if isinstance(batch, str) else batch_name(batch)
    (
        to_stored_records(readings)
        .withColumn("batch", F.lit(name))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("encoding", "UTF-8")
        .partitionBy("batch")
        .json(path)
    )
    return name


def write_records_by_batch(records: DataFrame, path: str) -> None:
    """Stores records that already carry a ``batch`` column, one folder per batch,
    replacing those batches only."""
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("encoding", "UTF-8")
        .partitionBy("batch")
        .json(path)
    )


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Reads an archive folder written by :func:`write_batch` with a declared schema."""
    return spark.read.schema(STORED_RECORD).json(path)


def holds_records(spark: SparkSession, path: str) -> bool:
    """Whether an archive folder is there and holds a record."""
    try:
        return not read_stored(spark, path).isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def archive_usage(files: DataFrame) -> DataFrame:
    """File count, total bytes and last update of a listing; 0, 0 and null when empty."""
    return files.agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.max("modification_time").alias("last_update"),
    )


def _stats(temp: str = "temperature"):
    t = F.col(temp)
    real = F.when(~F.isnan(t), t)
    return [
        F.count(real).alias("readings"),
        F.avg(real).alias("mean_temperature"),
        F.max(real).alias("max_temperature"),
        F.min(real).alias("min_temperature"),
    ]


def archive_batch_summary(records: DataFrame) -> DataFrame:
    """Per file with records: records, readings (non-null temperatures), their mean,
    maximum and minimum, and distinct non-null sensors."""
    return records.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"), *_stats(), F.count_distinct("sensor_id").alias("sensors")
    )


def archive_sensor_summary(records: DataFrame) -> DataFrame:
    """Per sensor (null is one group): records, readings, their mean, maximum and minimum,
    and the number of distinct files holding its records."""
    return records.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("records"), *_stats(), F.count_distinct("path").alias("files")
    )


def archive_report(files: DataFrame, records: DataFrame) -> DataFrame:
    """Listing totals beside the unfiltered temperature statistics of the records.

    Both inputs go through one aggregation over their union, so the report is a single
    global aggregate with partial aggregation, without a join."""
    listing = files.select(
        F.lit(True).alias("_file"), "length", "modification_time", F.lit(None).cast("double").alias("temperature")
    )
    temps = records.select(
        F.lit(False).alias("_file"), F.lit(None).cast("bigint").alias("length"),
        F.lit(None).cast("timestamp").alias("modification_time"), "temperature",
    )
    return listing.unionByName(temps).agg(
        F.count_if("_file").cast("bigint").alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.max("modification_time").alias("last_update"),
        *_stats(),
    )
