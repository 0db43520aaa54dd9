"""Stream ingestion: decoding, quarantine, archiving, validity and running summaries.

Jobs with two outputs (rows and their quarantine) read each micro-batch once and write
both outputs from it, so a topic is consumed once, not once per output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from heatwise.functions.validity import invalid_reason
from heatwise.schemas import DECODED_MESSAGES, MESSAGES
from heatwise.sources import messages as msg
from heatwise.sources.csv_io import TIMESTAMP_FORMAT

JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8", "ignoreNullFields": "false"}


def file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records stored as Parquet files in ``folder``, read as a stream in file
    order. ``glob`` restricts the files (for example one table's file name)."""
    reader = spark.readStream.schema(MESSAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_end(writer: DataStreamWriter, timeout: float | None = None) -> StreamingQuery:
    """Starts a query that processes everything available, then stops; waits for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


def decoded_stream(records: DataFrame) -> DataFrame:
    """Decodable messages as canonical readings (see :func:`heatwise.sources.messages.decode_messages`)."""
    return msg.decode_messages(records)


def decode_error_stream(records: DataFrame) -> DataFrame:
    return msg.message_decode_errors(records)


def per_epoch(records: DataFrame, checkpoint: str, write) -> None:
    """Runs one query whose every micro-batch is read once and handed to ``write(batch,
    epoch)``. The batch is persisted while its outputs are written, so one read of the
    source (one consumer of the topic) feeds every output. Outputs go to per-epoch folders
    written in overwrite mode: a micro-batch replayed after a failure replaces its own
    output, so a restart neither loses nor repeats rows."""

    def step(batch: DataFrame, epoch: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(batch, epoch)
        finally:
            batch.unpersist()

    run_to_end(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step))


def epoch_dir(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch}"


def read_epochs(spark: SparkSession, path: str, schema=DECODED_MESSAGES, fmt: str = "parquet") -> DataFrame:
    """Rows written by the per-epoch writers, without the epoch folder column."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.options(**JSON_OPTIONS)
    return reader.format(fmt).load(path).select(*schema.fieldNames())


def ingest(records: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Decoded rows to ``out`` and undecodable messages (partition, offset, length,
    reason) to ``quarantine``, both from one read of each micro-batch."""

    def write(batch: DataFrame, epoch: int) -> None:
        decoded_stream(batch).write.mode("overwrite").parquet(epoch_dir(out, epoch))
        decode_error_stream(batch).write.mode("overwrite").parquet(epoch_dir(quarantine, epoch))

    per_epoch(records, f"{checkpoint}/ingest", write)


def archive(records: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Appends decoded rows to an archive folder of JSON files (microsecond times) and sets
    undecodable messages aside, from one read of each micro-batch."""

    def write(batch: DataFrame, epoch: int) -> None:
        decoded_stream(batch).write.mode("overwrite").options(**JSON_OPTIONS).json(epoch_dir(out, epoch))
        decode_error_stream(batch).write.mode("overwrite").parquet(epoch_dir(quarantine, epoch))

    per_epoch(records, f"{checkpoint}/archive", write)


def read_json_archive(spark: SparkSession, path: str) -> DataFrame:
    """The JSON archive folder as written by :func:`archive`, with the declared schema."""
    return read_epochs(spark, path, DECODED_MESSAGES, "json")


def split_valid(records: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Valid decoded readings to ``out``; invalid ones, with their reason, to ``quarantine``."""

    def write(batch: DataFrame, epoch: int) -> None:
        decoded = decoded_stream(batch).withColumn("reason", invalid_reason("temperature")).persist()
        try:
            decoded.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
                epoch_dir(out, epoch))
            decoded.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(epoch_dir(quarantine, epoch))
        finally:
            decoded.unpersist()

    per_epoch(records, f"{checkpoint}/valid", write)


def running_summary(records: DataFrame, out: str, checkpoint: str) -> None:
    """Per-sensor message count and temperature statistics kept in checkpointed state;
    each micro-batch writes the current totals to a folder of its own in ``out``, so a reader
    never finds them half written."""
    t = F.col("temperature")
    real = F.when(~F.isnan(t), t)
    totals = decoded_stream(records).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(real).alias("readings"),
        F.sum(real).alias("_sum"),
        F.max(real).alias("max_temperature"),
        F.min(real).alias("min_temperature"),
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(epoch_dir(out, epoch))

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{checkpoint}/summary")
        .foreachBatch(publish)
    )
    run_to_end(writer)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The totals after the last micro-batch that :func:`running_summary` wrote to ``path``."""
    epochs = spark.read.parquet(path)
    latest = epochs.agg(F.max("epoch")).first()[0]
    return epochs.where(F.col("epoch") == F.lit(latest)).select(
        "sensor_id",
        F.col("messages").cast("bigint").alias("messages"),
        F.col("readings").cast("bigint").alias("readings"),
        F.try_divide(F.col("_sum"), F.col("readings").cast("double")).alias("mean_temperature"),
        "max_temperature",
        "min_temperature",
    )
