"""The JSON archive: a folder of batch files, read as a listing with bytes.

A batch file is either one JSON array of record objects (the producer's indented form)
or JSON Lines (Spark's JSON writer). Batch records name temperature and humidity
``temperature_celsius`` and ``humidity_percent``; sample files use ``temperature`` and
``humidity``. A file that is empty, truncated or otherwise not one of the two forms
yields no records and is listed by :func:`archive_corrupt_files` instead.

Parsing is strict: nothing may follow the array, and every value is taken by its JSON kind.
Files are parsed where they are read; no stage gathers a file's records elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwise.functions.json_fields import (
    WHITE_SPACE, computed_once, integer_field, json_object, json_objects, number_field, text_field,
)

FIELDS = ("record_id", "sensor_id", "temperature_celsius", "temperature", "humidity_percent", "humidity",
          "pressure_hpa", "timestamp", "location", "device_status")
RECORD_COLUMNS = ["path", "position", "record_id", "sensor_id", "temperature", "humidity",
                  "pressure_hpa", "timestamp", "location", "device_status"]


def parsed_files(files: DataFrame) -> DataFrame:
    """Adds ``_objects``: the fields of every record, or null when the file does not parse."""
    text = F.col("content").cast("string")
    is_array = F.btrim(text, F.lit(WHITE_SPACE)).startswith("[")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    records = F.transform(lines, lambda line: json_object(line, FIELDS))
    objects = (
        F.when((F.col("length") == 0) | ~F.is_valid_utf8(text), F.lit(None))
        .when(is_array, json_objects(text, FIELDS))
        .otherwise(F.get(F.filter(F.array(records), lambda found: F.forall(found, lambda record: record.isNotNull())), 0))
    )
    return computed_once(files, "_objects", objects)


def json_archive_scan(files: DataFrame) -> DataFrame:
    """One canonical record per archived reading: path, position (1-based within the
    file), record_id, sensor_id, temperature, humidity, pressure_hpa, timestamp, location,
    device_status. A missing key, JSON null or a value of the wrong kind gives null."""
    return parsed_files(files).select("path", F.posexplode("_objects").alias("pos", "record")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("position"), *record_columns(F.col("record"))
    )


def record_columns(record: Column) -> list[Column]:
    """The canonical columns of a record, given as a struct of variants with :data:`FIELDS`."""

    def either(primary: str, fallback: str):
        return F.when(record[primary].isNotNull(), number_field(record[primary])).otherwise(number_field(record[fallback]))

    return [
        integer_field(record["record_id"]).alias("record_id"),
        text_field(record["sensor_id"]).alias("sensor_id"),
        either("temperature_celsius", "temperature").alias("temperature"),
        either("humidity_percent", "humidity").alias("humidity"),
        number_field(record["pressure_hpa"]).alias("pressure_hpa"),
        text_field(record["timestamp"]).alias("timestamp"),
        text_field(record["location"]).alias("location"),
        text_field(record["device_status"]).alias("device_status"),
    ]


def archive_corrupt_files(files: DataFrame) -> DataFrame:
    """Files that yield no records because they are empty or do not parse: path, length
    and reason (``empty`` or ``unparseable``)."""
    return (
        parsed_files(files)
        .filter(F.col("_objects").isNull())
        .select(
            "path",
            "length",
            F.when(F.col("length") == 0, F.lit("empty")).otherwise(F.lit("unparseable")).alias("reason"),
        )
    )


def archive_listing(files: DataFrame) -> DataFrame:
    """The folder as a table: path, file_name, length, modification_time (no content)."""
    return files.select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        "length",
        "modification_time",
    )


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lists a real archive folder, recursively, as (path, modification_time, length,
    content) with Spark's binary-file source. Hidden files and markers whose names start
    with ``_`` or ``.`` are skipped by the source, and so are empty files."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            "path",
            F.col("modificationTime").alias("modification_time"),
            "length",
            "content",
        )
    )
