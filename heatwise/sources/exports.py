"""CSV export files held as a listing with bytes (path, modification_time, length, content).

Each file is UTF-8 CSV with a header naming ``sensor_id``, ``temperature``, ``timestamp``
and optionally ``humidity``, in any order. Parsing is done with built-in expressions per
file row: the text is split into lines with ``posexplode``, so line numbers are exact and
each file is parsed in the task that reads it. Lines are split on commas literally; a
field in double quotes loses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.functions.timeparse import parse_event_time
from heatwise.functions.validity import is_valid_temperature

BOM = "\ufeff"  # byte-order mark, dropped from the start of a file
READING_FIELDS = ["sensor_id", "temperature", "timestamp", "humidity"]

DECIMAL = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN)\s*\z"


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def export_lines(files: DataFrame) -> DataFrame:
    """Every line after the header, with the file's header layout.

    Columns: path, line_number (1-based over all lines of the file), line (without its
    CR), header (the header line), n_header (field count) and the 1-based header position
    of each reading field (0 when absent).

    The header layout is computed per file in its own projection before the lines are
    exploded, so each file's text is split once rather than once per line.
    """
    text = F.regexp_replace(F.col("content").cast("string"), "^" + BOM, "")
    lines = F.split(text, "\n", -1)
    per_file = files.select("path", lines.alias("_lines")).select(
        "path", "_lines", F.regexp_replace(F.element_at("_lines", 1), "\r$", "").alias("header")
    )
    header_fields = F.transform(F.split("header", ",", -1), lambda f: _unquote(f))
    layout = per_file.select(
        "path",
        "_lines",
        "header",
        F.size(header_fields).alias("n_header"),
        *[F.array_position(header_fields, name).alias(f"pos_{name}") for name in READING_FIELDS],
    )
    exploded = layout.select(
        "path", "header", "n_header", *[f"pos_{name}" for name in READING_FIELDS],
        F.posexplode("_lines").alias("pos", "raw"),
    )
    return exploded.filter(F.col("pos") >= 1).select(
        "path",
        (F.col("pos") + 1).cast("bigint").alias("line_number"),
        F.regexp_replace("raw", "\r$", "").alias("line"),
        "header",
        "n_header",
        *[f"pos_{name}" for name in READING_FIELDS],
    )


def _classified(files: DataFrame) -> DataFrame:
    lines = export_lines(files).filter(F.col("line") != "")
    fields = F.split("line", ",", -1)
    reason = (
        F.when(F.col("line") == F.col("header"), F.lit("header_repeat"))
        .when(F.size(fields) != F.col("n_header"), F.lit("field_count"))
    )
    return lines.withColumns({"_fields": fields, "reason": reason})


def _field(name: str) -> Column:
    pos = F.col(f"pos_{name}")
    return F.when(pos > 0, _unquote(F.try_element_at(F.col("_fields"), pos.cast("int"))))


def _number(name: str) -> Column:
    """A field as a double where it spells a decimal number or NaN, else null."""
    text = _field(name)
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def csv_scan(files: DataFrame) -> DataFrame:
    """Typed readings, one per well-formed data line: path, line_number, sensor_id,
    temperature, timestamp, humidity. Sensor ids stay text; numbers that do not parse are
    null and ``NaN`` is NaN. The schema is declared by the expressions, not inferred."""
    rows = _classified(files).filter(F.col("reason").isNull())
    return rows.select(
        "path",
        "line_number",
        _field("sensor_id").alias("sensor_id"),
        _number("temperature").alias("temperature"),
        _field("timestamp").alias("timestamp"),
        _number("humidity").alias("humidity"),
    )


def export_line_quarantine(files: DataFrame) -> DataFrame:
    """Non-empty lines after the header that :func:`csv_scan` does not return, with the
    reason: ``header_repeat`` or ``field_count``."""
    return _classified(files).filter(F.col("reason").isNotNull()).select("path", "line_number", "line", "reason")


def export_file_summary(files: DataFrame) -> DataFrame:
    """Per export file: lines after the header, rows read, lines rejected, valid rows,
    distinct sensors and the earliest and latest parsed reading time.

    Lines are classified once and summarized with one aggregation keyed by path; files
    without lines still appear through a join with the listing.
    """
    c = _classified(files)
    temp = _number("temperature")
    ok = F.col("reason").isNull()
    event_time = F.when(ok, parse_event_time(_field("timestamp")))
    per_file = c.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("rows"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(ok & is_valid_temperature(temp)).alias("valid"),
        F.count_distinct(F.when(ok, _field("sensor_id"))).alias("sensors"),
        F.min(event_time).alias("first_event_time"),
        F.max(event_time).alias("last_event_time"),
    )
    listing = files.select("path")
    return listing.join(per_file, "path", "left").select(
        "path",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in ["lines", "rows", "rejected", "valid", "sensors"]],
        "first_event_time",
        "last_event_time",
    )
