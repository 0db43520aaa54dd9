"""CSV folders: reading readings and feature tables with declared schemas, and writing
the feature table with a header.

Timestamps are written and read with a microsecond pattern and an explicit UTC zone
(Spark's default keeps milliseconds). Null is written as a backslash and N, and empty text as ``""``,
so both read back as they were. In text of the feature table a line feed, carriage return and
backslash are written as a backslash and n, r or s: every row stays on one line, so that large
files can be split between tasks, and no text looks like the null marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.schemas import FEATURE_TABLE

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Null is written as this marker, so empty text (written quoted) stays distinct from null.
NULL_MARK = "\\N"

# Writer and reader options that make a CSV folder a faithful copy of a DataFrame.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "nullValue": NULL_MARK,
    "quoteAll": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "encoding": "UTF-8",
}


COMPRESSED_ROWS = 1_000_000

# Empty text is written as a quoted empty field.
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}

# Characters of text and how they are written. The backslash comes first on writing and last on
# reading, so that what one step writes is never taken for the mark of another.
TEXT_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def _escaped(text: Column) -> Column:
    for char, mark in TEXT_ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(mark))
    return text


def _unescaped(text: Column) -> Column:
    for char, mark in reversed(TEXT_ESCAPES):
        text = F.replace(text, F.lit(mark), F.lit(char))
    return text


def _on_text(df: DataFrame, change) -> DataFrame:
    texts = [field.name for field in df.schema if isinstance(field.dataType, T.StringType)]
    return df.withColumns({name: change(F.col(name)) for name in texts}) if texts else df


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Reads a CSV file or folder with a header. With a schema nothing is inferred; without
    one, column types are inferred (an extra pass over the data)."""
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def write_features(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Writes the feature table as CSV with a header, replacing the folder's contents.

    ``compression``, such as "gzip", saves most of the space. One task reads a whole compressed file,
    so these hold at most ``COMPRESSED_ROWS`` rows each."""
    options = {**WRITE_OPTIONS, "compression": compression, "maxRecordsPerFile": COMPRESSED_ROWS} if compression else WRITE_OPTIONS
    _on_text(df, _escaped).write.mode("overwrite").options(**options).csv(path)


def read_features(spark: SparkSession, path: str, schema: T.StructType = FEATURE_TABLE) -> DataFrame:
    """Reads a feature folder written by :func:`write_features` with a declared schema."""
    return _on_text(read_csv(spark, path, schema), _unescaped)
