"""Packs the archive's many small batch files into few large ones.

A packed file is JSON Lines; each line holds one record, exactly as its batch file spells it, with
the path and position it came from. A log of commits says which packed files count, so readers
see a batch file either by itself or packed, never both and never neither. The batch files
themselves are not touched: their owner may delete them once they are packed.

Batch files must not change after they were packed. New content belongs under a new path.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.functions.json_fields import WHITE_SPACE, record_type
from heatwise.session import stored
from heatwise.sources.archive import FIELDS, json_archive_scan, parsed_files, record_columns
from heatwise.sources.commits import CommitLog

PACKED_BYTES = 134_217_728
_LINE = f"path string, position bigint, record {record_type(FIELDS)}"
_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\]]')


def record_texts(array: str) -> list[str]:
    """The objects of a valid JSON array of objects, each as it is spelled, on one line."""
    texts, depth, start = [], 0, 0
    for token in _TOKEN.finditer(array):
        if token[0] in ("{", "["):
            depth += 1
            if depth == 2:
                start = token.start()
        elif token[0] in ("}", "]"):
            if depth == 2:
                # A line break in valid JSON only separates tokens.
                texts.append(array[start : token.end()].replace("\r", " ").replace("\n", " "))
            depth -= 1
    return texts


@F.pandas_udf(T.ArrayType(T.StringType()))
def _split_arrays(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield batch.map(record_texts, na_action="ignore")


def packed_lines(files: DataFrame) -> DataFrame:
    """The lines that hold the records of the batch files that parse: path, position and line."""
    text = F.col("content").cast("string")
    is_array = F.btrim(text, F.lit(WHITE_SPACE)).startswith("[")
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    good = parsed_files(files).where("_objects is not null")
    records = F.when(is_array, _split_arrays(F.when(is_array, text))).otherwise(F.filter(lines, lambda line: line != ""))
    rows = good.select("path", F.posexplode(records).alias("at", "record"))
    rows = rows.select("path", (F.col("at") + 1).cast("bigint").alias("position"), "record")
    head = F.to_json(F.struct("path", "position"))
    return rows.select("path", "position", F.concat(F.rtrim(head, F.lit("}")), F.lit(',"record":'), "record", F.lit("}")).alias("line"))


def numbered_packs(lines: DataFrame, file_bytes: int) -> DataFrame:
    """``lines`` with the number of the file that each goes to. Files are filled one after the other
    in order of path and position, up to ``file_bytes`` less the longest line.

    The running total of bytes is counted within each range of lines and carried from range to
    range, so no task sees all lines.
    """
    ranges = lines.repartitionByRange("path", "position").withColumn("range", F.spark_partition_id())
    ranges = stored(ranges.withColumn("bytes", F.octet_length("line") + 1), "packed-lines")
    sums = ranges.groupBy("range").agg(F.sum("bytes").alias("bytes"), F.max("bytes").alias("longest")).orderBy("range").collect()
    # A line of over half a file may make its file longer than asked for.
    room = max(file_bytes - max((row["longest"] for row in sums), default=0), file_bytes // 2, 1)
    before, total = [], 0
    for row in sums:  # one short row per task
        before.append((row["range"], total))
        total += row["bytes"]
    carried = F.broadcast(lines.sparkSession.createDataFrame(before, "range int, carried bigint"))
    so_far = Window.partitionBy("range").orderBy("path", "position").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum("bytes").over(so_far) - F.col("bytes")
    numbered = ranges.withColumn("start", start).join(carried, "range")
    return numbered.select("path", "position", "line", F.floor((F.col("start") + F.col("carried")) / room).alias("pack"))


class PackedArchive:
    """Packed files and the log that names them, in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, file_bytes: int = PACKED_BYTES):
        self.spark, self.path, self.file_bytes = spark, path.rstrip("/"), file_bytes
        self.log = CommitLog(spark, f"{self.path}/commits")

    def _lines(self, parts: list[str]) -> DataFrame:
        """The lines of packed files, with each file's name and size."""
        if not parts:
            return self.spark.createDataFrame([], "value string, packed_file string, packed_bytes bigint")
        files = self.spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text([f"{self.path}/{part}/lines" for part in parts])
        return files.select("value", F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+$", 0).alias("packed_file"), F.col("_metadata.file_size").alias("packed_bytes"))

    def _unpacked(self, files: DataFrame, parts: list[str]) -> DataFrame:
        if not parts:
            return files
        return files.join(self.spark.read.schema("path string").parquet(*[f"{self.path}/{part}/sources" for part in parts]), "path", "left_anti")

    def _small(self, parts: list[str]) -> list[str]:
        """Parts of less than two full files, which the next run packs again with its own."""
        if not parts:
            return []
        found = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([f"{self.path}/{part}/lines" for part in parts])
        part = F.regexp_extract("path", "/([^/]+)/lines/", 1)
        sizes = {row["part"]: row["bytes"] for row in found.groupBy(part.alias("part")).agg(F.sum("length").alias("bytes")).collect()}
        return [name for name in parts if sizes.get(name, 0) < 2 * self.file_bytes]

    def pack(self, files: DataFrame) -> None:
        """Packs the batch files of a listing that parse and aren't packed yet. Without such files
        nothing changes; a run that stops before its commit changes nothing either."""
        parts = sorted(self.log.parts())
        new = stored(packed_lines(self._unpacked(files, parts)), "new-lines")
        if new.isEmpty():
            return
        again = self._small(parts)
        place = F.from_json("value", "path string, position bigint")
        old = self._lines(again).select(place.alias("at"), "value").select("at.path", "at.position", F.col("value").alias("line"))
        part = uuid.uuid4().hex
        packs = numbered_packs(new.unionByName(old), self.file_bytes)
        packs.repartition("pack").select("pack", F.col("line").alias("value")).write.partitionBy("pack").text(f"{self.path}/{part}/lines")
        packs.select("path").distinct().write.parquet(f"{self.path}/{part}/sources")
        self.log.commit({part: part}, drop=again)

    def read(self, files: DataFrame) -> DataFrame:
        """The records of the whole archive: packed ones, and those of batch files in the listing that
        aren't packed yet, whose ``packed_file`` and ``packed_bytes`` are null."""
        parts = sorted(self.log.parts())
        record = F.from_json("value", _LINE)
        lines = self._lines(parts).select("packed_file", "packed_bytes", F.explode(F.array(record)).alias("found"))
        packed = lines.select("found.path", "found.position", *record_columns(F.col("found.record")), "packed_file", "packed_bytes")
        return packed.unionByName(json_archive_scan(self._unpacked(files, parts)), allowMissingColumns=True)
