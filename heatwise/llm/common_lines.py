"""Removes lines that many documents share, such as menus and notices.

How many documents hold each line is kept in sorted runs on several levels. A batch of documents
is counted on its own. Lines that a run already shows to be common need no further counting, so a
merge join takes them out, and the rest becomes a new run. Once a level has ``FANOUT`` runs, they
are merged into one run of the next level. Every line is thus rewritten once per level, and a
store of any size has few runs.

Runs are bucketed and sorted by line, so joining a batch moves only the batch. A run becomes part
of the store by a commit: a batch that is added twice or whose job stops halfway counts once.

Lines are known by a 64-bit hash of their key. Among n lines of which m are common, about
n * m / 2**64 others are taken for common ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.llm.text import text_slices
from heatwise.session import work_path
from heatwise.sources.commits import CommitLog

FANOUT = 4
SPACE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "line bigint, documents bigint"


def lines_of(text: str) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_hash(line: Column, min_chars: int) -> Column:
    """The hash of a line's key: the line without white space around it, with A-Z as a-z. Null for
    keys of fewer than ``min_chars`` characters."""
    key = F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)
    return F.when(F.length(key) >= min_chars, F.xxhash64(key))


class LineRuns:
    """A store of line counts in the folder ``path``, for lines common to ``min_documents``."""

    def __init__(self, spark: SparkSession, path: str, min_documents: int = 10, min_chars: int = 1, buckets: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.min_documents, self.min_chars = min_documents, min_chars
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.log = CommitLog(spark, f"{self.path}/commits")

    def runs(self) -> dict[str, tuple[int, int, str]]:
        """Level, number of buckets and folder name of each run, by the batches it holds."""
        parts = {name: part.split("/") for name, part in self.log.parts().items()}
        return {name: (int(level), int(buckets), folder) for name, (level, buckets, folder) in parts.items()}

    def _read(self, run: tuple[int, int, str]) -> DataFrame:
        _, buckets, folder = run
        table = f"line_run_{uuid.uuid4().hex}"  # Spark learns of buckets only from its catalog
        self.spark.sql(
            f"CREATE TABLE {table} ({RUN}) USING parquet CLUSTERED BY (line) SORTED BY (line) INTO {buckets} BUCKETS "
            f"LOCATION '{self.path}/{folder}'"
        )
        rows = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")  # the files stay
        return rows

    def _write(self, counts: DataFrame, level: int) -> str:
        folder, table = f"run-{uuid.uuid4().hex}", f"line_run_{uuid.uuid4().hex}"
        writer = counts.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
        writer.option("path", f"{self.path}/{folder}").saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")
        return f"{level}/{self.buckets}/{folder}"

    def _merged(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        rows = self.spark.createDataFrame([], RUN)
        for run in runs:
            rows = rows.unionByName(self._read(run))
        return rows.groupBy("line").agg(F.sum("documents").alias("documents"))

    def add(self, docs: DataFrame, batch: str, text_column: str = "text") -> None:
        """Counts the lines of a batch of documents, unless the store has a batch of this name,
        which may be a date or a number but has no comma."""
        if "," in batch:
            raise ValueError(f"the name of a batch has a comma: {batch}")
        runs = self.runs()
        if any(batch in name.split(",") for name in runs):
            return
        hashes = F.transform(lines_of(text_column), lambda line: line_hash(line, self.min_chars))
        lines = docs.select(F.explode(F.array_distinct(hashes)).alias("line")).where("line is not null")
        new = lines.groupBy("line").agg(F.count("*").alias("documents"))
        for run in runs.values():
            common = self._read(run).where(F.col("documents") >= self.min_documents)
            new = new.join(common.hint("merge"), "line", "left_anti")
        self.log.commit({batch: self._write(new, 0)})
        self._compact()

    def _compact(self) -> None:
        """Merges the runs of every level that is full into one run of the next."""
        level, runs = 0, self.runs()
        while len(full := {name: run for name, run in runs.items() if run[0] == level}) >= FANOUT:
            merged = self._write(self._merged(list(full.values())), level + 1)
            self.log.commit({",".join(full): merged}, drop=full)
            level, runs = level + 1, self.runs()

    def common(self) -> DataFrame:
        """The hashes of all lines that at least ``min_documents`` documents hold."""
        return self._merged(list(self.runs().values())).where(F.col("documents") >= self.min_documents).select("line")


def without_common_lines(
    docs: DataFrame, common: DataFrame, min_chars: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per input row: the id, ``n_lines`` of the text, ``n_dropped`` and ``kept``, the
    other lines joined again. ``common`` has the hashes of the lines to drop.

    A null text counts as an empty one. Ids may be null or repeat. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))  # tells texts with the same id apart
    lines = texts.select("id", "text_hash", F.posexplode(lines_of("text")).alias("place", "line"))
    lines = lines.select("id", "text_hash", "place", line_hash(F.col("line"), min_chars).alias("line"))
    found = lines.join(common, "line").groupBy("id", "text_hash").agg(F.collect_set("place").alias("places"))
    found = found.select(F.col("id").alias("of"), F.col("text_hash").alias("of_text"), "places")
    rows = texts.join(found, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(1)):
                sizes, dropped, left = [], [], []
                for text, places in zip(part.to_pylist(), batch.column(2).slice(at, len(part)).to_pylist()):
                    lines, places = text.split("\n"), set(places or ())
                    sizes.append(len(lines))
                    dropped.append(len(places))
                    left.append("\n".join(line for i, line in enumerate(lines) if i not in places) if places else text)
                columns = [batch.column(0).slice(at, len(part)), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(left, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_lines", "n_dropped", "kept"])
                at += len(part)

    schema = T.StructType([texts.schema["id"], *T.StructType.fromDDL("n_lines bigint, n_dropped bigint, kept string").fields])
    return rows.select("id", "text", "places").mapInArrow(kept, schema).withColumnRenamed("id", id_column)


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1, batches: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Removes the lines that ``min_documents`` rows of ``docs`` share from all of them, in the
    columns of :func:`without_common_lines`. The rows enter a new store in several ``batches``,
    each counted by itself, so that no shuffle holds the lines of the whole table."""
    spark = docs.sparkSession
    runs = LineRuns(spark, work_path(spark, "line-runs"), min_documents, min_chars)
    batch = F.pmod(F.xxhash64(id_column, text_column), F.lit(batches))
    for i in range(batches):
        runs.add(docs.where(batch == i), str(i), text_column)
    return without_common_lines(docs, runs.common(), min_chars, id_column, text_column)
