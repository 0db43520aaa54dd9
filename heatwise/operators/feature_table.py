"""A stored table of rolling features that follows new readings without being rebuilt.

Rows lie in one folder per day of their reading time. A batch of new readings rewrites the days it
adds to, and later days whose first rows of a sensor now follow other readings. All other files stay
as they are. With each day, the last readings of its sensors are stored as well: they are all that the
next day needs, so a batch reads the days it rewrites and these few rows.

A batch takes effect by one commit (see :mod:`heatwise.sources.commits`). A job that stops before it
has changed nothing, and a batch that is applied again is passed over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatwise.operators.features import rolling_features
from heatwise.operators.history import PART_ROWS
from heatwise.sources.commits import CommitLog

SIZE = 3  # readings that a row is computed from
ORDER = ("partition", "offset")
READING = "partition int, offset bigint, sensor_id string, event_time timestamp, temperature double, added date"
FEATURES = ("prev_temp", "temp_change", "moving_avg_temp", "max_recent_temp", "min_recent_temp")
ROW = f"{READING}, {', '.join(f'{c} double' for c in FEATURES)}, changed_on date"
NO_DAY = -1_000_000_000  # readings without a time come first


def day_of(time: str = "event_time"):
    return F.coalesce(F.floor(F.unix_micros(time) / 86_400_000_000), F.lit(NO_DAY)).alias("day")


def with_features(readings: DataFrame) -> DataFrame:
    """Readings with their features and ``changed_on``, the latest day on which one of the readings
    that a row is computed from was added."""
    part_rows = PART_ROWS if readings.count() > PART_ROWS else None  # a small batch has no long history
    days = readings.withColumn("added_day", F.unix_date("added").cast("double"))
    latest = rolling_features(days, order=ORDER, value="added_day", size=SIZE, part_rows=part_rows)
    changed = F.date_from_unix_date(F.col("max_recent_temp").cast("int")).alias("changed_on")
    return rolling_features(latest.select(*readings.columns, changed), order=ORDER, size=SIZE, part_rows=part_rows)


class FeatureTable:
    """The table in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.log = CommitLog(spark, f"{self.path}/commits")

    def _folders(self, parts: dict[str, str]) -> dict[int, str]:
        return {int(name[4:]): folder for name, folder in parts.items() if name.startswith("day ")}

    def _read(self, kind: str, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{kind}/{folder}" for folder in folders])

    def read(self) -> DataFrame:
        """All rows after the last batch."""
        return self._read("rows", ROW, list(self._folders(self.log.parts()).values()))

    def _days_to_write(self, new: DataFrame, ends: DataFrame) -> set[int]:
        """The days that new readings fall on, and those that follow on them for some sensor."""
        known = ends.select("sensor_id", day_of(), F.lit(False).alias("new"))
        days = new.select("sensor_id", day_of(), F.lit(True).alias("new")).unionByName(known)
        days = days.groupBy("sensor_id", "day").agg(F.max("new").alias("new"), F.count("*").alias("rows"))
        line = Window.partitionBy("sensor_id").orderBy("day")
        follows = F.lit(False)
        between = F.lit(0)  # readings between that day and this one
        for back in range(1, SIZE):
            follows = follows | (F.lag("new", back, False).over(line) & (between < SIZE - 1))
            between = between + F.lag("rows", back, 0).over(line)
        return {row["day"] for row in days.withColumn("follows", follows).where("new or follows").select("day").distinct().collect()}

    def apply(self, new: DataFrame, batch: str) -> None:
        """Adds a batch of valid readings, in the columns of ``READING``; ``added`` is its day."""
        parts = self.log.parts()
        if f"batch {batch}" in parts:
            return
        new, folders = new.select(*[c.split()[0] for c in READING.split(", ")]), self._folders(parts)
        days = self._days_to_write(new, self._read("ends", READING, list(folders.values())))
        rewritten = self._read("rows", ROW, [folders[d] for d in days if d in folders]).select(new.columns)
        before = self._read("ends", READING, [folder for d, folder in folders.items() if d not in days])
        readings = new.unionByName(rewritten).withColumn("old", F.lit(False)).unionByName(before.withColumn("old", F.lit(True)))
        part = uuid.uuid4().hex
        rows = with_features(readings).where("not old").drop("old").withColumn("day", day_of())
        rows.write.partitionBy("day").parquet(f"{self.path}/rows/{part}")
        written = self._read("rows", ROW, [f"{part}/day={d}" for d in days]).select(new.columns).withColumn("day", day_of())
        last = Window.partitionBy("sensor_id", "day").orderBy(*[F.desc(c) for c in ("event_time", *ORDER)])
        ends = written.withColumn("from_end", F.row_number().over(last)).where(F.col("from_end") < SIZE).drop("from_end")
        ends.write.partitionBy("day").parquet(f"{self.path}/ends/{part}")
        self.log.commit({f"batch {batch}": part} | {f"day {d}": f"{part}/day={d}" for d in days})
