"""The alert store: one Parquet table for the alerts of batch and stream runs, partitioned by
severity.

Every write is a batch of a run and shows up by one commit, so readers never see half of it, and
writing a batch again replaces it and nothing else. Read the store with :func:`read_alerts`: its
folder may also hold files of writes that were stopped or replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.sources.commits import CommitLog


def _log(spark: SparkSession, path: str) -> CommitLog:
    return CommitLog(spark, f"{path.rstrip('/')}/_commits")  # Spark's readers skip this name


def write_alerts(alerts: DataFrame, path: str, rows: int | None = None, run: str = "batch", batch: str | None = None) -> bool:
    """Stores alerts as ``batch`` of ``run``, in place of an earlier batch of that name; without a
    name they are added to what is there. Writes nothing when there are no alerts.

    Returns whether anything was written. ``rows``, when the caller already knows the row
    count, replaces the emptiness check, which otherwise reads at most one row.
    """
    log, part = _log(alerts.sparkSession, path), uuid.uuid4().hex
    name = f"{run}/{batch or part}"
    if (rows == 0) if rows is not None else alerts.isEmpty():
        if batch and name in log.parts():
            log.commit({}, drop=[name])
        return False
    writer = alerts.withColumns({"run": F.lit(run), "part": F.lit(part)}).write.mode("overwrite")
    # Replaces only folders that it writes to, all of them new, so runs can write at the same time.
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("severity", "run", "part").parquet(path)
    log.commit({name: part})
    return True


def read_alerts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The alerts of all committed batches. Columns of ``schema`` that a run lacks are null; ``run``
    tells the run."""
    parts = list(_log(spark, path).parts().values())
    columns = schema.fieldNames()
    if not parts:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema, *(T.StructField(c, T.StringType()) for c in ("run", "part") if c not in columns)])
    return spark.read.schema(stored).parquet(path).where(F.col("part").isin(parts)).select(columns)
