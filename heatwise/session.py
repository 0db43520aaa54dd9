"""Session settings and the shared work folder.

Intermediate tables (scored training rows, staged streams, default output folders) go under
the folder the cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
real cluster. When the setting is missing, as in a local test session, a folder under the
warehouse directory is used and registered as the checkpoint directory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings the jobs expect: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName("heatwise")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering a default when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        if warehouse.startswith("file:"):
            warehouse = warehouse[len("file:"):]
        root = os.path.join(warehouse, "_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/heatwise/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it back. Later steps start from the
    files, so a lost executor costs no more than the tasks that were running. ``options`` are those
    of the Parquet writer."""
    path = work_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df):
    """Round-robin repartitions ``df`` to the session's parallelism when its scan yields
    fewer partitions than that (a table stored as one small row group), so parsing runs
    on every core. Inputs already split into at least that many partitions, as any large
    table is, are returned unchanged."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, folder: str, name: str, spread_out: bool = True):
    """Reads one Parquet table of a data folder, spread over the cores when it is stored
    in fewer parts than there are cores."""
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if spread_out else df
