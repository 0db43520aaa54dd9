"""How the detector does on readings it has not seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.functions.grading import severity
from heatwise.operators.forest import fit_forest, tree_samples
from heatwise.schemas import FEATURES
from heatwise.session import stored

RESULT = "week date, training_rows bigint, scored_rows bigint, anomalies bigint, high bigint, medium bigint, low bigint, anomaly_percent double"


def monday(time: str):
    """The Monday of a time's week, in UTC."""
    day = F.floor(F.unix_micros(time) / 86_400_000_000)
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def backtest(matrix: DataFrame, time: str = "event_time", features: Sequence[str] = FEATURES,
             ids: Sequence[str] = ("record_id", "sensor_id", "event_time"), n_trees: int = 100, max_samples: int = 256,
             contamination: float = 0.05, seed: int = 42) -> DataFrame:
    """For each week of a feature matrix but the first: a detector fitted on all rows before its
    Monday scores the week. One row per week with the size of both and the anomalies by severity.

    Rows without a time are left out. Each week's rows are sampled once; the trees of a longer history
    draw from the samples of its weeks, which gives the same trees as drawing from its rows. ``ids``
    must hold the time. Other settings are those of :func:`fit_forest`. ``matrix`` is read several
    times per week, so it should be a stored table.
    """
    rows = matrix.where(F.col(time).isNotNull()).withColumn("week", monday(time))
    weeks = sorted(row["week"] for row in rows.select("week").distinct().collect())
    results = matrix.sparkSession.createDataFrame([], RESULT)
    samples = None
    for before, week in zip(weeks, weeks[1:]):
        last = rows.where(F.col("week") == F.lit(before))
        drawn = stored(tree_samples(last, features, [c for c in ids if c in matrix.columns], n_trees, max_samples, seed), "week-samples")
        samples = drawn if samples is None else samples.unionByName(drawn)
        model = fit_forest(rows.where(F.col("week") < F.lit(week)), features, ids, n_trees, max_samples, contamination, seed, samples=samples)
        scored = model.transform(rows.where(F.col("week") == F.lit(week))).withColumn("severity", severity("anomaly_score", "is_ml_anomaly"))
        grades = [F.count_if(F.col("is_ml_anomaly") & (F.col("severity") == grade)).alias(grade.lower()) for grade in ("HIGH", "MEDIUM", "LOW")]
        counts = scored.agg(F.count("*").alias("scored_rows"), F.count_if("is_ml_anomaly").alias("anomalies"), *grades)
        results = results.unionByName(counts.select(
            F.lit(week).alias("week"), F.lit(model.training_rows).cast("bigint").alias("training_rows"), "*",
            (F.col("anomalies") * 100.0 / F.col("scored_rows")).alias("anomaly_percent"),
        ))
    return results
