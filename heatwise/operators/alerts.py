"""Alerts: grading scored rows, the flagged subset and reports over it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.functions.grading import DETECTION_METHOD, GRADES, severity
from heatwise.operators.forest import IsolationForestModel


def run_time() -> dt.datetime:
    """One alert time per run, in UTC."""
    return dt.datetime.now(dt.timezone.utc)


def stamp(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Adds severity, the detection method and one alert time for the whole run.

    ``at`` is a datetime, naive meaning UTC; the default is the current time, taken once, so every
    row of a run carries the same alert time.
    """
    at = at or run_time()
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    ts = F.lit(at).cast("timestamp")
    return df.withColumns(
        {
            "severity": severity("anomaly_score", "is_ml_anomaly"),
            "detection_method": F.lit(DETECTION_METHOD),
            "alert_timestamp": ts,
        }
    )


def alerts(scored: DataFrame) -> DataFrame:
    """Rows the detector flags."""
    return scored.filter(F.col("is_ml_anomaly"))


def top_alerts(alerts_df: DataFrame, k: int = 50, tiebreak: Sequence[str] = ("record_id",),
               columns: Sequence[str] = ("sensor_id", "record_id", "temperature", "anomaly_score",
                                         "severity", "alert_timestamp")) -> DataFrame:
    """The ``k`` lowest-scoring alerts; Spark plans this as a bounded top-k per task."""
    order = [F.col("anomaly_score").asc()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    return alerts_df.orderBy(*order).limit(k).select(*columns)


def severity_counts(alerts_df: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Alerts and distinct non-null sensors per grade, every grade present."""
    spark = alerts_df.sparkSession
    grades = spark.createDataFrame([(g,) for g in GRADES], "severity string")
    counts = alerts_df.groupBy("severity").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct(key).alias("sensors")
    )
    return grades.join(counts, "severity", "left").select(
        "severity",
        F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
        F.coalesce("sensors", F.lit(0)).cast("bigint").alias("sensors"),
    )


def anomaly_rate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Anomalies (score < 0), total and percentage, overall or per group."""
    aggs = [
        F.count_if(F.col("anomaly_score") < 0).cast("bigint").alias("anomalies"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    ]
    out = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return out.withColumn(
        "anomaly_percent", F.try_divide(F.col("anomalies") * F.lit(100.0), F.col("total").cast("double"))
    )


def alert_causes(alerts: DataFrame, model: IsolationForestModel) -> DataFrame:
    """Adds why the model flagged each alert: ``cause``, the feature whose replacement by its training
    mean raises the score most (the first of equal ones), ``cause_value`` and ``usual_value``, the
    row's value and that mean, and ``score_without_cause``. All four are null when no replacement
    raises the score."""
    replaced = []
    for feature, mean in zip(model.features, model.scaler_mean):
        columns = [F.lit(mean) if other == feature else F.col(other) for other in model.features]
        replaced.append(model.raw_score_column(alerts.sparkSession, columns) - F.lit(model.offset))
    scores = [f"_without_{feature}" for feature in model.features]
    best = F.greatest(*scores)
    options = [F.when(F.col(score) == best, F.struct(F.lit(feature).alias("cause"), F.col(feature).alias("cause_value"),
                                                     F.lit(mean).alias("usual_value"), best.alias("score_without_cause")))
               for score, feature, mean in zip(scores, model.features, model.scaler_mean)]
    found = F.when(best > F.col("anomaly_score"), F.coalesce(*options))
    return alerts.withColumns(dict(zip(scores, replaced))).withColumn("_found", found).select(*alerts.columns, "_found.*")
