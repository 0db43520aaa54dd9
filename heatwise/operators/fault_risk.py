"""The risk that a device reports a fault in the coming week, per sensor and day.

A day is described by its own readings and by the sensor's records of up to 30 days back; what came
later only serves as the answer that the model learns from. One logistic regression is fitted over the
days of all sensors; saved, it scores later ones.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwise.operators.summaries import utc_day
from heatwise.session import work_path

AHEAD_DAYS = 7
FAULT = "Fault"
INPUTS = ["mean_temp", "spread", "warming", "log_readings", "log_records", "fault_today", "log_faults_week",
          "log_faults_month", "fault_recency", "out_of_service"]


def device_days(readings: DataFrame, records: DataFrame) -> DataFrame:
    """One row per sensor and UTC day with a reading: ``INPUTS`` and ``fault_next``, whether the sensor
    reports a fault in the ``AHEAD_DAYS`` days after it.

    ``readings`` holds valid temperatures, ``records`` device statuses, both with ``sensor_id`` and
    ``event_time``. Letter case and spaces around a sensor id don't matter; rows without a sensor or time
    are left out. Rows are summed up by sensor and day before any window, so the windows see days only.
    """
    sensor = F.translate(F.trim("sensor_id"), ascii_lowercase, ascii_uppercase).alias("sensor")
    day, status = utc_day("event_time").alias("day"), F.col("device_status")
    seen = readings.select(sensor, day, "temperature", F.lit(None).cast("string").alias("device_status"), F.lit(0).alias("record"))
    told = records.select(sensor, day, F.lit(None).cast("double").alias("temperature"), "device_status", F.lit(1).alias("record"))
    days = seen.unionByName(told).where("sensor <> '' and day is not null").groupBy("sensor", "day").agg(
        F.count("temperature").alias("readings"), F.avg("temperature").alias("mean_temp"), F.stddev_pop("temperature").alias("spread"),
        F.sum("record").alias("records"), F.count_if(status == FAULT).alias("faults"),
        F.count_if(~status.isin(FAULT, "Active")).alias("out"),
    )
    line = Window.partitionBy("sensor").orderBy(F.unix_date("day"))

    def over(column: Column, first: int, last: int) -> Column:
        return F.coalesce(column.over(line.rangeBetween(first, last)), F.lit(0))

    fault_day = F.when(F.col("faults") > 0, F.unix_date("day"))
    since = F.unix_date("day") - F.max(fault_day).over(line.rangeBetween(Window.unboundedPreceding, 0))
    described = days.select(
        "sensor", "day", "readings", "mean_temp", "spread",
        (F.col("mean_temp") - F.avg("mean_temp").over(line.rangeBetween(-7, 0))).alias("warming"),
        F.log1p("readings").alias("log_readings"),
        F.log1p(over(F.sum("records"), -29, 0)).alias("log_records"),
        (F.col("faults") > 0).cast("double").alias("fault_today"),
        F.log1p(over(F.sum("faults"), -6, 0)).alias("log_faults_week"),
        F.log1p(over(F.sum("faults"), -29, 0)).alias("log_faults_month"),
        F.coalesce(1 / (1 + since), F.lit(0.0)).alias("fault_recency"),
        F.log1p(over(F.sum("out"), -6, 0)).alias("out_of_service"),
        (over(F.sum("faults"), 1, AHEAD_DAYS) > 0).alias("fault_next"),
    )
    return described.where("readings > 0").select("sensor", "day", *INPUTS, "fault_next")


def with_known_outcome(days: DataFrame) -> DataFrame:
    """Adds ``fault_ahead``: ``fault_next``, or null for the latest days, whose coming week isn't over."""
    latest = days.agg(F.max("day")).first()[0]
    over = F.date_add("day", AHEAD_DAYS) <= F.lit(latest).cast("date")
    return days.withColumn("fault_ahead", F.when(over, F.col("fault_next")))


def fit_fault_model(days: DataFrame) -> PipelineModel | None:
    """Fits the model on the rows whose ``fault_ahead`` is known; None without such rows.

    A freshly fitted regression holds its training summary, and through it the session, which can't be
    sent to tasks once the session has observed metrics. Saved and loaded, it holds its coefficients only.
    """
    known = days.where("fault_ahead is not null").withColumn("label", F.col("fault_ahead").cast("double"))
    if known.isEmpty():
        return None
    # The intercept isn't regularised, so risks average to the share of days with a fault ahead.
    regression = LogisticRegression(family="binomial", regParam=1e-3, maxIter=200, tol=1e-9)
    path = work_path(days.sparkSession, "fitted-fault-model")
    Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="features"), regression]).fit(known).save(path)
    return PipelineModel.load(path)


def with_fault_risk(days: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Adds ``fault_risk``, from 0 to 1; null without a model."""
    if model is None:
        return days.withColumn("fault_risk", F.lit(None).cast("double"))
    scored = model.transform(days).withColumn("fault_risk", vector_to_array("probability")[1])
    return scored.select(*days.columns, "fault_risk")
