"""Risk of device faults: inputs and outcomes by hand, and the laws of the fitted model."""

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from heatwise.operators.fault_risk import device_days, fit_fault_model, with_fault_risk, with_known_outcome
from heatwise.plans import jobs


def at(day, hour=12):
    return dt.datetime(2025, 1, 1, hour) + dt.timedelta(days=day)


def days_of(spark, readings, records):
    """``readings``: (sensor, day); ``records``: (sensor, day, status). Made up for the test."""
    read = spark.createDataFrame([(s, None if d is None else at(d), 20.0 + d % 3 if d else 20.0) for s, d in readings],
                                 "sensor_id string, event_time timestamp, temperature double")
    told = spark.createDataFrame([(s, None if d is None else at(d, 0), x) for s, d, x in records],
                                 "sensor_id string, event_time timestamp, device_status string")
    return with_known_outcome(device_days(read, told))


def test_outcomes_by_hand(spark):
    readings = [("a ", d) for d in range(20)] + [("A", 3), ("B", 2), (None, 1), (" ", 1), ("B", None)]
    records = [("A", 10, "Fault"), ("A", 10, "Fault"), ("B", 2, "Fault"), ("B", 9, "fault"), ("A", 5, None), (None, 4, "Fault"), ("C", 4, "Fault"),
               ("A", None, "Fault")]
    got = {(r["sensor"], (r["day"] - at(0).date()).days): r for r in days_of(spark, readings, records).collect()}
    assert set(got) == {("A", d) for d in range(20)} | {("B", 2)}
    assert {d for (s, d), r in got.items() if r["fault_ahead"]} == set(range(3, 10))
    assert {d for (s, d), r in got.items() if r["fault_ahead"] is None} == set(range(13, 20))
    assert got["B", 2]["fault_ahead"] is False and got["B", 2]["fault_today"] == 1
    # Nothing of a later day shows in a day's inputs.
    assert all(got["A", d]["log_faults_month"] == 0 and got["A", d]["fault_recency"] == 0 for d in range(10))
    assert got["A", 12]["fault_recency"] == pytest.approx(1 / 3)


@pytest.mark.parametrize("faults, risk", [([], 0.0), (range(40), 1.0)])
def test_one_outcome_gives_certain_risks(spark, faults, risk):
    days = days_of(spark, [("A", d) for d in range(30)], [("A", d, "Fault") for d in faults])
    assert {r[0] for r in with_fault_risk(days, fit_fault_model(days)).select("fault_risk").collect()} == {risk}


def test_no_known_outcome_gives_no_risk(spark):
    for readings in ([("A", d) for d in range(7)], []):
        days = days_of(spark, readings, [])
        rows = with_fault_risk(days, fit_fault_model(days)).collect()
        assert len(rows) == len(readings) and all(r["fault_ahead"] is None and r["fault_risk"] is None for r in rows)


def test_risks_fit_outcomes_and_a_saved_model_repeats_them(spark, sf001, tmp):
    rows = jobs.fault_prediction_job(spark, sf001, f"{tmp}/model")
    assert rows.columns == ["sensor", "day", "fault_ahead", "fault_risk"]
    known = {r[0]: (r[1], r[2]) for r in rows.where("fault_ahead is not null").groupBy("fault_ahead").agg(F.count("*"), F.avg("fault_risk")).collect()}
    (n, risk), (m, other) = known[True], known[False]
    assert risk > 2 * other  # faults are rare, so all risks are small
    assert (n * risk + m * other) / (n + m) == pytest.approx(n / (n + m), abs=0.001)
    assert isinstance(PipelineModel.load(f"{tmp}/model"), PipelineModel)
    again = jobs.fault_prediction_job(spark, sf001, f"{tmp}/model", refit=False)
    assert sorted(again.select("sensor", "day", "fault_risk").collect()) == sorted(rows.select("sensor", "day", "fault_risk").collect())


def test_risks_after_the_session_has_observed_metrics(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    days = days_of(spark, [("A", d) for d in range(40)], [("A", 12, "Fault")])
    assert with_fault_risk(days, fit_fault_model(days)).where("fault_risk between 0 and 1").count() == 40
