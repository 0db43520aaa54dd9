"""Laws of the detector jobs and the archive jobs on the smallest tables."""

import datetime as dt
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from heatwise.operators.forest import IsolationForestModel
from heatwise.plans import jobs

B = dt.datetime(2025, 9, 29, 6, 30, 0, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(sf0001):
    return sf0001


def test_alert_laws(spark, folder, tmp):
    n = jobs.feature_matrix(spark, folder).count()
    alerts = jobs.readings_to_alerts_job(spark, folder, store=f"{tmp}/store", model_path=f"{tmp}/model")
    rows = alerts.collect()
    assert 0 < len(rows) <= math.ceil(0.05 * (n - 1))
    for r in rows:
        assert r["anomaly_score"] < 0 and r["is_ml_anomaly"] and r["ml_prediction"] == -1
        want = "HIGH" if r["anomaly_score"] < -0.2 else "MEDIUM" if r["anomaly_score"] < -0.05 else "LOW"
        assert r["severity"] == want and r["detection_method"] == "IsolationForest"
    assert len({r["alert_timestamp"] for r in rows}) == 1
    stored = spark.read.parquet(f"{tmp}/store")
    assert stored.count() == len(rows)
    info = IsolationForestModel.load(spark, f"{tmp}/model").info()
    assert info["training_rows"] == n and info["n_estimators"] == 100 and info["max_samples"] == min(256, n)
    assert -1 <= info["offset"] < 0


def test_saved_model_scores_repeat(spark, folder, tmp):
    path = f"{tmp}/model"
    info = jobs.forest_train_job(spark, folder, model_path=path).first()
    a = jobs.forest_score_job(spark, folder, model_path=path)
    b = jobs.forest_score_job(spark, folder, model_path=path)
    key = ["record_id", "sensor_id", "event_time", "anomaly_score"]
    assert a.select(key).exceptAll(b.select(key)).count() == 0
    flagged = a.filter("is_ml_anomaly").count()
    assert flagged <= math.ceil(0.05 * (info["training_rows"] - 1))
    assert a.filter((F.col("severity") == "OK") == F.col("is_ml_anomaly")).count() == 0


def test_rates_and_counts_add_up(spark, folder):
    total = jobs.anomaly_rate(spark, folder).first()
    by_sensor = jobs.anomaly_rate_by_sensor(spark, folder).agg(F.sum("total"), F.sum("anomalies")).first()
    assert by_sensor[0] == total["total"]
    # Each run fits the same forest from the same hashes and seed, so the counts agree.
    assert by_sensor[1] == total["anomalies"]
    counts = jobs.alert_severity_counts(spark, folder).collect()
    assert [r["severity"] for r in sorted(counts, key=lambda r: ["HIGH", "MEDIUM", "LOW"].index(r["severity"]))] == [
        "HIGH", "MEDIUM", "LOW"]
    assert sum(r["alerts"] for r in counts) == total["anomalies"]


def test_top_alerts(spark, folder):
    top = jobs.top_alerts(spark, folder).collect()
    assert 0 < len(top) <= 50
    scores = [r["anomaly_score"] for r in top]
    assert scores == sorted(scores) and max(scores) < 0


def test_reading_archive_job_round_trip(spark, folder, tmp):
    path = f"{tmp}/archive"
    readings = jobs.readings(spark, folder).select(
        F.lit("20250929_063000").alias("batch"), "record_id", "sensor_id",
        F.col("temperature").alias("temperature_celsius"), F.col("humidity").alias("humidity_percent"), "timestamp")
    want = sorted(readings.collect(), key=repr)
    for _ in range(2):
        # The same batch name again replaces the batch instead of adding to it.
        got = jobs.reading_archive_job(spark, folder, archive=path, batch_time=B).collect()
        assert sorted(got, key=repr) == want


def test_archive_batch_upsert(spark, folder, tmp):
    path = f"{tmp}/archive"
    out = sorted(jobs.archive_batch_upsert(spark, folder, archive=path, batch_time=B).collect(), key=repr)
    others = {p: p.stat().st_mtime_ns for p in Path(path).glob("batch=*/part-*") if "20250929_063000" not in str(p)}
    twice = sorted(jobs.archive_batch_upsert(spark, folder, archive=path, batch_time=B).collect(), key=repr)
    assert others and all(p.stat().st_mtime_ns == written for p, written in others.items())
    n_readings = jobs.readings(spark, folder).count()
    existing = jobs.json_archive_scan(spark, folder).count()
    assert sum(1 for r in out if r["batch"] == "20250929_063000") == n_readings
    assert len(out) == existing + n_readings
    assert out == twice


def test_training_on_no_rows_fails_and_saves_nothing(spark, folder, tmp):
    import os

    from heatwise.operators.scaling import EmptyTrainingData

    # Keep only invalid readings, so the feature matrix is empty.
    empty = f"{tmp}/tables"
    jobs.readings(spark, folder).filter(F.col("temperature").isNull()).write.parquet(f"{empty}/sensor_readings.parquet")
    with pytest.raises(EmptyTrainingData):
        jobs.forest_train_job(spark, empty, model_path=f"{tmp}/model")
    assert not os.path.exists(f"{tmp}/model")


def test_batch_and_stream_alerts_share_a_store(spark, sf0001, tmp):
    paths = {"store": f"{tmp}/store", "model_path": f"{tmp}/model", "checkpoint": f"{tmp}/checkpoint"}
    jobs.forest_train_job(spark, sf0001, paths["model_path"])
    once = jobs.alert_store_job(spark, sf0001, **paths).drop("alert_timestamp").collect()
    again = jobs.alert_store_job(spark, sf0001, **paths).drop("alert_timestamp").collect()
    assert sorted(map(str, once)) == sorted(map(str, again))
    flagged = jobs.forest_score_job(spark, sf0001, paths["model_path"]).where("is_ml_anomaly").count()
    assert sum(r.run == "batch" and r.record_id is not None for r in once) == flagged
    messages = [(r.partition, r.offset) for r in once if r.run == "stream"]
    assert messages and len(messages) == len(set(messages)) == len(once) - flagged
