"""Alert episodes, sensor silence and the merged reading history, on small tables worked out by
hand and by their laws on the sample tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heatwise.operators.episodes import alert_episodes, sensor_silence
from heatwise.operators.features import rolling_features
from heatwise.plans import jobs


def at(minute):
    return None if minute is None else dt.datetime(2025, 9, 1, 0, minute)


@pytest.mark.parametrize("part_rows", [100, 2, 1])
def test_episodes_by_hand(spark, part_rows):
    # Sensor, minute, score (flagged below 0); made up for the test.
    rows = [("A", None, -0.1), ("A", 1, -0.3), ("A", 2, 0.1), ("A", 3, -0.01), ("A", 4, 0.2), ("A", 5, 0.2), ("A", 6, -0.02),
            ("A", 9, -0.06), (None, 1, -0.04), ("B", 1, 0.3)]
    df = spark.createDataFrame([(i, s, at(m), 20.0, x, x < 0) for i, (s, m, x) in enumerate(rows)],
                               "record_id bigint, sensor_id string, event_time timestamp, temperature double, anomaly_score double, is_ml_anomaly boolean")
    assert {tuple(r) for r in alert_episodes(df, part_rows=part_rows).collect()} == {
        ("A", 1, at(1), at(1), 0, 1, 2, -0.3, "HIGH"), ("A", 2, at(3), at(3), 3, 3, 1, -0.01, "LOW"),
        ("A", 3, at(6), at(9), 6, 7, 2, -0.06, "MEDIUM"), (None, 1, at(1), at(1), 8, 8, 1, -0.04, "LOW")}


def test_silence_by_hand(spark):
    hour = dt.timedelta(hours=1)
    rows = [("a ", at(0)), ("A", at(10)), ("A", at(10)), ("A", at(20)), ("B", at(5)), ("B", at(5) + hour), ("B", at(6) + hour), ("C", at(7)),
            (" ", at(1)), (None, at(2)), ("A", None)]
    got = {tuple(r) for r in sensor_silence(spark.createDataFrame(rows, "sensor_id string, event_time timestamp")).collect()}
    assert got == {("A", at(0), at(20), 2760.0, 600.0, at(0), at(10)), ("B", at(5), at(6) + hour, 0.0, 3600.0, at(5), at(5) + hour),
                   ("C", at(7), at(7), 3540.0, None, None, None)}


def test_history_merges_all_sources(spark, sf0001, tmp):
    history = jobs.reading_history_job(spark, sf0001, f"{tmp}/history", f"{tmp}/unusable")
    history = jobs.reading_history_job(spark, sf0001, f"{tmp}/history", f"{tmp}/unusable")
    rows = jobs.normalize_readings(spark, sf0001)
    kept = rows.where("event_time is not null and temperature > 0 and temperature < 400")
    assert history.count() == kept.select("sensor_id", "event_time", "temperature").distinct().count()
    assert history.agg(F.sum("copies")).first()[0] == kept.count()
    assert spark.read.parquet(f"{tmp}/unusable").count() == rows.count() - kept.count()
    assert history.where("day <> to_date(event_time) or day is null").count() == 0
    assert {s for r in history.select("sources").distinct().collect() for s in r[0]} == {"readings", "messages", "archive", "exports"}


@pytest.mark.parametrize("part_rows", [100, 3, 1])
def test_episodes_keep_the_order_of_the_features(spark, part_rows):
    # Made up for the test: of two copies of reading 1, only the second, without a change, is flagged.
    rows = [(0, 20.0), (1, 30.0), (1, 30.0), *[(i, 40.0 + i) for i in range(2, 9)], (9, 20.0), (10, 60.0)]
    df = spark.createDataFrame([(i, "A", at(i), t) for i, t in rows], "record_id bigint, sensor_id string, event_time timestamp, temperature double")
    placed = rolling_features(df, part_rows=part_rows, place="place")
    scored = placed.withColumn("is_ml_anomaly", F.expr("temperature > 30 or temp_change = 0"))
    scored = scored.withColumn("anomaly_score", F.when(F.col("is_ml_anomaly"), -F.col("temperature") / 1000).otherwise(0.1))
    assert {tuple(r) for r in alert_episodes(scored, place="place").collect()} == {
        ("A", 1, at(1), at(8), 1, 8, 8, -0.048, "LOW"), ("A", 2, at(10), at(10), 10, 10, 1, -0.06, "MEDIUM")}
