"""Streams: features carried across micro-batches and restarts equal the batch features,
late readings are flagged, and ingestion neither loses nor repeats rows on restart."""

import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from heatwise.operators.features import feature_matrix, rolling_features
from heatwise.operators.forest import fit_forest
from heatwise.operators.readings import valid_readings
from heatwise.plans import jobs
from heatwise.sources.messages import decode_messages
from heatwise.streaming.features import stream_features
from heatwise.schemas import DECODED_MESSAGES
from heatwise.streaming.ingest import file_stream, ingest, read_epochs, read_summary, running_summary

ARROW = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                   ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))])

# Readings of one sensor, as (minute, temperature); made up for the test.
SENSOR_A = [(0, 10.0), (1, 0.0), (2, 20.0), (3, 400.0), (4, None), (5, 60.0), (5, 40.0)]


def message(offset, minute, temp, sensor="A"):
    ts = f"2024-01-01T00:{minute:02d}:00"
    value = json.dumps({"sensor_id": sensor, "temperature": temp, "timestamp": ts, "unit": "Celsius"}).encode()
    append = dt.datetime(2024, 1, 1, 0, minute, 30, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=offset)
    return {"key": sensor.encode(), "value": value, "topic": "temp-data", "partition": 0, "offset": offset,
            "timestamp": append}


def write_file(folder, index, rows):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=ARROW), os.path.join(folder, f"part-{index:04d}.parquet"))


def run_features(spark, folder, out, checkpoint):
    stream_features(file_stream(spark, folder, max_files_per_trigger=1), out, checkpoint)


def test_stream_features_equal_batch_across_restart(spark, tmp):
    src, out, ck = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ck"
    msgs = [message(i, m, t) for i, (m, t) in enumerate(SENSOR_A)]
    for i, m in enumerate(msgs[:3]):
        write_file(src, i, [m])
    run_features(spark, src, out, ck)
    for i, m in enumerate(msgs[3:], start=3):
        write_file(src, i, [m])
    run_features(spark, src, out, ck)
    streamed = spark.read.parquet(out)
    assert streamed.filter("is_late").count() == 0
    records = spark.read.parquet(src)
    batch = rolling_features(valid_readings(decode_messages(records)), order=("partition", "offset"))
    cols = ["offset", "prev_temp", "temp_change", "moving_avg_temp", "max_recent_temp", "min_recent_temp"]
    assert sorted(streamed.select(cols).collect()) == sorted(batch.select(cols).collect())
    assert streamed.count() == 4

    # A reading at 00:01 sent after the last one cannot be placed: it is flagged, and the
    # stored state is unchanged, so the next in-order reading continues from 40.
    write_file(src, 10, [message(10, 1, 30.0)])
    write_file(src, 11, [message(11, 6, 50.0)])
    run_features(spark, src, out, ck)
    rows = {r["offset"]: r for r in spark.read.parquet(out).collect()}
    assert rows[10]["is_late"] and rows[10]["prev_temp"] is None
    assert not rows[11]["is_late"] and rows[11]["prev_temp"] == 40.0
    assert rows[11]["max_recent_temp"] == 60.0


def test_readings_within_the_delay_get_the_batch_features(spark, tmp):
    # Readings of two sensors that arrive up to ten minutes late, in five files; made up for the test.
    draw = random.Random(3)
    sent = sorted((minute + draw.uniform(0, 10), minute, draw.choice("AB")) for minute in range(45) for _ in range(2))
    rows = [message(i, minute, 20.0 + i, sensor) for i, (_, minute, sensor) in enumerate(sent)]
    for row, (arrival, _, _) in zip(rows, sent):
        row["timestamp"] = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=arrival)
    source, out = f"{tmp}/src", f"{tmp}/out"
    for i in range(5):
        write_file(source, i, rows[i * 18 : i * 18 + 18])
        stream_features(file_stream(spark, source), out, f"{tmp}/ck", delay_seconds=600)
    columns = ["offset", "prev_temp", "temp_change", "moving_avg_temp", "max_recent_temp", "min_recent_temp"]
    batch = rolling_features(valid_readings(decode_messages(spark.read.parquet(source))), order=("partition", "offset"))
    released = F.col("event_time") <= F.lit(rows[-1]["timestamp"] - dt.timedelta(minutes=10))
    streamed = spark.read.parquet(out)
    assert streamed.where("is_late").isEmpty() and 60 < streamed.count() < 90
    assert sorted(streamed.select(columns).collect()) == sorted(batch.where(released).select(columns).collect())


def test_ingest_restart_neither_loses_nor_repeats(spark, tmp):
    src, out, bad, ck = f"{tmp}/src", f"{tmp}/out", f"{tmp}/bad", f"{tmp}/ck"
    rows = [message(i, i % 50, 20.0 + i) for i in range(40)]
    rows[7]["value"] = b"ping"  # an undecodable value, made up for the test
    for i in range(4):
        write_file(src, i, rows[i * 5:(i + 1) * 5])
    ingest(file_stream(spark, src, max_files_per_trigger=1), out, bad, ck)
    for i in range(4, 8):
        write_file(src, i, rows[i * 5:(i + 1) * 5])
    ingest(file_stream(spark, src, max_files_per_trigger=1), out, bad, ck)
    ingest(file_stream(spark, src, max_files_per_trigger=1), out, bad, ck)
    got = read_epochs(spark, out)
    assert got.count() == 39 and got.select("offset").distinct().count() == 39
    assert [r["offset"] for r in spark.read.parquet(bad).collect()] == [7]
    assert got.columns == DECODED_MESSAGES.fieldNames()
    expected = decode_messages(spark.read.parquet(src))
    assert sorted(got.collect()) == sorted(expected.select(got.columns).collect())


def test_stream_jobs_read_part_files_and_write_alerts(spark, tmp):
    # 300 steady readings and one far off; made up for the test.
    rows = [message(i, i // 6, 20.0 + i % 3 / 10) for i in range(300)] + [message(300, 55, 390.0)]
    for i in range(3):
        write_file(f"{tmp}/sensor_messages.parquet", i, rows[i * 100 : i * 100 + 100 + i // 2])
    features = jobs.stream_feature_job(spark, tmp)
    assert features.count() == 301 and features.where("is_late").count() == 0
    model = fit_forest(feature_matrix(features, ids=["partition", "offset"]), ids=["partition", "offset"])
    model.save(spark, f"{tmp}/model")
    alerts = jobs.stream_alert_job(spark, tmp, model_path=f"{tmp}/model", store=f"{tmp}/alerts").collect()
    assert 300 in {a["offset"] for a in alerts} and len(alerts) <= 16
    assert min(alerts, key=lambda a: a["anomaly_score"])["offset"] == 300
    assert len({a["alert_timestamp"] for a in alerts}) == 1


def test_running_summary_keeps_the_last_totals(spark, tmp):
    rows = [message(0, 1, 10.0), message(1, 2, 30.0), message(2, 3, None), message(3, 4, 5.0, "B")]
    source = f"{tmp}/src"
    for restart in (rows[:2], rows[2:]):
        write_file(source, restart[0]["offset"], restart)
        running_summary(file_stream(spark, source), f"{tmp}/out", f"{tmp}/ck")
    assert {tuple(r) for r in read_summary(spark, f"{tmp}/out").collect()} == {("A", 3, 2, 20.0, 30.0, 10.0), ("B", 1, 1, 5.0, 5.0, 5.0)}
