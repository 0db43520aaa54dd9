"""Rolling features: the hand-computed cases, cut histories against the plain window,
and the per-sensor state snapshot."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from heatwise.operators.features import feature_matrix, rolling_features, sensor_state_snapshot
from heatwise.operators.history import PART, split_history
from heatwise.operators.messages import late_message_report
from heatwise.operators.readings import valid_readings, with_event_time
from heatwise.plans import jobs

NAN = float("nan")

# reading_id, sensor, time, temperature, then expected prev, change, mean, max, min
EDGE = [
    (1, "A", "2024-01-01T00:00:00", 10.0, None, None, 10.0, 10.0, 10.0),
    (2, "A", "2024-01-01T00:01:00", 0.0, "drop"),
    (3, "A", "2024-01-01T00:02:00", 20.0, 10.0, 10.0, 15.0, 20.0, 10.0),
    (4, "A", "2024-01-01T00:03:00", 400.0, "drop"),
    (5, "A", "2024-01-01T00:04:00", None, "drop"),
    (6, "A", "2024-01-01T00:05:00", 60.0, 20.0, 40.0, 30.0, 60.0, 10.0),
    (7, "A", "2024-01-01T00:05:00", 40.0, 60.0, -20.0, 40.0, 60.0, 20.0),
    (8, "B", "2024-01-01T00:00:00", 399.99, None, None, 399.99, 399.99, 399.99),
    (9, "C", "2024-01-01T00:01:00", NAN, "drop"),
    (10, "C", "2024-01-01T00:02:00", -5.0, "drop"),
    (11, "D", "2024-01-01T00:00:00", 5.0, 7.0, -2.0, 6.0, 7.0, 5.0),
    (12, "D", "junk", 7.0, None, None, 7.0, 7.0, 7.0),
]


def edge_frame(spark):
    rows = [(r[0], r[1], r[3], r[2]) for r in EDGE]
    return spark.createDataFrame(rows, "record_id bigint, sensor_id string, temperature double, timestamp string")


def _features(spark, **kw):
    df = with_event_time(valid_readings(edge_frame(spark)))
    return rolling_features(df, **kw)


@pytest.mark.parametrize("part_rows", [None, 2, 1])
def test_edge_cases(spark, part_rows):
    got = {r["record_id"]: r for r in _features(spark, part_rows=part_rows).collect()}
    expected = {r[0]: r[4:] for r in EDGE if r[4:] != ("drop",)}
    assert set(got) == set(expected)
    for rid, (prev, change, mean, hi, lo) in expected.items():
        r = got[rid]
        assert r["prev_temp"] == pytest.approx(prev) if prev is not None else r["prev_temp"] is None
        assert r["temp_change"] == pytest.approx(change) if change is not None else r["temp_change"] is None
        assert r["moving_avg_temp"] == pytest.approx(mean)
        assert r["max_recent_temp"] == pytest.approx(hi)
        assert r["min_recent_temp"] == pytest.approx(lo)


def test_three_reading_sample(spark):
    rows = [(1, "temp_sensor_01", 25.5, "2024-01-15T10:30:00"), (2, "temp_sensor_01", 26.3, "2024-01-15T10:33:00"),
            (3, "temp_sensor_01", 27.1, "2024-01-15T10:36:00")]
    df = spark.createDataFrame(rows, "record_id bigint, sensor_id string, temperature double, timestamp string")
    out = rolling_features(with_event_time(df)).orderBy("record_id").collect()
    assert [r["prev_temp"] for r in out] == [None, 25.5, 26.3]
    assert [r["moving_avg_temp"] for r in out] == pytest.approx([25.5, 25.9, 26.3])
    assert [r["max_recent_temp"] for r in out] == [25.5, 26.3, 27.1]
    assert [r["min_recent_temp"] for r in out] == [25.5, 25.5, 25.5]


def test_feature_matrix_keeps_complete_rows(spark):
    m = feature_matrix(_features(spark), ids=["record_id", "sensor_id", "event_time"])
    assert sorted(r["record_id"] for r in m.collect()) == [3, 6, 7, 11]


def test_snapshot(spark):
    snap = {r["sensor_id"]: r for r in sensor_state_snapshot(_features(spark)).collect()}
    assert snap["A"]["valid_readings"] == 4 and snap["A"]["last_record_id"] == 7
    assert snap["A"]["last_temperature"] == 40.0 and snap["A"]["previous_temperature"] == 60.0
    assert snap["B"]["previous_temperature"] is None
    assert snap["D"]["last_record_id"] == 11 and snap["D"]["previous_temperature"] == 7.0
    assert snap["D"]["last_event_time"] == dt.datetime(2024, 1, 1)


def test_snapshot_repeated_last_row(spark):
    rows = [(1, "S", 10.0, "2024-01-01T00:00:00"), (2, "S", 20.0, "2024-01-01T00:01:00"),
            (2, "S", 20.0, "2024-01-01T00:01:00")]
    df = spark.createDataFrame(rows, "record_id bigint, sensor_id string, temperature double, timestamp string")
    snap = sensor_state_snapshot(rolling_features(with_event_time(df))).first()
    assert snap["valid_readings"] == 3 and snap["previous_temperature"] == 20.0


@pytest.mark.parametrize("part_rows", [20, 200])
def test_cut_histories_equal_plain_on_readings(spark, sf001, part_rows):
    valid = jobs.valid_readings(spark, sf001)
    cols = ["record_id", "sensor_id", "event_time", "temperature", "prev_temp", "temp_change",
            "max_recent_temp", "min_recent_temp"]
    plain = rolling_features(valid, part_rows=None).select(*cols, F.round("moving_avg_temp", 9).alias("m"))
    cut = rolling_features(valid, part_rows=part_rows).select(*cols, F.round("moving_avg_temp", 9).alias("m"))
    assert plain.exceptAll(cut).count() == 0 and cut.exceptAll(plain).count() == 0


# Seconds after the start of 20,000 readings of one sensor: 95 % in one second, all at one time,
# and none with a time. Ties are broken by a text.
HISTORIES = {"burst": "if(id < 19000, 500 + id / 19000, id)", "one time": "7", "no time": "null"}


@pytest.mark.parametrize("seconds", HISTORIES.values(), ids=HISTORIES.keys())
def test_dense_histories_are_cut_evenly(spark, seconds):
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "'HOT' as sensor_id", f"timestamp_micros(cast(1e6 * ({seconds}) as bigint)) as event_time",
        "concat('file-', lpad(id * 7919 % 20000, 5, '0')) as path", "cast(id % 300 + 1 as double) as temperature")
    parts = split_history(df, "sensor_id", ["event_time", "path"], part_rows=2_000)
    sizes = [r["count"] for r in parts.groupBy(PART).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 4_000
    plain = rolling_features(df, order=["path"], part_rows=None)
    cut = rolling_features(df, order=["path"], part_rows=2_000)
    assert plain.exceptAll(cut).count() == 0 and cut.exceptAll(plain).count() == 0


@pytest.mark.parametrize("part_rows", [None, 2])
def test_late_messages_by_hand(spark, part_rows):
    # Sensor, event minute, append minute; made up for the test.
    sent = [("A", 10, 11), ("A", 5, 12), ("A", 20, 21), ("A", 12, 22), ("A", 20, 23), ("B", 3, 4), ("B", None, 5), (None, 1, 2)]
    rows = [(s, e, a, 0, i) for i, (s, e, a) in enumerate(sent)]
    df = spark.createDataFrame(rows, "sensor_id string, e int, a int, partition int, offset bigint").selectExpr(
        "*", "timestamp_seconds(60 * e) as event_time", "timestamp_seconds(60 * a) as append_time")
    got = {tuple(r) for r in late_message_report(df, part_rows=part_rows).collect()}
    assert got == {("A", 5, 2, 480.0), ("B", 1, 0, None)}


def test_only_dense_histories_are_cut(spark):
    df = spark.range(5_100).selectExpr("if(id < 5000, 'HOT', 'calm') as sensor_id", "id % 700 as event_time", "id as record_id")
    parts = split_history(df, "sensor_id", ["event_time", "record_id"], part_rows=1_000)
    found = {r["sensor_id"]: r["parts"] for r in parts.groupBy("sensor_id").agg(F.collect_set(PART).alias("parts")).collect()}
    assert found["calm"] == [0] and len(found["HOT"]) >= 4 and 0 not in found["HOT"]
