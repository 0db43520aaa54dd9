"""Archive batches, the alert store and the CSV feature folder round trip."""

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

import pytest

from heatwise.operators import archive as arch
from heatwise.schemas import FEATURE_TABLE
from heatwise.sources.alert_store import read_alerts, write_alerts
from heatwise.sources.archive import json_archive_scan, read_archive_folder
from heatwise.sources.csv_io import read_features, write_features

B1 = dt.datetime(2025, 9, 29, 12, 0, 0, tzinfo=dt.timezone.utc)
B2 = dt.datetime(2025, 9, 29, 13, 0, 0, tzinfo=dt.timezone.utc)


def readings(spark, n=3, offset=0):
    rows = [(offset + i, f"S{i}", 20.0 + i if i else float("nan"), None if i == 1 else 50.0, f"2025-09-01T00:00:0{i}", "Celsius")
            for i in range(n)]
    return spark.createDataFrame(rows, "record_id bigint, sensor_id string, temperature double, humidity double, "
                                       "timestamp string, unit string")


def test_batches_replace_by_name(spark, tmp):
    path = f"{tmp}/archive"
    assert arch.write_batch(readings(spark), path, B1) == "20250929_120000"
    arch.write_batch(readings(spark, 2, 100), path, B2)
    arch.write_batch(readings(spark, 4, 200), path, B1)
    stored = arch.read_stored(spark, path)
    counts = {r["batch"]: r["count"] for r in stored.groupBy("batch").count().collect()}
    assert counts == {"20250929_120000": 4, "20250929_130000": 2}
    nan_row = stored.filter(F.col("record_id") == 200).first()
    assert nan_row["temperature_celsius"] != nan_row["temperature_celsius"]
    assert stored.filter(F.col("record_id") == 201).first()["humidity_percent"] is None


def test_archive_folder_listing_and_scan(spark, tmp):
    path = f"{tmp}/archive"
    arch.write_batch(readings(spark), path, B1)
    listed = read_archive_folder(spark, path)
    usage = arch.archive_usage(listed).first()
    on_disk = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs
               if f.endswith(".json") and os.path.getsize(os.path.join(d, f)) > 0]
    assert usage["files"] == len(on_disk)
    assert usage["total_bytes"] == sum(os.path.getsize(p) for p in on_disk)
    recs = json_archive_scan(listed)
    assert recs.count() == 3
    assert sorted(r["sensor_id"] for r in recs.collect()) == ["S0", "S1", "S2"]


def test_batch_name_from_path():
    import re

    for path, name in [("/data/temperature/gw001/temperature_data_20250908_141509.json", "20250908_141509"),
                       ("/data/gw002/temp_data_20250901_000000.json", "20250901_000000"),
                       ("/data/gw003/batch=20250910_101010/part-0000.json", "20250910_101010")]:
        assert re.search(arch.BATCH_IN_PATH, path).group(1) == name


def test_alert_store_appends_and_skips_empty(spark, tmp):
    path = f"{tmp}/alerts"
    empty = spark.createDataFrame([], "record_id bigint, anomaly_score double, severity string")
    assert write_alerts(empty, path) is False
    assert not os.path.exists(path)
    some = spark.createDataFrame([(1, -0.3, "HIGH"), (2, -0.01, "LOW")], "record_id bigint, anomaly_score double, severity string")
    assert write_alerts(some, path) and write_alerts(some, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("severity=")) == ["severity=HIGH", "severity=LOW"]
    assert read_alerts(spark, path, some.schema).count() == 4


def test_batches_of_alerts_replace_themselves_only(spark, tmp, monkeypatch):
    path, kind = f"{tmp}/alerts", "record_id bigint, anomaly_score double, severity string"
    first, second = spark.createDataFrame([(1, -0.3, "HIGH")], kind), spark.createDataFrame([(2, -0.01, "LOW"), (3, -0.01, "LOW")], kind)

    def stored():
        return sorted(r.record_id for r in read_alerts(spark, path, first.schema).collect())

    assert stored() == []
    for _ in range(2):
        write_alerts(first, path, run="stream", batch="a/0")
        write_alerts(second, path, run="batch", batch="readings")
    assert stored() == [1, 2, 3]
    with monkeypatch.context() as patch:  # stopped between writing and committing
        patch.setattr("heatwise.sources.commits.CommitLog.commit", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            write_alerts(first, path, run="stream", batch="a/1")
    assert stored() == [1, 2, 3]
    assert write_alerts(second.limit(0), path, run="batch", batch="readings") is False
    assert stored() == [1]


def test_feature_csv_round_trip(spark, tmp):
    rows = [(1, "007", "2025-09-01T00:00:00.123456", dt.datetime(2025, 9, 1, 0, 0, 0, 123456), 20.1, None, None, None, 20.1, 20.1, 20.1),
            (2, "007 ", "", None, 0.1 + 0.2, 33.0, 20.1, 0.1 + 0.2 - 20.1, 10.2, 20.1, 0.30000000000000004),
            (3, None, None, dt.datetime(2025, 9, 1, 0, 0, 1), 1e-7, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0)]
    df = spark.createDataFrame(rows, FEATURE_TABLE)
    write_features(df, f"{tmp}/features")
    write_features(df, f"{tmp}/features")
    back = read_features(spark, f"{tmp}/features")
    assert sorted(back.collect()) == sorted(df.collect())


def test_compressed_features_take_less_space_in_files_of_bounded_size(spark, tmp, monkeypatch):
    monkeypatch.setattr("heatwise.sources.csv_io.COMPRESSED_ROWS", 1000)
    columns = [F.col("id").cast(field.dataType).alias(field.name) for field in FEATURE_TABLE if field.name != "event_time"]
    df = spark.range(0, 2500, 1, 1).select(*columns, F.timestamp_seconds("id").alias("event_time")).select(*FEATURE_TABLE.fieldNames())
    write_features(df, f"{tmp}/plain")
    write_features(df, f"{tmp}/small", compression="gzip")
    plain, small = ([p.stat().st_size for p in Path(tmp, name).glob("part-*")] for name in ("plain", "small"))
    assert len(small) == 3 and sum(small) < sum(plain) / 2
    assert sorted(read_features(spark, f"{tmp}/small").collect()) == sorted(df.collect())
