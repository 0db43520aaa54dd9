"""Time parsing, the validity rule and its reasons, summaries."""

import datetime as dt

from pyspark.sql import functions as F

from heatwise.functions.timeparse import parse_event_time
from heatwise.operators.readings import invalid_reading_report, invalid_readings, valid_readings
from heatwise.operators.summaries import stage_counts, temperature_summary

CASES = [
    ("2025-09-03T14:22:05.123456", dt.datetime(2025, 9, 3, 14, 22, 5, 123456)),
    ("2025-09-03T14:22:05", dt.datetime(2025, 9, 3, 14, 22, 5)),
    ("2025-09-03 14:22:05.123", dt.datetime(2025, 9, 3, 14, 22, 5, 123000)),
    ("2025-09-03T14:22:05Z", dt.datetime(2025, 9, 3, 14, 22, 5)),
    ("2025-09-03T14:22:05+02:00", dt.datetime(2025, 9, 3, 12, 22, 5)),
    ("2025-09-03T14:22:05.5-03:30", dt.datetime(2025, 9, 3, 17, 52, 5, 500000)),
    ("2025-09-03T14:22:05.1234567", None),
    ("2025-13-03T14:22:05", None),
    ("2025-02-30T14:22:05", None),
    ("2025-09-03T99:22:05", None),
    ("2025-9-3T14:22:05", None),
    (" 2025-09-03T14:22:05", None),
    ("2025-09-03T14:22", None),
    ("N/A", None),
    ("", None),
    (None, None),
]


def test_event_time_forms(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r["e"] for r in df.select(parse_event_time("t").alias("e")).collect()]
    assert got == [e for _, e in CASES]


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-09-03T14:22:05",)], "t string")
        micros = df.select(F.unix_micros(parse_event_time("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2025, 9, 3, 14, 22, 5, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def _temps(spark):
    values = [None, float("nan"), -1.0, 0.0, 0.01, 25.0, 399.99, 400.0, 9999.0]
    rows = [(i, "s" if i % 2 else None, v, "2025-09-03T14:22:05" if i % 3 else "junk") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "record_id bigint, sensor_id string, temperature double, timestamp string")


def test_validity_and_reasons(spark):
    df = _temps(spark)
    kept = sorted(r["temperature"] for r in valid_readings(df).collect())
    assert kept == [0.01, 25.0, 399.99]
    reasons = {r["record_id"]: r["reason"] for r in invalid_readings(df).collect()}
    assert reasons == {0: "null_temperature", 1: "nan_temperature", 2: "not_above_zero", 3: "not_above_zero",
                       7: "not_below_400", 8: "not_below_400"}


def test_invalid_report_has_every_reason(spark):
    report = {r["reason"]: (r["readings"], r["sensors"]) for r in invalid_reading_report(_temps(spark)).collect()}
    assert report == {"null_temperature": (1, 0), "nan_temperature": (1, 1), "not_above_zero": (2, 1),
                      "not_below_400": (2, 1), "unparsed_time": (3, 1)}


def test_summary_skips_nan_and_null(spark):
    r = temperature_summary(_temps(spark)).first()
    assert r["readings"] == 7 and r["max_temperature"] == 9999.0 and r["min_temperature"] == -1.0


def test_empty_summary(spark):
    df = spark.createDataFrame([], "record_id bigint, sensor_id string, temperature double, timestamp string")
    r = temperature_summary(df).first()
    assert r["readings"] == 0 and r["mean_temperature"] is None


def test_stage_counts(spark):
    r = stage_counts(_temps(spark)).first()
    # Valid rows 4 (id 4), 5, 6 fall in groups "s" (5) and null (4, 6): 3 valid, 2 groups.
    assert (r["rows_loaded"], r["rows_valid"], r["feature_rows"]) == (9, 3, 1)
    assert r["rows_with_time"] == 6
