"""Parsing the CSV exports, the JSON archive and topic messages from their bytes."""

import datetime as dt
import json

import pytest

from heatwise.sources import archive, csv_io, exports, messages

T0 = dt.datetime(2025, 9, 1)


def files(spark, items):
    rows = [(path, T0, len(body), body) for path, body in items]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


# Export files made up for the test: a byte-order mark, CRLF ends, a quoted id, a
# reordered header with humidity, a repeated header, a lone field, an extra field and
# text in the temperature column.
CSV_A = "\ufeffsensor_id,temperature,timestamp\r\n\"007\",21.5,2025-09-01T00:00:00\r\nX,ERR,t\r\nX,NaN,t\r\nsensor_id,temperature,timestamp\r\nlone\r\n\r\nY,,2025-09-01T00:01:00\r\n".encode()
CSV_B = b"timestamp,sensor_id,temperature,humidity\n2025-09-02T00:00:00,B ,30.25,55.5\n2025-09-02T00:00:01,B,31,1,2\n"


def test_csv_scan_and_quarantine(spark):
    df = files(spark, [("/e/a.csv", CSV_A), ("/e/b.csv", CSV_B)])
    rows = {(r["path"], r["line_number"]): r for r in exports.csv_scan(df).collect()}
    assert set(rows) == {("/e/a.csv", 2), ("/e/a.csv", 3), ("/e/a.csv", 4), ("/e/a.csv", 8), ("/e/b.csv", 2)}
    assert rows[("/e/a.csv", 2)]["sensor_id"] == "007" and rows[("/e/a.csv", 2)]["temperature"] == 21.5
    assert rows[("/e/a.csv", 3)]["temperature"] is None
    assert rows[("/e/a.csv", 4)]["temperature"] != rows[("/e/a.csv", 4)]["temperature"]
    assert rows[("/e/a.csv", 8)]["temperature"] is None and rows[("/e/a.csv", 8)]["humidity"] is None
    b = rows[("/e/b.csv", 2)]
    assert (b["sensor_id"], b["temperature"], b["humidity"], b["timestamp"]) == ("B ", 30.25, 55.5, "2025-09-02T00:00:00")
    bad = {(r["path"], r["line_number"]): r["reason"] for r in exports.export_line_quarantine(df).collect()}
    assert bad == {("/e/a.csv", 5): "header_repeat", ("/e/a.csv", 6): "field_count", ("/e/b.csv", 3): "field_count"}
    summary = {r["path"]: r for r in exports.export_file_summary(df).collect()}
    assert (summary["/e/a.csv"]["lines"], summary["/e/a.csv"]["rows"], summary["/e/a.csv"]["rejected"]) == (6, 4, 2)
    assert summary["/e/a.csv"]["valid"] == 1 and summary["/e/b.csv"]["sensors"] == 1


ARRAY = json.dumps([
    {"record_id": 1, "sensor_id": "S1", "temperature_celsius": 21.5, "humidity_percent": 40.0,
     "pressure_hpa": 1000.5, "timestamp": "2025-09-01T00:00:00", "location": "Zone Ø-4", "device_status": "Active"},
    {"record_id": 2, "sensor_id": "S1", "temperature_celsius": "ERR", "timestamp": "2025-09-01T00:00:01"},
], indent=2, ensure_ascii=False).encode()
SAMPLE = json.dumps([{"record_id": 1, "sensor_id": "S2", "temperature": 25.5, "humidity": 45.2,
                      "timestamp": "2024-01-15T10:30:00"}]).encode()
LINES = b'{"record_id": 1, "sensor_id": "S3", "temperature_celsius": 30.0}\n\n{"record_id": 2, "sensor_id": "S3"}\n'


def test_archive_scan_and_corrupt_files(spark):
    df = files(spark, [("/a/x.json", ARRAY), ("/a/s.json", SAMPLE), ("/a/batch=1/part-0.json", LINES),
                       ("/a/_SUCCESS", b""), ("/a/trunc.json", ARRAY[:80]), ("/a/none.json", b"[]"),
                       ("/a/bad.jsonl", LINES + b"not json\n")])
    recs = {(r["path"], r["position"]): r for r in archive.json_archive_scan(df).collect()}
    assert set(recs) == {("/a/x.json", 1), ("/a/x.json", 2), ("/a/s.json", 1), ("/a/batch=1/part-0.json", 1),
                         ("/a/batch=1/part-0.json", 2)}
    first = recs[("/a/x.json", 1)]
    assert (first["temperature"], first["humidity"], first["location"]) == (21.5, 40.0, "Zone Ø-4")
    assert recs[("/a/x.json", 2)]["temperature"] is None
    assert recs[("/a/s.json", 1)]["temperature"] == 25.5 and recs[("/a/s.json", 1)]["humidity"] == 45.2
    bad = {r["path"]: r["reason"] for r in archive.archive_corrupt_files(df).collect()}
    assert bad == {"/a/_SUCCESS": "empty", "/a/trunc.json": "unparseable", "/a/bad.jsonl": "unparseable"}


def test_archive_takes_whole_files_and_values_of_their_kind(spark):
    # Damaged and unusual files made up for the test.
    df = files(spark, [
        ("/a/kinds.json", b'\n[{"record_id": 1.5, "sensor_id": 77, "temperature": "NaN", "humidity": NaN}]\r\n'),
        ("/a/null.json", b'[{"temperature_celsius": null, "temperature": 20.0}]'),
        ("/a/after.json", b'[{"record_id": 1}] junk'), ("/a/two.json", b'[{"record_id": 1}][{"record_id": 2}]'),
        ("/a/line.json", b'{"record_id": 1} junk'), ("/a/quotes.json", b"{'record_id': 1}"),
        ("/a/numbers.json", b"[1, 2]"),
    ])
    recs = {r["path"]: r for r in archive.json_archive_scan(df).collect()}
    assert set(recs) == {"/a/kinds.json", "/a/null.json"}
    kinds = recs["/a/kinds.json"]
    assert (kinds["record_id"], kinds["sensor_id"], kinds["temperature"]) == (None, None, None)
    assert kinds["humidity"] != kinds["humidity"]
    assert recs["/a/null.json"]["temperature"] is None
    bad = {r["path"] for r in archive.archive_corrupt_files(df).collect()}
    assert bad == {f"/a/{name}.json" for name in ("after", "two", "line", "quotes", "numbers")}


# Topic records made up for the test, including undecodable values.
VALUES = [
    b'{"sensor_id": "A", "temperature": 20.5, "timestamp": "2025-09-01T00:00:00", "unit": "Celsius"}',
    b'{"sensor_id": "A", "temperature": NaN, "timestamp": "2025-09-01T00:00:01", "unit": "Celsius"}',
    b'{"sensor_id": "A", "temperature": "23.4", "timestamp": "2025-09-01T00:00:02"}',
    b'{"timestamp": "2025-09-01T00:00:03", "sensor_id": "B", "temperature": 1.5, "fw": "3.1.0", "humidity": 4}',
    b'{"sensor_id": "A", "temperature": 20.5, "ti',
    b"ping",
    b"",
    b"\xff\xfe{}",
    None,
]


def test_decode_and_quarantine(spark):
    rows = [(None, v, "temp-data", 0, i, T0) for i, v in enumerate(VALUES)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = {r["offset"]: r for r in messages.decode_messages(df).collect()}
    assert set(got) == {0, 1, 2, 3}
    assert got[1]["temperature"] != got[1]["temperature"]
    assert got[2]["temperature"] is None and got[2]["sensor_id"] == "A"
    assert got[3]["sensor_id"] == "B" and got[3]["unit"] is None
    assert got[0]["event_time"] == dt.datetime(2025, 9, 1)
    errors = {r["offset"]: (r["reason"], r["length"]) for r in messages.message_decode_errors(df).collect()}
    assert errors == {4: ("not_json_object", len(VALUES[4])), 5: ("not_json_object", 4), 6: ("not_json_object", 0),
                      7: ("invalid_utf8", 4), 8: ("null_value", None)}


# Message values made up for the test, with the sensor id and temperature to read from each, or
# None where the value is not one JSON object.
@pytest.mark.parametrize("value,expected", [
    ('{"sensor_id": 123, "temperature": 20}', (None, 20.0)),
    ('{"sensor_id": {"a": 1}, "temperature": "Infinity"}', (None, None)),
    ('{"sensor_id": "a: NaN, b", "temperature": -Infinity}', ("a: NaN, b", float("-inf"))),
    ('{"sensor_id": "it\'s"}\n', ("it's", None)),
    ("{}", (None, None)),
    ('{"sensor_id": "A"} x', None),
    ('{"sensor_id": "A"}{"sensor_id": "B"}', None),
    ('{"sensor_id": "A"}, {"sensor_id": "B"}', None),
    ('{"sensor_id": "A"}]{}', None),
    ('{"sensor_id": "A", "sensor_id": "B"}', ("B", None)),
    ('{"note": {"a": 1, "a": 2}, "temperature": 1.5}', (None, 1.5)),
    ('{"sensor_id": "A\tB"}', None),
    ("{'sensor_id': 'A'}", None),
    ("[1]", None),
])
def test_messages_are_read_strictly(spark, value, expected):
    df = spark.createDataFrame([(None, value.encode(), "temp-data", 0, 1, T0)],
                               "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    got = [(r["sensor_id"], r["temperature"]) for r in messages.decode_messages(df).collect()]
    assert got == ([] if expected is None else [expected])
    assert messages.message_decode_errors(df).count() == (expected is None)


def parses(df):
    """How often the optimized plan reads JSON."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")


def test_each_message_and_file_is_parsed_once(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/sensor_messages.parquet")
    valid = messages.decode_messages(log).where("temperature > 0 and event_time is not null and sensor_id is not null")
    assert parses(valid) == 1
    assert parses(messages.message_decode_errors(log)) == 1
    # A file is either an array or lines, hence two formulas of which one runs.
    listing = spark.read.parquet(f"{sf0001}/archive_files.parquet")
    assert parses(archive.json_archive_scan(listing).where("temperature > 0")) == 2


@pytest.mark.parametrize("sensor,temp,ts", [
    ("KILN-00100012", 23.4, "2025-09-03T14:22:05.123456"),
    (None, None, None),
    ("00100012 ", float("nan"), "N/A"),
    ('quote"back\\slash\ttab Ø', 20.0, "x"),
    ("s", 9999.0, "t"), ("s", -0.0, "t"), ("s", 1.5e-05, "t"), ("s", 1e16, "t"), ("s", 12345678.5, "t"),
])
def test_message_encoding_matches_python_json(spark, sensor, temp, ts):
    df = spark.createDataFrame([(sensor, temp, ts)], "sensor_id string, temperature double, timestamp string")
    out = messages.to_messages(df).first()
    expected = json.dumps({"sensor_id": sensor, "temperature": temp, "timestamp": ts, "unit": "Celsius"})
    assert out["value"].decode() == expected
    assert out["topic"] == "temp-data"
    assert out["key"] == (sensor.encode() if sensor is not None else None)


def test_feature_text_reads_back_as_written(spark, tmp):
    texts = [None, "", "\\N", "\\n", "\\\\sr", "a\nb", "a\r\nb", "\n", " a ", 'say "x", y', "\\", "\\\n"]
    rows = spark.createDataFrame(list(enumerate(texts)), "record_id bigint, sensor_id string")
    csv_io.write_features(rows, f"{tmp}/features")
    got = csv_io.read_features(spark, f"{tmp}/features", rows.schema).orderBy("record_id").collect()
    assert [r["sensor_id"] for r in got] == texts
    assert [r["record_id"] for r in got] == list(range(len(texts)))
