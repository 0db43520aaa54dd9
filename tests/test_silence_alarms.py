"""Silence alarms: raised once while the sensor is silent, closed on its return, in any order of arrival."""

import datetime as dt
import json
import random

import pytest

from heatwise.streaming.ingest import file_stream
from heatwise.streaming.silence import read_alarms, silence_alarms
from tests.test_streaming import write_file

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DAY = 24.0


def message(offset, hour, sensor="A", value=None):
    value = json.dumps({"sensor_id": sensor, "temperature": 20.0}).encode() if value is None else value
    return {"key": None, "value": value, "topic": "temp-data", "partition": offset % 3, "offset": offset,
            "timestamp": START + dt.timedelta(hours=hour)}


def brute_force(messages):
    """(sensor, last hour, hour of return) of every silence of more than a day."""
    latest = max(h for _, h in messages)
    found = set()
    for sensor in {s.strip(" ").upper() for s, _ in messages if s and s.strip(" ")}:
        times = sorted({h for s, h in messages if s and s.strip(" ").upper() == sensor})
        for a, b in zip(times, [*times[1:], None]):
            if (latest if b is None else b) - a > DAY:
                found.add((sensor, a, b))
    return found


def found(spark, out):
    def hour(t):
        return None if t is None else (t.replace(tzinfo=None) - START.replace(tzinfo=None)).total_seconds() / 3600

    rows = read_alarms(spark, out).collect()
    assert all(hour(r["alarm_time"]) == hour(r["last_append_time"]) + DAY for r in rows)
    got = [(r["sensor"], hour(r["last_append_time"]), hour(r["resumed_at"])) for r in rows]
    assert len(got) == len(set(got))
    return set(got)


def run(spark, tmp):
    silence_alarms(file_stream(spark, f"{tmp}/src", max_files_per_trigger=1), f"{tmp}/out", f"{tmp}/ck")


def test_an_alarm_is_raised_in_the_silence_and_closed_on_return(spark, tmp):
    write_file(f"{tmp}/src", 0, [message(0, 0), message(1, 1, "B")])
    run(spark, tmp)
    assert found(spark, f"{tmp}/out") == set()
    write_file(f"{tmp}/src", 1, [message(2, 24, "B")])  # exactly a day after A's message: not yet
    run(spark, tmp)
    assert found(spark, f"{tmp}/out") == set()
    write_file(f"{tmp}/src", 2, [message(3, 24.5, value=b"ping")])  # an undecodable value, made up for the test
    run(spark, tmp)
    assert found(spark, f"{tmp}/out") == {("A", 0, None)}
    write_file(f"{tmp}/src", 3, [message(4, 30, " a")])
    run(spark, tmp)
    run(spark, tmp)
    assert found(spark, f"{tmp}/out") == {("A", 0, 30)}
    changes = spark.read.parquet(f"{tmp}/out").orderBy("epoch").collect()
    assert [c["change"] for c in changes] == ["raised", "resumed"]
    write_file(f"{tmp}/src", 4, [message(5, 12)])  # arrives late: A was never silent for a day
    run(spark, tmp)
    assert found(spark, f"{tmp}/out") == set()


@pytest.mark.parametrize("files", [1, 4])
def test_equal_to_brute_force_in_any_order(spark, tmp, files):
    draw = random.Random(files)
    sent = [(draw.choice(["A", "a ", "B", "C", "", None]), draw.randrange(0, 1200) / 2) for _ in range(90)]
    sent += sent[:5]
    messages = [message(i, h, s) for i, (s, h) in enumerate(sent)]
    for i in range(files):
        write_file(f"{tmp}/src", i, messages[i::files])
    run(spark, tmp)
    assert found(spark, f"{tmp}/out") == brute_force(sent)
