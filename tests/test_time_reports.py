"""Percentiles from daily sketches, and sensors stuck at one value."""

import datetime as dt
import itertools
import os
from collections import defaultdict

import numpy as np
import pytest

from heatwise.operators.episodes import stuck_sensors
from heatwise.operators.percentiles import daily_sketches, trailing_percentiles
from heatwise.operators.readings import valid_readings, with_event_time

SHAPE = "sensor_id string, event_time timestamp, temperature double"


def at(seconds):
    return dt.datetime(2025, 9, 1) + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("part_rows", [10**6, 50])
def test_stuck_sensors_match_a_plain_search(spark, part_rows):
    rng = np.random.default_rng(4)
    rows = [("hot " if i % 2 else "HOT", at(int(rng.integers(0, 900)) / 2), float(rng.integers(1, 3))) for i in range(700)]
    rows += [("calm", at(i * i), 20.0) for i in range(5)] * 2 + [("lone", at(0), 1.0), (None, at(0), 1.0), (" ", at(0), 1.0), ("lone", None, 1.0)]
    sensors = defaultdict(set)
    for sensor, time, value in rows:
        if sensor and sensor.strip() and time:
            sensors[sensor.strip().upper()].add((time, value))
    expected = []
    for sensor, values in sensors.items():
        runs = [list(run) for _, run in itertools.groupby(sorted(values), key=lambda r: r[1])]
        best = max(runs, key=lambda run: (len(run), run[-1][0] - run[0][0]))  # the first of equal ones
        length = (best[-1][0] - best[0][0]).total_seconds()
        expected.append((sensor, best[0][1], best[0][0], best[-1][0], len(best), length))
    found = stuck_sensors(spark.createDataFrame(rows, SHAPE), part_rows)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def within(values, value, q, error=0.01):
    values = np.asarray(values)
    return value in values and (values < value).mean() <= q + error and (values <= value).mean() >= q - error


def test_percentiles_of_trailing_weeks(spark, sf001):
    rows = with_event_time(valid_readings(spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))))
    rows = rows.select("sensor_id", "event_time", "temperature")
    busy = spark.createDataFrame([("busy", at(i), float(i * 7919 % 30011)) for i in range(30000)], SHAPE)
    days = defaultdict(lambda: defaultdict(list))
    for sensor, time, value in rows.union(busy).where("event_time is not null").collect():
        days[sensor][time.date()].append(value)
    found = trailing_percentiles(daily_sketches(rows.union(busy)), {"median": 0.5, "p95": 0.95}).collect()
    assert {(r["sensor_id"], r["day"]) for r in found} == {(s, d) for s, of in days.items() for d in of} and len(found) > 100
    for row in found:
        week = [v for back in range(7) for v in days[row["sensor_id"]].get(row["day"] - dt.timedelta(days=back), [])]
        assert row["readings"] == len(week) and within(week, row["median"], 0.5) and within(week, row["p95"], 0.95), row
