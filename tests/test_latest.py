"""The join with what was last known, against a search through all events."""

import datetime as dt
import random

import pytest

from heatwise.operators.latest import with_latest
from heatwise.plans import jobs


@pytest.mark.parametrize("part_rows", [10, 2_000_000])
def test_every_row_gets_the_last_event_before_it(spark, part_rows):
    rng = random.Random(2)
    times = [None] + [dt.datetime(2025, 9, 1, 0, m) for m in range(40)]
    keys = ["a"] * 6 + ["b", "c", None]
    rows = [(i // 2, rng.choice(keys), rng.choice(times)) for i in range(200)]  # in pairs with one id
    rows += rows[:20]
    events = [(rng.choice(keys), rng.choice(times), f"p{rng.randrange(3)}", i, None if i % 9 == 0 else f"place {i}") for i in range(60)]
    found = with_latest(
        spark.createDataFrame(rows, "id int, sensor string, at timestamp"),
        spark.createDataFrame(events, "sensor string, at timestamp, path string, position int, location string"),
        "sensor", "at", ["path", "position"], ["position", "location"], part_rows,
    )

    def last(sensor, at):
        fits = [e for e in events if at and sensor and e[1] and e[0] == sensor and e[1] <= at]
        return max(fits, key=lambda e: e[1:4])[3:] if fits else (None, None)

    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((*row, *last(*row[1:]))) for row in rows)


def test_no_alert_is_lost_and_equal_ones_lie_at_one_place(spark, sf0001):
    found = jobs.alert_location_job(spark, sf0001).collect()
    assert len(found) == jobs.readings_to_alerts_job(spark, sf0001).count()
    assert all(r.located_at is None or r.located_at <= r.event_time for r in found) and any(r.location for r in found)
    places = {}
    for r in found:
        assert places.setdefault((r.sensor_id, r.event_time), (r.location, r.located_at)) == (r.location, r.located_at)
