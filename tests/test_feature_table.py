"""The stored feature table against features computed anew from all readings."""

import datetime as dt
import random

from heatwise.operators import feature_table
from heatwise.operators.feature_table import READING, FeatureTable, with_features

DAY = dt.date(2025, 9, 1)


def batches():
    """Days of readings made up for the test; some sensors are rare, and some readings days late."""
    rng, out = random.Random(4), []
    for day in range(6):
        rows = []
        for i in range(30):
            late = rng.choice([0, 0, 0, 0, 1, 3])
            time = dt.datetime(2025, 9, 1 + max(day - late, 0), rng.randrange(24), rng.randrange(60))
            sensor = rng.choice(["hot"] * 6 + [None, "b", "c", "d"]) if day % 2 or i else "rare"
            rows.append((i % 3, day * 100 + i, sensor, rng.choice([time] * 9 + [None]), float(rng.randrange(9)), DAY + dt.timedelta(day)))
        out.append(rows)
    return out


def test_batches_give_what_all_readings_give_at_once(spark, tmp):
    table, every = FeatureTable(spark, f"{tmp}/table"), []
    for i, rows in enumerate(batches()):
        every += rows
        before = {name: part for name, part in table.log.parts().items() if name.startswith("day")}
        for _ in range(2):  # the second time changes nothing
            FeatureTable(spark, f"{tmp}/table").apply(spark.createDataFrame(rows, READING), str(i))
        after = table.log.parts()
        kept = [name for name in before if after[name] == before[name]]
        assert i < 5 or kept
    found = table.read()
    expected = with_features(spark.createDataFrame(every, READING)).select(found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_a_batch_that_stops_halfway_changes_nothing(spark, tmp, monkeypatch):
    first, second, *_ = batches()
    table = FeatureTable(spark, f"{tmp}/table")
    table.apply(spark.createDataFrame(first, READING), "1")
    before = sorted(map(str, table.read().collect()))
    with monkeypatch.context() as patch:
        patch.setattr(feature_table.CommitLog, "commit", lambda *_: 1 / 0)
        try:
            table.apply(spark.createDataFrame(second, READING), "2")
        except ZeroDivisionError:
            pass
    assert sorted(map(str, table.read().collect())) == before
    table.apply(spark.createDataFrame(second, READING), "2")
    assert table.read().count() == len(first) + len(second)
