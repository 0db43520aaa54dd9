"""The detector on weeks it was not fitted on."""

import datetime as dt

from heatwise.operators.backtest import backtest
from heatwise.operators.forest import fit_forest, tree_samples
from heatwise.schemas import FEATURES


def test_each_week_is_scored_by_a_model_of_earlier_weeks(spark):
    rows = [(i, "s", dt.datetime(2025, 9, 1) + dt.timedelta(hours=6 * i), *(float(i * k % 17) for k in range(1, 6))) for i in range(60)]
    rows += [(99, "s", None, *[1.0] * 5), (3, *rows[3][1:]), (59, "s", rows[59][2], *[500.0] * 5)]
    matrix = spark.createDataFrame(rows, "record_id bigint, sensor_id string, event_time timestamp, " + ", ".join(f"{f} double" for f in FEATURES))
    found = backtest(matrix, n_trees=20).orderBy("week").collect()
    assert [(r.week, r.training_rows, r.scored_rows) for r in found] == [(dt.date(2025, 9, 8), 29, 28), (dt.date(2025, 9, 15), 57, 5)]
    assert all(r.high + r.medium + r.low == r.anomalies and r.anomaly_percent == 100 * r.anomalies / r.scored_rows for r in found)
    earlier = fit_forest(matrix.where("event_time < '2025-09-15'"), n_trees=20)
    later = earlier.transform(matrix.where("event_time >= '2025-09-15'"))
    assert found[1].anomalies == later.where("is_ml_anomaly").count() >= 1
    assert backtest(matrix.where("event_time < '2025-09-08'")).count() == 0


def test_samples_of_parts_grow_the_same_trees(spark):
    rows = spark.range(900).selectExpr("id rid", "id * 37 % 101 + 0.5 a", "id * id % 89 + 0.5 b")
    whole = fit_forest(rows, ["a", "b"], ["rid"], n_trees=7, max_samples=16, fit_offset=False)
    parts = [tree_samples(rows.where(part), ["a", "b"], ["rid"], 7, 16, 42) for part in ("rid < 5", "rid between 5 and 299", "rid >= 300")]
    merged = fit_forest(rows, ["a", "b"], ["rid"], n_trees=7, max_samples=16, fit_offset=False, samples=parts[0].union(parts[1]).union(parts[2]))
    assert len(whole.nodes) > 7 * 16 and merged.nodes.equals(whole.nodes)
