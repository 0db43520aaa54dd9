"""The isolation forest: path-length constants, scaler, planted outliers, repeatability,
persistence, degenerate inputs and the distributed quantile."""

import math

import numpy as np
import pandas as pd
import pytest

from heatwise.operators.alerts import alert_causes
from heatwise.operators.forest import (
    NODE_SCHEMA, IsolationForestModel, average_path_length, draw, fit_forest, grow_tree, score_matrix, tree_samples,
)
from heatwise.operators.quantile import exact_quantile
from heatwise.operators.scaling import EmptyTrainingData, feature_drift, fit_scaler, standardize

FEATS = ["a", "b"]


def frame(spark, rows, partitions=None):
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(rows)], "rid bigint, a double, b double")
    return df.repartition(partitions) if partitions else df


def planted(seed=7):
    rng = np.random.default_rng(seed)
    normal = [(25 + rng.normal(0, 0.5), 25 + rng.normal(0, 0.5)) for _ in range(1000)]
    outliers = [(350 + rng.normal(0, 1), 350 + rng.normal(0, 1)) for _ in range(5)]
    return normal + outliers


def test_average_path_length():
    assert list(average_path_length([1, 2, 3, 256])) == pytest.approx([0, 1, 1.207392, 10.244771], abs=1e-6)


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    sc = fit_scaler(df, FEATS)
    assert sc["mean"] == pytest.approx([2.0, 5.0])
    assert sc["scale"] == pytest.approx([math.sqrt(2 / 3), 1.0])
    z = standardize(df, sc).select("z_b").collect()
    assert {r[0] for r in z} == {0.0}


def test_feature_drift(spark):
    scaler = {"features": ["a", "b"], "mean": [10.0, 1.0], "scale": [2.0, 1.0]}
    rows = spark.createDataFrame([(12.0, 1.0), (16.0, 1.0)], "a double, b double")
    assert [tuple(r) for r in feature_drift(rows, scaler).orderBy("position").collect()] == [
        ("a", 1, 10.0, 2.0, 2, 14.0, 2.0, 2.0, 1.0),
        ("b", 2, 1.0, 1.0, 2, 1.0, 0.0, 0.0, 0.0),
    ]
    none = feature_drift(rows.where("a < 0"), scaler).orderBy("position").collect()
    assert [tuple(r)[4:] for r in none] == [(0, None, None, None, None)] * 2


def test_empty_training_set_is_rejected(spark):
    with pytest.raises(EmptyTrainingData):
        fit_forest(frame(spark, []), features=FEATS, ids=["rid"])


def test_non_finite_training_set_is_rejected(spark):
    with pytest.raises(EmptyTrainingData):
        fit_forest(frame(spark, [(1.0, float("inf")), (2.0, 3.0)]), features=FEATS, ids=["rid"])


def test_identical_rows_give_half_and_no_alerts(spark):
    df = frame(spark, [(3.0, 4.0)] * 500)
    model = fit_forest(df, features=FEATS, ids=["rid"])
    assert model.offset == pytest.approx(-0.5)
    scored = model.transform(df, cols=FEATS)
    assert scored.filter("is_ml_anomaly").count() == 0
    assert (model.nodes["feature"].isna()).all()


def test_single_row(spark):
    df = frame(spark, [(1.0, 2.0)])
    model = fit_forest(df, features=FEATS, ids=["rid"])
    assert model.max_samples == 1 and model.offset == pytest.approx(-0.5)


def test_planted_outliers_are_flagged(spark):
    df = frame(spark, planted())
    model = fit_forest(df, features=FEATS, ids=["rid"])
    flagged = {r["rid"] for r in model.transform(df, cols=FEATS).filter("is_ml_anomaly").collect()}
    assert set(range(1000, 1005)) <= flagged
    n = 1005
    assert len(flagged) <= math.ceil(0.05 * (n - 1))


def test_flag_count_follows_contamination(spark):
    df = frame(spark, planted(3))
    model = fit_forest(df, features=FEATS, ids=["rid"])
    raw = model.transform(df, cols=FEATS)
    scores = np.sort([r["anomaly_score"] for r in raw.collect()])
    assert scores[50] < 0 <= scores[51] or scores[50] == scores[51]  # 5 % of 1,004 steps between scores is 50.2
    assert raw.filter("is_ml_anomaly").count() == (scores < 0).sum() <= 51


def test_partitioning_does_not_change_scores(spark):
    rows = planted(11)
    one = fit_forest(frame(spark, rows, 1), features=FEATS, ids=["rid"])
    seven = fit_forest(frame(spark, rows, 7), features=FEATS, ids=["rid"])
    a = {r["rid"]: r["anomaly_score"] for r in one.transform(frame(spark, rows), cols=FEATS).collect()}
    b = {r["rid"]: r["anomaly_score"] for r in seven.transform(frame(spark, rows, 5), cols=FEATS).collect()}
    assert a.keys() == b.keys()
    assert max(abs(a[k] - b[k]) for k in a) < 1e-9


def test_save_and_load(spark, tmp):
    df = frame(spark, planted(5))
    model = fit_forest(df, features=FEATS, ids=["rid"])
    model.save(spark, f"{tmp}/model")
    again = IsolationForestModel.load(spark, f"{tmp}/model")
    assert again.info() == model.info()
    a = model.transform(df, cols=FEATS).select("rid", "anomaly_score").collect()
    b = again.transform(df, cols=FEATS).select("rid", "anomaly_score").collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("copies", [1, 3])
def test_every_tree_draws_the_lowest_places(spark, copies):
    rows = frame(spark, planted(1), 3)
    for _ in range(copies - 1):
        rows = rows.union(frame(spark, planted(1), 2))
    drawn = tree_samples(rows, FEATS, ["rid"], n_trees=5, psi=20, seed=1).toPandas()
    every = tree_samples(rows, FEATS, ["rid"], n_trees=5, psi=1000, seed=1).toPandas()
    assert len(every) == 5 * 1005 and set(every["copies"]) == {copies} and len(drawn) < 5 * 200
    for tree in range(5):
        sample, whole = (draw(t[t["tree_id"] == tree], 20) for t in (drawn, every))
        assert len(sample) == 20 and sample["place"].tolist() == whole["place"].tolist() == sorted(set(whole["place"]))


def test_copies_are_drawn_last():
    rows = pd.DataFrame({"tree_id": 0, "place": [3, 1, 2], "f0": [3.0, 1.0, 2.0], "copies": [10**9, 1, 2]})
    assert draw(rows, 2)["f0"].tolist() == [1, 2]
    assert draw(rows, 6)["f0"].tolist() == [1, 2, 3, 2, 3, 3]


def test_causes_of_alerts(spark):
    rows = [(25.0 + i % 7 / 10, 25.0 + i % 5 / 10) for i in range(600)] + [(300.0, 25.2), (25.2, -300.0), (300.0, 25.2)]
    df = frame(spark, rows)
    model = fit_forest(df, features=FEATS, ids=["rid"])
    alerts = model.transform(df).where("is_ml_anomaly")
    found = {r["rid"]: r for r in alert_causes(alerts, model).collect()}
    assert len(found) == alerts.count() and {600, 601, 602} <= found.keys()
    means = dict(zip(FEATS, model.scaler_mean))
    assert [(found[i]["cause"], found[i]["cause_value"]) for i in (600, 601, 602)] == [("a", 300), ("b", -300), ("a", 300)]
    for row in found.values():
        if row["cause"] is None:
            assert row["usual_value"] is None and row["score_without_cause"] is None
        else:
            assert row["score_without_cause"] > row["anomaly_score"] and row["usual_value"] == means[row["cause"]]


@pytest.mark.parametrize("q", [0.0, 0.05, 0.5, 0.97, 1.0])
def test_exact_quantile_matches_numpy(spark, q):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.uniform(-1, 0, 400), [0.0, -0.0, 1e-310, -1e300]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    assert exact_quantile(df, "v", q) == pytest.approx(float(np.quantile(values, q)), abs=1e-12)


def test_exact_quantile_of_odd_columns(spark):
    inf = float("inf")

    def quantile(values, q):
        return exact_quantile(spark.createDataFrame([(v,) for v in values], "v double"), "v", q)

    assert quantile([], 0.5) is None and quantile([None], 0.5) is None and quantile([7.5], 0.3) == 7.5
    assert quantile([inf, -inf, 1.0], 0.5) == 1 and quantile([inf, inf, -inf], 0.75) == inf and quantile([-inf, 1.0], 0.5) == -inf
    assert math.isnan(quantile([1.0, float("nan")], 1.0)) and quantile([1.0, float("nan")], 0.0) == 1


@pytest.mark.parametrize("depth", [0, 1, 2, 5])
def test_scores_are_those_of_a_plain_walk(depth):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 3))
    nodes = [node for tree in range(9) for node in grow_tree(x[tree * 20:tree * 20 + 32], tree, 1, depth)]
    x[3, 1], x[4, 2] = np.nan, np.inf
    model = IsolationForestModel(list("abc"), [0.0] * 3, [1.0] * 3, pd.DataFrame(nodes, columns=[f.name for f in NODE_SCHEMA.fields]), 9, 32, 300)
    feat, thr, leaf, max_depth = model.arrays()

    def length(row, tree, node=1):
        f = feat[tree, node]
        return leaf[tree, node] if f < 0 else length(row, tree, 2 * node + int(row[f] > thr[tree, node]))

    want = [-np.power(2.0, -(sum(length(row, tree) for tree in range(9)) / 9) / 5.0) for row in x]
    assert score_matrix(x, feat, thr, leaf, max_depth, 5.0).tolist() == pytest.approx(want, rel=1e-14)
