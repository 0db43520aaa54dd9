"""Jobs that fit the detector and score the same readings compute the features once."""

import pytest

from heatwise.plans import jobs


@pytest.mark.parametrize("job", ["forest_score_job", "anomaly_rate"])
def test_features_are_computed_once(spark, sf0001, monkeypatch, job):
    calls, features = [], jobs.feature_matrix
    monkeypatch.setattr(jobs, "feature_matrix", lambda *args: calls.append(args) or features(*args))
    assert getattr(jobs, job)(spark, sf0001).count() > 0
    assert len(calls) == 1
