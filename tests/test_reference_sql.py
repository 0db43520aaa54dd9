"""Every job with reference SQL returns what the SQL returns, at scale 0.01."""

import pytest

from heatwise.plans import jobs
from heatwise.plans.reference_sql import QUERIES
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, QUERIES[name])
