"""Property: cut histories give exactly the window's features on random readings, whatever the
size of the parts, including null sensors, null times and repeats."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from heatwise.operators.features import rolling_features

T0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)

reading = st.tuples(
    st.integers(1, 40),                                   # record id (repeats allowed)
    st.sampled_from(["A", "B", "a", "A ", None]),         # sensor ids, with variants and null
    st.one_of(st.none(), st.integers(0, 600)),            # minutes after the start, or no time
    st.floats(0.5, 399.5, allow_nan=False).map(lambda v: round(v, 2)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=1, max_size=80), part_rows=st.sampled_from([1, 2, 3, 5, 20]))
def test_cut_histories_match_window(spark, rows, part_rows):
    data = [(rid, s, None if m is None or rid % 3 == 0 else T0 + dt.timedelta(minutes=m), t)
            for rid, s, m, t in rows]
    df = spark.createDataFrame(data, "record_id bigint, sensor_id string, event_time timestamp, temperature double")
    cols = ["record_id", "sensor_id", "event_time", "temperature", "prev_temp", "temp_change", "moving_avg_temp",
            "max_recent_temp", "min_recent_temp"]
    plain = sorted(rolling_features(df, part_rows=None).select(cols).collect(), key=repr)
    cut = sorted(rolling_features(df, part_rows=part_rows).select(cols).collect(), key=repr)
    assert plain == cut
