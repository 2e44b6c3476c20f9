"""Property: session gaps found through (session, minute) buckets equal the
gaps of the sorted distinct times, for generated sessions (made up for the
test) with times on and around bucket edges and repeated instants."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motionlake.operators import activity

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
T0 = 1_772_409_600_000_000  # 2026-03-02 00:00:00 UTC in microseconds

instant = st.one_of(
    st.integers(0, 600_000_000),
    st.integers(0, 10).map(lambda m: m * 60_000_000),
    st.integers(0, 10).map(lambda m: m * 60_000_000 - 1),
    st.integers(0, 10).map(lambda m: m * 60_000_000 + 5_000_001),
)
session = st.tuples(st.sampled_from(["s1", "s2", "s3"]), instant)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(session, min_size=1, max_size=60), st.integers(1, 120))
def test_bucketed_gaps_equal_sorted_gaps(spark, points, bucket_seconds):
    rows = [(s, EPOCH + dt.timedelta(microseconds=T0 + us)) for s, us in points]
    flat = spark.createDataFrame(rows, "sessionId string, sensor_timestamp timestamp")
    # Collected timestamps are naive local times; .timestamp() reads them back.
    got = {
        (r.sessionId, round(r.gap_start.timestamp() * 1_000_000))
        for r in activity.session_gaps(flat, 5.0, bucket_seconds).collect()
    }
    expected = set()
    for s in {p[0] for p in points}:
        times = sorted({T0 + us for name, us in points if name == s})
        expected |= {(s, a) for a, b in zip(times, times[1:]) if b - a > 5_000_000}
    assert got == expected
