"""Property: window assignment and event-time flooring follow integer
arithmetic for generated device times (made up for the test) on and around
window boundaries, including times before 1970."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motionlake.operators import metrics, readings
from motionlake.schema import TOPIC_RECORD_SCHEMA
from tests import brute

ARRIVAL = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
WIDTH_NS = 10_000_000_000
near_boundary = st.tuples(st.integers(-5, 5), st.sampled_from([-1001, -1000, -999, -1, 0, 1, 999, 1000])).map(
    lambda t: t[0] * WIDTH_NS + t[1]
)
anywhere = st.integers(-(10**12), 10**12)
reading = st.fixed_dictionaries(
    {
        "name": st.sampled_from(["a", "b"]),
        "time": st.one_of(near_boundary, anywhere),
        "values": st.fixed_dictionaries({"x": st.integers(-8, 8).map(lambda k: k / 4)}),
    }
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(reading, min_size=1, max_size=5), min_size=1, max_size=20))
def test_windows_follow_integer_arithmetic(spark, messages):
    values = [json.dumps({"sensors": m}).encode() for m in messages]
    rows = [(None, v, "logs", 0, i, ARRIVAL, 0) for i, v in enumerate(values)]
    recs = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    expected = brute.window_means(
        brute.readings([{"topic": "logs", "partition": 0, "offset": i, "value": v, "timestamp": ARRIVAL}
                        for i, v in enumerate(values)])
    )
    got = {}
    for r in metrics.windowed_sensor_avg(readings.readings(recs)).collect():
        # Collected timestamps are naive local times; .timestamp() reads them back.
        start = round(r.startdate.timestamp() * 1_000_000)
        assert round(r.enddate.timestamp() * 1_000_000) - start == 10_000_000
        got[(start, r.sensor_name)] = r.avg_x_value
    assert got == {k: v[1][0] for k, v in expected.items()}
