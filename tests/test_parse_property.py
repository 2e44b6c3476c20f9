"""Property: generated topic messages (made up for the test, with odd field
types) parse and flatten exactly as the plain-Python statement of the fixed
schema says."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motionlake.operators import readings
from motionlake.schema import TOPIC_RECORD_SCHEMA
from tests import brute

ARRIVAL = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
text = st.text(alphabet="abXx yz", max_size=4)
number = st.one_of(st.integers(-100, 100), st.integers(-64, 64).map(lambda k: k / 8))
ident = st.one_of(st.none(), st.booleans(), st.integers(0, 10**6), text)
time = st.one_of(
    st.none(), st.integers(0, 2**63 + 5), number.map(lambda v: v + 0.5), st.integers(0, 10**9).map(str), st.booleans()
)
channel_values = st.dictionaries(
    st.sampled_from(["x", "y", "z", "X", "yaw", "qw", "level"]),
    st.one_of(number, number, number, text, st.booleans(), st.none()),
    max_size=4,
)
reading = st.fixed_dictionaries(
    {},
    optional={
        "name": st.one_of(text, st.integers(0, 9), st.none()),
        "time": time,
        "values": st.one_of(channel_values, channel_values, st.lists(number, max_size=2), text, st.none()),
        "accuracy": st.one_of(number, text, st.none()),
    },
)
sensors = st.one_of(
    st.lists(reading, max_size=4),
    st.lists(st.one_of(reading, number), min_size=1, max_size=3),
    reading,
    number,
    st.none(),
)
message = st.fixed_dictionaries(
    {},
    optional={"messageId": ident, "sessionId": ident, "deviceId": ident, "timestamp": ident, "sensors": sensors},
)
document = st.one_of(message, message, message, st.lists(message, max_size=1), number)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(document, min_size=10, max_size=40))
def test_parse_and_flatten_follow_the_fixed_schema(spark, docs):
    values = [json.dumps(d).encode() for d in docs]
    rows = [(None, v, "logs", 0, i, ARRIVAL, 0) for i, v in enumerate(values)]
    recs = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    parsed = {r.offset: r for r in readings.parse_messages(recs).collect()}
    for i, v in enumerate(values):
        m = brute.parse(v.decode())
        p = parsed[i]
        assert (p.messageId, p.sessionId, p.deviceId, p.timestamp) == (
            m["messageId"], m["sessionId"], m["deviceId"], m["timestamp"]
        )
        assert p.sensor_count == (None if m["sensors"] is None else len(m["sensors"]))
    expected = {
        (r["offset"], r["position"]): r
        for r in brute.readings([{"topic": "logs", "partition": 0, "offset": i, "value": v, "timestamp": ARRIVAL}
                                 for i, v in enumerate(values)])
    }
    got = {(r.offset, r.position): r for r in readings.readings(recs).collect()}
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        assert (g.sensor_name, g.sensor_time) == (e["sensor_name"], e["sensor_time"])
        assert (g.x_value, g.y_value, g.z_value, g.yaw, g.qw) == (e["x"], e["y"], e["z"], e["yaw"], e["qw"])
