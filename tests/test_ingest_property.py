"""Property: for generated bodies (made up for the test: random JSON values
with random spacing, odd payloads and broken text), validation gives the
reason the upload service's JSON rules give."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from motionlake.operators import ingest
from tests import brute

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-3, 3),
    st.sampled_from([0.0, -0.0, 1.5, 1e-3]),
    st.text(alphabet=" ab\"\\{}[]0", max_size=3),
)
values = st.recursive(
    scalars,
    lambda inner: st.one_of(
        st.lists(inner, max_size=3),
        st.dictionaries(st.sampled_from(["payload", "name", "Payload", "x"]), inner, max_size=3),
    ),
    max_leaves=6,
)
payloads = st.one_of(
    values,
    st.lists(st.dictionaries(st.sampled_from(["name", "time", "values", "accuracy"]), scalars, max_size=3), max_size=3),
)
objects = st.builds(lambda extra, p, has: {**extra, **({"payload": p} if has else {})},
                    st.dictionaries(st.sampled_from(["messageId", "deviceId", "k"]), scalars, max_size=2),
                    payloads, st.booleans())
documents = st.one_of(values, objects)
spacing = st.sampled_from([None, 0, 2])
padding = st.sampled_from(["", " ", "\n", "\t \r\n"])


@st.composite
def bodies(draw):
    doc = draw(documents)
    text = json.dumps(doc, indent=draw(spacing))
    if draw(st.integers(0, 9)) == 0:
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    return draw(padding) + text + draw(padding)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bodies(), min_size=20, max_size=60))
def test_validation_matches_the_service_rules(spark, generated):
    rows = [(i, dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), "/logs", b) for i, b in enumerate(generated)]
    df = spark.createDataFrame(rows, "upload_id long, received_at timestamp, endpoint string, body string")
    got = {r.upload_id: r.reject_reason for r in ingest.validate_messages(df).collect()}
    assert got == {i: brute.reject_reason(b) for i, b in enumerate(generated)}


readings_ = st.lists(
    st.dictionaries(st.sampled_from(["name", "time", "values", "accuracy", "junk"]), values, max_size=4),
    max_size=4,
)
accepted = st.builds(
    lambda ids, rs: {**ids, "payload": rs},
    st.dictionaries(st.sampled_from(["messageId", "sessionId", "deviceId", "other"]), values, max_size=4),
    readings_,
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(accepted, min_size=10, max_size=40), spacing)
def test_normalised_messages_match_the_service_rules(spark, docs, indent):
    received = dt.datetime(2026, 3, 2, 4, 5, 6, 789000, tzinfo=dt.timezone.utc)
    generated = [json.dumps(d, indent=indent) for d in docs]
    rows = [(i, received, "/logs", b) for i, b in enumerate(generated)]
    df = spark.createDataFrame(rows, "upload_id long, received_at timestamp, endpoint string, body string")
    got = {r.upload_id: r for r in ingest.ingest_uploads(df).collect()}
    for i, body in enumerate(generated):
        assert got[i].reject_reason is None
        assert json.loads(got[i].value) == brute.normalized(body, "2026-03-02T04:05:06.789000")
