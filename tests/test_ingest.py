"""Ingest queries against the upload service's rules, on landed uploads and
on small hand-made bodies."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from motionlake.operators import ingest
from motionlake.plans import upload_queries as uq
from tests import brute

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def uploads(sf001):
    return pq.read_table(os.path.join(sf001, "raw_uploads.parquet")).to_pylist()


def _iso(ts: dt.datetime) -> str:
    return ts.astimezone(UTC).replace(tzinfo=None).isoformat()


def test_validate_messages_matches_service_rules(spark, sf001, uploads):
    expected = {u["upload_id"]: brute.reject_reason(u["body"]) for u in uploads}
    got = {r.upload_id: r.reject_reason for r in uq.validate_messages(spark, sf001).collect()}
    assert got == expected


def test_ingest_uploads_value_parses_to_normalised_message(spark, sf001, uploads):
    logs = {u["upload_id"]: u for u in uploads if u["endpoint"] == "/logs"}
    got = {r.upload_id: r for r in uq.ingest_uploads(spark, sf001).collect()}
    assert set(got) == set(logs)
    for uid, u in logs.items():
        reason = brute.reject_reason(u["body"])
        assert got[uid].reject_reason == reason
        if reason is None:
            assert json.loads(got[uid].value) == brute.normalized(u["body"], _iso(u["received_at"]))
        else:
            assert got[uid].value is None


def test_relay_and_reason_counts(spark, sf001, uploads):
    relayed = {r.upload_id: r for r in uq.relay_uploads(spark, sf001).collect()}
    for u in uploads:
        if u["endpoint"] != "/sensor_data":
            continue
        ok = brute.reject_reason(u["body"]) != "invalid_json"
        assert relayed[u["upload_id"]].accepted == ok
        if ok:
            assert json.loads(relayed[u["upload_id"]].value) == json.loads(u["body"])
    counts = {(r.endpoint, r.reject_reason): r.uploads for r in uq.reject_reason_counts(spark, sf001).collect()}
    assert sum(counts.values()) == len({u["upload_id"] for u in uploads})


def test_normalize_readings_keeps_every_element(spark, sf001, uploads):
    got = uq.normalize_readings(spark, sf001).collect()
    by_upload = {}
    for r in got:
        by_upload.setdefault(r.upload_id, []).append(r)
    for u in uploads:
        if u["endpoint"] != "/logs" or brute.reject_reason(u["body"]) is not None:
            continue
        payload = json.loads(u["body"]).get("payload") or []
        rows = sorted(by_upload.get(u["upload_id"], []), key=lambda r: r.position)
        assert len(rows) == len(payload)
        for r, e in zip(rows, payload):
            assert json.loads(r.name) == e.get("name")
            assert json.loads(r.values) == e.get("values")
            assert r.has_accuracy == ("accuracy" in e)


def test_uploads_to_metrics_equals_metrics_of_accepted_messages(spark, sf001, uploads):
    seen, records = set(), []
    for u in uploads:
        if u["endpoint"] != "/logs" or u["upload_id"] in seen or brute.reject_reason(u["body"]) is not None:
            continue
        seen.add(u["upload_id"])
        msg = brute.normalized(u["body"], _iso(u["received_at"]))
        records.append({"topic": "logs", "partition": 0, "offset": u["upload_id"], "timestamp": u["received_at"],
                        "value": json.dumps(msg).encode()})
    expected = brute.window_means(brute.readings(records))
    got = uq.uploads_to_metrics(spark, sf001).collect()
    assert len(got) == len(expected)
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    cols = ("avg_x_value", "avg_y_value", "avg_z_value", "avg_yaw", "avg_pitch", "avg_roll",
            "avg_qw", "avg_qx", "avg_qy", "avg_qz")
    for r in got:
        start = r.startdate if r.startdate.tzinfo else r.startdate.replace(tzinfo=UTC)
        us = (start - epoch) // dt.timedelta(microseconds=1)
        _, means = expected[(us, r.sensor_name)]
        assert all(brute.close(getattr(r, c), m) for c, m in zip(cols, means))


# Bodies below are made up for the test: one per validation rule, plus odd
# shapes that must pass.
BODIES = [
    ("not json", "invalid_json"),
    ("", "invalid_json"),
    ('{"a": ', "invalid_json"),
    ("{}", "empty"),
    ("[]", "empty"),
    ("null", "empty"),
    ("false", "empty"),
    ("0", "empty"),
    ("0.0", "empty"),
    ('""', "empty"),
    ("[{}]", "not_object"),
    ("3", "not_object"),
    ("true", "not_object"),
    ('"text"', "not_object"),
    ('{"payload": null}', "bad_payload"),
    ('{"payload": 5}', "bad_payload"),
    ('{"payload": true}', "bad_payload"),
    ('{"payload": "abc"}', "bad_payload"),
    ('{"payload": {"name": "x"}}', "bad_payload"),
    ('{"payload": [{"name": "x"}, 1]}', "bad_payload"),
    ('{"payload": [null]}', "bad_payload"),
    ('{"messageId": 1}', None),
    ('{"payload": []}', None),
    ('{"payload": ""}', None),
    ('{"payload": {}}', None),
    ('  {"payload": [{"name": "a"}], "extra": 1}  ', None),
    ('{"payload": [{"name": "a"}], "payload": []}', None),
    ('{"messageId": 7, "payload": [{"name": "g", "time": 1, "values": {"x": NaN}}]}', None),
    ("{ }", "empty"),
    ("[\n]", "empty"),
    (" \n false ", "empty"),
    ("-0.0", "empty"),
    ("0e5", "empty"),
    ('" "', "not_object"),
    ('"0"', "not_object"),
    ("NaN", "not_object"),
    ("[0]", "not_object"),
    ('[{"payload": []}]', "not_object"),
    ('{"payload": " "}', "bad_payload"),
    ('{"payload": 0}', "bad_payload"),
    ('{"payload": false}', "bad_payload"),
    ('{"payload": [[]]}', "bad_payload"),
    ('{"payload": [{}]}', None),
    ('{"Payload": 5}', None),
    ('\t{"payload": { }}', None),
]


def test_reject_reasons_of_hand_made_bodies(spark):
    rows = [(i, dt.datetime(2026, 3, 2, tzinfo=UTC), "/logs", b) for i, (b, _) in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "upload_id long, received_at timestamp, endpoint string, body string")
    got = {r.upload_id: r.reject_reason for r in ingest.validate_messages(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(BODIES)}
    assert all(brute.reject_reason(b) == reason for b, reason in BODIES)


def test_normalised_message_shape(spark):
    body = ('{"messageId": 17, "deviceId": null, "junk": 1, "payload": ['
            '{"name": "m", "time": 5, "values": {"x": "text"}, "accuracy": null, "k": 2},'
            '{"time": 6}]}')
    received = dt.datetime(2026, 3, 2, 1, 2, 3, tzinfo=UTC)
    df = spark.createDataFrame([(1, received, "/logs", body)], "upload_id long, received_at timestamp, endpoint string, body string")
    value = json.loads(ingest.ingest_uploads(df).collect()[0].value)
    assert value == {
        "messageId": 17,
        "sessionId": None,
        "deviceId": None,
        "timestamp": "2026-03-02T01:02:03",
        "sensors": [
            {"name": "m", "time": 5, "values": {"x": "text"}, "accuracy": None},
            {"name": None, "time": 6, "values": None},
        ],
    }


def test_normalize_envelope(spark, sf001, uploads):
    got = {r.upload_id: r for r in uq.normalize_envelope(spark, sf001).collect()}
    for u in uploads:
        if u["endpoint"] != "/logs" or brute.reject_reason(u["body"]) is not None:
            assert u["upload_id"] not in got or brute.reject_reason(u["body"]) is None
            continue
        v = json.loads(u["body"])
        g = got[u["upload_id"]]
        for k in ("messageId", "sessionId", "deviceId"):
            assert json.loads(getattr(g, k)) == v.get(k)
        assert g.timestamp == _iso(u["received_at"])
        assert g.reading_count == len(v.get("payload") or [])


def test_batch_ingest_quarantines_refusals_and_publishes_accepted(spark, uploads):
    from motionlake.sources import topic
    from motionlake.sources.ingest_outputs import IngestSink, read_outcomes
    from motionlake import session as ml_session

    rows = [(i, dt.datetime(2026, 3, 2, tzinfo=UTC), "/logs", b) for i, (b, _) in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "upload_id long, received_at timestamp, endpoint string, body string")
    sink = IngestSink(
        spark,
        ml_session.new_work_dir(spark, "t-log"),
        ml_session.new_work_dir(spark, "t-quarantine"),
        topic_path=ml_session.new_work_dir(spark, "t-topic"),
    )
    sink(ingest.ingest_outcomes(df), 0)
    sink(ingest.ingest_outcomes(df), 0)
    log = read_outcomes(spark, sink.outcome_path).collect()
    assert len(log) == len(BODIES)
    quarantined = spark.read.parquet(sink.quarantine_path).collect()
    assert {(r.upload_id, r.reject_reason) for r in quarantined} == {
        (i, reason) for i, (_, reason) in enumerate(BODIES) if reason is not None
    }
    assert all(r.body == BODIES[r.upload_id][0] for r in quarantined)
    published = topic.file_topic_source(spark, sink.topic_path).collect()
    accepted = sum(1 for _, reason in BODIES if reason is None)
    # The repeated call for batch 0 published nothing again.
    assert len(published) == accepted
    assert len({(r.partition, r.offset) for r in published}) == len(published)
