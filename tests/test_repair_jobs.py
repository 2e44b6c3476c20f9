"""Jobs that repair what ingest lost: uploads missing from the topic and
messages relayed in a form that the metric job cannot read."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from motionlake import session as ml_session
from motionlake.operators import metrics, readings, serving
from motionlake.plans import store_queries, upload_queries
from motionlake.schema import AVG_COLUMNS, TOPIC_RECORD_SCHEMA
from motionlake.sources import metric_store, topic
from motionlake.sources.metric_store import JdbcMetricTable
from tests import brute

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _us(ts: dt.datetime) -> int:
    return round((ts if ts.tzinfo else ts.replace(tzinfo=UTC)).timestamp() * 1_000_000)


def _identity(text: str | None) -> tuple:
    message = brute.parse(text)
    return tuple(message[name] for name in ("messageId", "sessionId", "deviceId", "timestamp"))


def _named_as_read(record: dict) -> dict | None:
    """A relayed record with ``payload`` renamed to ``sensors``, else None."""
    try:
        message = json.loads(brute.decode(record["value"]) or "")
    except ValueError:
        return None
    if not isinstance(message, dict) or message.get("sensors") is not None or "payload" not in message:
        return None
    return {**record, "value": json.dumps({**message, "sensors": message["payload"]}).encode()}


def test_lost_uploads_are_published_once(spark, sf001):
    arrived = {_identity(brute.decode(r["value"])) for r in _rows(sf001, "topic_records") if r["topic"] == "logs"}
    expected = {}
    for upload in _rows(sf001, "raw_uploads"):
        if upload["endpoint"] == "/logs" and brute.reject_reason(upload["body"]) is None:
            received = upload["received_at"].astimezone(UTC).replace(tzinfo=None).isoformat()
            message = brute.normalized(upload["body"], received)
            if _identity(json.dumps(message)) not in arrived:
                expected[upload["upload_id"]] = message
    path = ml_session.new_work_dir(spark, "republished-test")
    lost = upload_queries.republish_lost_uploads(spark, sf001, path).collect()
    assert {r.upload_id: json.loads(r.value) for r in lost} == expected
    assert len(lost) == len(expected)
    published = topic.file_topic_source(spark, path).select("key", "value").collect()
    assert sorted(bytes(r.value).decode() for r in published) == sorted(r.value for r in lost)
    assert upload_queries.republish_lost_uploads(spark, sf001, path).count() == 0
    assert topic.file_topic_source(spark, path).count() == len(lost)


def test_relayed_readings_correct_their_windows(spark, sf001):
    records = [r for r in _rows(sf001, "topic_records") if r["topic"] == "logs"]
    renamed = [_named_as_read(r) for r in records]
    recovered = brute.window_means(brute.readings([r for r in renamed if r]))
    everything = brute.window_means(brute.readings([new or old for new, old in zip(renamed, records)]))
    path = ml_session.new_work_dir(spark, "backfill-test")
    got = {(_us(r.startdate), r.sensor_name): r for r in store_queries.backfill_relayed_readings(spark, sf001, path).collect()}
    assert {key: r.recovered for key, r in got.items()} == {key: n for key, (n, _) in recovered.items()}
    for key, row in got.items():
        assert all(brute.close(row[c], mean) for c, mean in zip(AVG_COLUMNS, everything[key][1]))
    for _ in range(2):
        served = serving.latest_revisions(metric_store.ParquetChangelog(path).scan(spark)).collect()
        assert len(served) == len(everything)
        for row in served:
            means = everything[_us(row.startdate), row.sensor_name][1]
            assert all(brute.close(row[c], mean) for c, mean in zip(AVG_COLUMNS, means))
        store_queries.backfill_relayed_readings(spark, sf001, path)


DEVICE = "d1c0ffee-7a11-4e5b-9c2d-00000000a11c"


def test_erasing_a_device_leaves_all_other_rows(spark, sf001):
    uploads, records = _rows(sf001, "raw_uploads"), _rows(sf001, "topic_records")
    rows = [(("raw_uploads", u["upload_id"], None, None, None), u["body"]) for u in uploads]
    rows += [(("topic_records", None, r["topic"], r["partition"], r["offset"]), brute.decode(r["value"])) for r in records]
    owners = [(key, text or "", brute.parse(text)) for key, text in rows]
    sessions = {m["sessionId"] for _, _, m in owners if (m["deviceId"] or "").lower() == DEVICE} - {None}
    expected = {key for key, text, m in owners if DEVICE in text.lower() or (m["deviceId"] is None and m["sessionId"] in sessions)}
    out = ml_session.new_work_dir(spark, "erase-test")
    got = [tuple(row) for row in store_queries.erase_device_data(spark, sf001, DEVICE, out).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    assert expected
    kept = spark.read.parquet(os.path.join(out, "raw_uploads.parquet"))
    assert sorted(r.upload_id for r in kept.collect()) == sorted(key[1] for key, _ in rows if key[1] is not None and key not in expected)
    kept = spark.read.parquet(os.path.join(out, "topic_records.parquet"))
    assert sorted((r.topic, r.partition, r.offset) for r in kept.collect()) == sorted(
        key[2:] for key, _ in rows if key[0] == "topic_records" and key not in expected
    )
    assert store_queries.erase_device_data(spark, out, DEVICE).count() == 0


def test_only_missing_sensors_are_taken_from_the_payload(spark):
    # Made up for the test.
    payload = '"payload":[{"name":"a","time":1,"values":{"x":%d}}]'
    texts = [
        "{" + payload % 1 + "}",
        '{"sensors":null,' + payload % 2 + "}",
        '{"sensors":"lost",' + payload % 4 + "}",
        '{"sensors":[],' + payload % 8 + "}",
        '{"sensors":[{"name":"a","time":2,"values":{"x":6}}],' + payload % 16 + "}",
        '{"payload":[1]}',
        '{"payload":null}',
        "{" + payload % 32 + "} junk",
    ]
    rows = [(None, text.encode(), "logs", 0, i, NOW, 0) for i, text in enumerate([*texts])] + [(None, None, "logs", 0, 99, NOW, 0)]
    flat = readings.readings_with_relayed(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA))
    assert {(r.offset, r.relayed, r.x_value) for r in flat.collect()} == {(0, True, 1.0), (1, True, 2.0), (4, False, 6.0)}
    (window,) = metrics.backfilled_sensor_avg(flat).collect()
    assert (window.sensor_name, window.recovered, window.avg_x_value) == ("a", 2, 3.0)


def test_the_database_sorts_and_cuts_the_newest_rows():
    sql = JdbcMetricTable("jdbc:postgresql://db/metrics", table="m").latest_rows_query("driver's phone", 3)
    assert sql.startswith("SELECT startdate, ")
    assert sql.endswith("FROM m WHERE sensor_name = 'driver''s phone' ORDER BY enddate DESC, batch_id DESC LIMIT 3")
