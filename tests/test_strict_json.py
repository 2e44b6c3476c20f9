"""Texts that are nearly JSON, or hold values of the wrong kind. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from motionlake.operators import ingest, readings
from motionlake.plans import upload_queries
from motionlake.schema import RAW_UPLOAD_SCHEMA, REVISION_COLUMNS, TOPIC_RECORD_SCHEMA
from motionlake.sources import metric_store

NOW = dt.datetime(2026, 3, 2, 12)
NOT_JSON = ['{"a":1} junk', '{"a":1}{"b":2}', "{'a':1}", '{"a":1},2', "", "   ", '{"a":']


def _uploads(spark, bodies, endpoint="/logs"):
    return spark.createDataFrame([(i, NOW, endpoint, body) for i, body in enumerate(bodies)], RAW_UPLOAD_SCHEMA)


def _records(spark, texts):
    rows = [(None, text.encode(), "logs", 0, i, NOW, 0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_bodies_with_more_than_one_value_are_refused(spark):
    good = ['{"a":1}', ' {"payload":[]} \n']
    found = {r.upload_id: r.reject_reason for r in ingest.validate_messages(_uploads(spark, NOT_JSON + good)).collect()}
    assert found == {**dict.fromkeys(range(len(NOT_JSON)), "invalid_json"), len(NOT_JSON): None, len(NOT_JSON) + 1: None}
    relayed = ingest.raw_relay(_uploads(spark, [*NOT_JSON, "null", "17", '{"a": [1, null]}'])).collect()
    assert sorted(r.value for r in relayed) == ["17", "null", '{"a":[1,null]}']


def test_null_readings_count_and_null_channels_spoil_their_map(spark):
    texts = ['{"sensors":[null,{"name":"a","values":{"x":null,"y":1}},{"name":"b","values":{}}]}', '{"sensors":[1]}']
    records = _records(spark, texts)
    assert [r.sensor_count for r in readings.parse_messages(records).orderBy("offset").collect()] == [3, None]
    rows = readings.project_readings(readings.explode_readings(readings.parsed_records(records))).orderBy("position").collect()
    assert [(r.sensor_name, r.channel_count) for r in rows] == [(None, None), ("a", None), ("b", 0)]


@pytest.mark.parametrize("job", ["raw_relay", "relay_uploads"])
def test_relay_without_uploads_is_empty(spark, tmp_path, job):
    bodies = ["{'a':1}"] if job == "raw_relay" else ['{"a":1}']
    _uploads(spark, bodies).write.parquet(str(tmp_path / "raw_uploads.parquet"))
    assert getattr(upload_queries, job)(spark, str(tmp_path)).count() == 0


def test_building_an_upload_query_runs_no_job(spark, sf0001):
    tracker, group = spark.sparkContext.statusTracker(), "building"
    spark.sparkContext.setJobGroup(group, group)
    try:
        upload_queries.receive_timestamp(spark, sf0001)
        # Reading a Parquet footer for the schema is the only job.
        assert len(tracker.getJobIdsForGroup(group)) <= 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_merge_reads_only_touched_days(spark, tmp_path):
    path = str(tmp_path / "current")

    def batch(day: int, value: float, number: int):
        start = dt.datetime(2026, 3, day)
        row = (start, start + dt.timedelta(seconds=10), "a", *[value] * 10, number)
        return spark.createDataFrame([row], metric_store.REVISION_SCHEMA)

    for day, value, number in ((2, 1.0, 1), (3, 1.0, 2), (3, 2.0, 4), (3, 9.0, 3)):
        metric_store.merge_revisions(spark, batch(day, value, number), path)
    rows = metric_store.read_current(spark, path).orderBy("startdate").collect()
    assert [(r.startdate.day, r.avg_x_value, r.batch_id) for r in rows] == [(2, 1.0, 1), (3, 2.0, 4)]
    assert metric_store.read_current(spark, path).columns == list(REVISION_COLUMNS)


def test_values_hold_numbers_only_and_each_key_once(spark):
    values = ['{"x":"NaN","y":1}', '{"y":1,"x": "-Infinity"}', '{"x":1,"x":2}', '{"x":NaN}', '{"x":1}']
    texts = [f'{{"messageId":"NaN","sensors":[{{"name":"Infinity","time":1,"values":{v}}}]}}' for v in values]
    parsed = readings.parsed_records(_records(spark, texts))
    rows = readings.project_readings(readings.explode_readings(parsed)).orderBy("offset").collect()
    assert [r.channel_count for r in rows] == [None, None, 1, 1, 1]
    assert {(r.messageId, r.sensor_name) for r in rows} == {("NaN", "Infinity")}


def test_numbers_are_passed_on_as_they_were_written(spark):
    digits = "12345678901234567890" * 3
    kept = [
        f'{{"a":{digits}}}', '{"a":1.50}', '{"a":[NaN,-Infinity,Infinity]}', '{"a":1e3,"b":"1.50, 2.0 ,NaN","c":-0.0}',
        r'{"a":"\\\",1.50,","b":1772452800000000000.0}', "1.50", "NaN", digits, '{"a":0.1,"b":-7}', '[0.12345678901234567,1E+2,"x"]',
    ]
    refused = ['{"a":+Infinity}', '{"a":-NaN}', '{"a":01.50}', '{"a":INF}', '{"a":1.}', '{"a":+1}', "+Infinity"]
    uploads = _uploads(spark, kept + refused)
    assert {r.upload_id: r.value for r in ingest.raw_relay(uploads).collect()} == dict(enumerate(kept))
    reasons = {r.upload_id: r.reject_reason for r in ingest.validate_messages(_uploads(spark, [*refused, "0.0", "-0.00 ", "0e5", "1.50", "NaN"])).collect()}
    assert list(dict(sorted(reasons.items())).values()) == ["invalid_json"] * len(refused) + ["empty"] * 3 + ["not_object"] * 2


def test_long_bodies_with_such_numbers(spark):
    body = '{"a":[' + ",".join(['{"t":"a\\"b","x":1.0}'] * 100_000) + "]}"
    assert [r.value for r in ingest.raw_relay(_uploads(spark, [body])).collect()] == [body]


def test_ids_and_times_keep_their_literal_text(spark):
    body = '{"messageId":1.50,"sessionId":' + "7" * 50 + ',"deviceId":NaN,"payload":[{"name":"a","time":1772452800000000000.0,"values":{"timestamp":1.50,"x":NaN}}]}'
    value = ingest.ingest_uploads(_uploads(spark, [body])).first().value
    rows = readings.readings(_records(spark, [value])).collect()
    assert [(r.messageId, r.sessionId, r.sensor_name, r.sensor_time, str(r.x_value)) for r in rows] == [("1.50", "7" * 50, "a", None, "nan")]
    parsed = readings.parse_messages(_records(spark, ['{"deviceId": 2.0 ,"sensors":[{"values":{"timestamp":1.50}}],"timestamp":1E5}'])).first()
    assert (parsed.deviceId, parsed.timestamp, parsed.sensor_count) == ("2.0", "1E5", 1)
