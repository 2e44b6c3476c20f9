"""Values of single steps of the reading and ingest pipelines, against plain Python."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from motionlake.operators import ingest, readings
from motionlake.plans import topic_queries as tq
from motionlake.plans import upload_queries as uq
from tests import brute
from tests.test_topic_queries import _us

PLACE = ("partition", "offset", "position")


@pytest.fixture(scope="module")
def records(sf001):
    return pq.read_table(os.path.join(sf001, "topic_records.parquet")).to_pylist()


@pytest.fixture(scope="module")
def flat(records):
    return brute.readings(records)


def test_decoded_text(spark, sf001, records):
    got = Counter((r["partition"], r["offset"], r[-1]) for r in tq.decode_value(spark, sf001).collect())
    assert got == Counter((r["partition"], r["offset"], brute.decode(r["value"])) for r in records if r["topic"] == "logs")


def test_exploded_readings_repeat_the_ids(spark, sf001, flat):
    ids = (*PLACE, "sessionId", "deviceId")
    got = Counter(tuple(r[c] for c in ids) for r in tq.explode_readings(spark, sf001).collect())
    assert got == Counter(tuple(r[c] for c in ids) for r in flat)


def test_windows_start_at_whole_tens_of_seconds(spark, sf001, flat):
    got = Counter((*(r[c] for c in PLACE), _us(r.startdate), _us(r.enddate)) for r in tq.tumbling_window(spark, sf001).collect())
    width = 10_000_000
    timed = [r for r in flat if r["us"] is not None]
    assert got == Counter((*(r[c] for c in PLACE), r["us"] // width * width, r["us"] // width * width + width) for r in timed)


def test_window_bounds_and_session_means(spark, sf001, flat):
    expected = brute.window_means(flat)
    got = {(_us(r.startdate), r.sensor_name): r for r in tq.window_bounds(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(_us(r.enddate) == start + 10_000_000 for (start, _), r in got.items())
    sessions = defaultdict(list)
    for r in flat:
        if r["us"] is not None:
            sessions[r["sessionId"], r["sensor_name"]].append(r)
    means = {(r.sessionId, r.sensor_name): r for r in tq.session_sensor_avg(spark, sf001).collect()}
    assert means.keys() == sessions.keys()
    for key, rows in sessions.items():
        r, times = means[key], [row["us"] for row in rows]
        assert (r.readings, _us(r.first_event), _us(r.last_event)) == (len(rows), min(times), max(times))
        for channel, column in (("x", "avg_x_value"), ("yaw", "avg_yaw"), ("qz", "avg_qz")):
            values = [row[channel] for row in rows if row[channel] is not None]
            assert brute.close(r[column], math.fsum(values) / len(values) if values else None)


def _latest(rows, name, own):
    """The reading that a search of the whole session finds for ``own``."""
    if own["sessionId"] is None or own["sensor_time"] is None:
        return None
    near = [r for r in rows[own["sessionId"], name] if 0 <= own["sensor_time"] - r["sensor_time"] <= 1_000_000_000]
    return max(near, key=lambda r: (r["sensor_time"], *(r[c] for c in PLACE)), default=None)


def _same(a, b):
    return (a is None and b is None) or a == b or (a is not None and b is not None and math.isnan(a) and math.isnan(b))


def test_aligned_sensors_match_a_search_of_the_session(spark, sf001, flat):
    by_name = defaultdict(list)
    for r in flat:
        if r["sessionId"] is not None and r["sensor_time"] is not None:
            by_name[r["sessionId"], r["sensor_name"]].append(r)
    own = {tuple(r[c] for c in PLACE): r for r in flat if r["sensor_name"] == "accelerometer"}
    got = tq.align_session_sensors(spark, sf001).collect()
    assert Counter(tuple(r[c] for c in PLACE) for r in got) == Counter(own.keys())
    matched = 0
    for r in got:
        row = own[tuple(r[c] for c in PLACE)]
        assert all(_same(r[f"accelerometer_{axis}"], row[axis]) for axis in "xyz")
        for name, channels in (("gyroscope", "xyz"), ("gravity", "xyz"), ("magnetometer", "xyz"), ("orientation", ("qw", "qx", "qy", "qz"))):
            match = _latest(by_name, name, row)
            matched += match is not None
            assert all(_same(r[f"{name}_{c}"], match and match[c]) for c in channels)
    assert matched


def test_aligned_sensors_at_the_edges(spark):
    # Made-up readings: the age limit, equal times, a missing value, negative times and no session.
    second = 1_000_000_000
    rows = [
        (0, 0, 0, "s", "accelerometer", 2 * second, 1.0), (0, 1, 0, "s", "gyroscope", second, 2.0), (0, 2, 0, "s", "gravity", second - 1, 3.0),
        (0, 3, 0, "s", "magnetometer", 2 * second, 4.0), (0, 4, 0, "s", "magnetometer", 2 * second, None),
        (0, 5, 0, "t", "accelerometer", -1, 5.0), (0, 6, 0, "t", "gyroscope", -second, 6.0), (0, 7, 0, "t", "gravity", 0, 7.0),
        (0, 8, 0, None, "accelerometer", 5, 8.0), (0, 9, 0, None, "gyroscope", 5, 9.0), (0, 10, 0, "s", "accelerometer", None, 10.0),
    ]
    others = ("y_value", "z_value", "qw", "qx", "qy", "qz")
    flat = spark.createDataFrame(
        [(*r, *[None] * 6) for r in rows],
        "partition int, offset long, position int, sessionId string, sensor_name string, sensor_time long, x_value float, " + ", ".join(f"{c} float" for c in others),
    )
    got = {r.offset: (r.accelerometer_x, r.gyroscope_x, r.gravity_x, r.magnetometer_x) for r in readings.align_session_sensors(flat).collect()}
    assert got == {0: (1.0, 2.0, None, None), 5: (5.0, 6.0, None, None), 8: (8.0, None, None, None), 10: (10.0, None, None, None)}


def test_relayed_and_serialised_text_parse_to_the_same_json(spark, sf001):
    uploads = pq.read_table(os.path.join(sf001, "raw_uploads.parquet")).to_pylist()

    def is_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    relayed = uq.raw_relay(spark, sf001).collect()
    bodies = [r for r in uploads if is_json(r["body"])]
    assert Counter(r.upload_id for r in relayed) == Counter(r["upload_id"] for r in bodies)
    texts = {r["upload_id"]: r["body"] for r in bodies}
    assert all(json.loads(r.value) == json.loads(texts[r.upload_id]) for r in relayed)
    accepted = {r["upload_id"]: r for r in uploads if r["endpoint"] == ingest.LOGS_ENDPOINT and brute.reject_reason(r["body"]) is None}
    got = {r.upload_id: json.loads(r.value) for r in uq.serialize_messages(spark, sf001).collect()}
    assert got.keys() == accepted.keys()
    for upload_id, message in got.items():
        received = accepted[upload_id]["received_at"].replace(tzinfo=None).isoformat()
        assert message == brute.normalized(accepted[upload_id]["body"], received)


def test_a_publish_after_a_crash_repeats_no_offset(spark, monkeypatch):
    from motionlake import session
    from motionlake.sources import topic

    path = session.new_work_dir(spark, "crashed-topic")
    values = spark.createDataFrame([(str(i),) for i in range(40)], "value string")
    write = topic.write_number

    def stop_after_records(spark, file, number):
        if number != topic._PUBLISHING:
            raise RuntimeError("stopped")
        write(spark, file, number)

    monkeypatch.setattr(topic, "write_number", stop_after_records)
    with pytest.raises(RuntimeError):
        topic.publish_to_folder(spark, values, path)
    monkeypatch.undo()
    for _ in range(2):
        topic.publish_to_folder(spark, values, path)
    rows = topic.file_topic_source(spark, path).collect()
    assert len(rows) == len({(r.partition, r.offset) for r in rows}) == 120
