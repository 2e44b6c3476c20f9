"""The archive of readings and the periods in which devices send, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from motionlake import session as ml_session
from motionlake.plans import store_queries
from motionlake.schema import TOPIC_RECORD_SCHEMA
from motionlake.streaming import archive, presence
from tests import brute

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)


def _records(folder: str) -> list[dict]:
    rows = pq.read_table(os.path.join(folder, "topic_records.parquet")).to_pylist()
    return [r for r in rows if r["topic"] == "logs"]


def _untyped(value: bytes) -> list:
    """Each reading's values as sent."""
    return [(e or {}).get("values") for e in json.loads(brute.decode(value))["sensors"]]


def _archive(records: list[dict]) -> tuple[Counter, list]:
    kept, unread = {}, []
    for r in records:
        if brute.parse(brute.decode(r["value"]))["sensors"]:
            kept[bytes(r["value"])] = r
        else:
            unread.append((r["partition"], r["offset"], r["value"]))
    rows = Counter()
    for value, r in kept.items():
        channels = _untyped(value)
        for e in brute.readings([r]):
            day = None if e["us"] is None else str(dt.date(1970, 1, 1) + dt.timedelta(days=e["us"] // 86_400_000_000))
            rows[day, e["messageId"], e["sessionId"], e["deviceId"], e["position"], e["sensor_name"], e["sensor_time"], _text(channels[e["position"]])] += 1
    return rows, sorted(unread, key=str)


def _plain(value):
    """Whole numbers are equal however they are written, as in parsed JSON."""
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return int(value) if isinstance(value, float) and value.is_integer() else value


def _text(value) -> str | None:
    return None if value is None else json.dumps(_plain(value), sort_keys=True)


def _stored(df) -> Counter:
    return Counter(
        (None if r.event_day is None else str(r.event_day), r.messageId, r.sessionId, r.deviceId, r.position, r.sensor_name, r.sensor_time, _text(r.channels and json.loads(r.channels)))
        for r in df.collect()
    )


def test_every_message_of_a_topic_is_archived_once(spark, sf001):
    out = ml_session.new_work_dir(spark, "archive-test")
    rows, unread = _archive(_records(sf001))
    assert _stored(store_queries.archive_readings(spark, sf001, out)) == rows
    kept = archive.ReadingArchive(out).unread(spark).collect()
    assert sorted(((r.partition, r.offset, r.value and bytes(r.value)) for r in kept), key=str) == unread


def _land(spark, folder: str, records: list[tuple]) -> None:
    spark.createDataFrame(records, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_archive_goes_on_after_a_stop(spark):
    # Made up for the test: values of all kinds, a repeated delivery, and records without readings.
    values = '{"x":1,"note":"NaN","on":true,"n":{"a":[1]}}'
    texts = ['{"messageId":%d,"sensors":[{"name":"a","time":%d,"values":%s},null]}' % (i, i * 10**14, values) for i in range(3)]
    texts += ['{"sensors":[{"name":"b","values":null},{"values":"lost"}]}', '{"sensors":[]}', "no message", "no message"]
    rows = [{"partition": 0, "offset": i, "topic": "logs", "value": t.encode(), "timestamp": NOW} for i, t in enumerate([*texts, texts[0], texts[4], texts[1]])]
    folder, out, checkpoint = (ml_session.new_work_dir(spark, f"archive-{name}") for name in ("landing", "table", "checkpoint"))
    kept = archive.ReadingArchive(out)
    for part in (rows[:4], rows[4:8], rows[8:]):
        _land(spark, folder, [(None, r["value"], "logs", 0, r["offset"], NOW, 0) for r in part])
        stream = spark.readStream.schema(TOPIC_RECORD_SCHEMA).parquet(folder)
        archive.start_archive_stream(stream, kept, checkpoint, available_now=True).awaitTermination()
    expected, unread = _archive(rows)
    assert _stored(kept.readings(spark)) == expected
    assert sorted(((r.partition, r.offset, bytes(r.value)) for r in kept.unread(spark).collect()), key=str) == unread


def _periods(times: dict, gap: dt.timedelta = dt.timedelta(minutes=1)) -> list:
    out = []
    for device, found in times.items():
        found.sort()
        begin = 0
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i] - found[i - 1] > gap:
                out.append((device, found[begin], found[i - 1], i - begin))
                begin = i
    return sorted(out)


def _rows(df) -> list:
    return sorted((r.deviceId, *(t.astimezone(UTC) for t in (r.online_from, r.online_until)), r.messages) for r in df.collect())


def test_online_periods_of_a_topic(spark, sf001):
    times = defaultdict(list)
    for r in _records(sf001):
        device = brute.parse(brute.decode(r["value"]))["deviceId"]
        if device is not None:
            times[device].append(r["timestamp"].astimezone(UTC))
    assert _rows(store_queries.track_online_devices(spark, sf001)) == _periods(times)


def test_late_messages_join_periods_in_any_order(spark):
    rng, times = random.Random(5), defaultdict(list)
    # Made up for the test: the second device sends exactly at the limit.
    rows = [("a", rng.randrange(4000) * 1.0) for _ in range(80)] + [("b", 60.0 * i) for i in range(5)] + [("b", 300.000001)]
    rng.shuffle(rows)
    online = presence.OnlinePeriods(ml_session.new_work_dir(spark, "online-test"))
    assert online.periods(spark).count() == 0
    for number in range(11):
        part = [(device, NOW + dt.timedelta(seconds=s)) for device, s in rows[number::11]]
        for device, time in part:
            times[device].append(time)
        batch = spark.createDataFrame([(device, time, time, 1) for device, time in part], presence.PERIOD_SCHEMA)
        for _ in range(1 + number // 9):
            online(batch, number)
        if number in (0, 8, 9, 10):
            assert _rows(online.periods(spark)) == _periods(times)
