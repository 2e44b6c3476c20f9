"""Repaired device times, resampled sessions and lost messages, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from motionlake import session as ml_session
from motionlake.operators import event_repair, lost_messages, resampling
from motionlake.plans import store_queries, topic_queries, upload_queries
from motionlake.schema import AVG_COLUMNS, CHANNEL_COLUMNS
from tests import brute

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _us(ts: dt.datetime | None) -> int | None:
    return None if ts is None else ((ts if ts.tzinfo else ts.replace(tzinfo=UTC)) - EPOCH) // dt.timedelta(microseconds=1)


def _repaired(readings: list[dict]) -> dict:
    """(partition, offset, position) -> (unit, lead in µs, time in µs)."""
    units, ahead, out = {}, defaultdict(list), {}
    for r in readings:
        if r["sensor_time"] is None:
            continue
        arrival = _us(r["arrival"])
        away, unit, ns = min((abs(r["sensor_time"] * f - arrival * 1000), u, r["sensor_time"] * f) for u, f in (("ns", 1), ("us", 10**3), ("ms", 10**6), ("s", 10**9)))
        key = (r["partition"], r["offset"], r["position"])
        units[key] = (unit, ns // 1000, r["sessionId"]) if away <= 30 * 86_400 * 10**9 else None
        if units[key] and r["sessionId"] is not None:
            ahead[r["sessionId"]].append(ns // 1000 - arrival)
    leads = {s: max(0, sorted(v)[(len(v) - 1) // 2]) for s, v in ahead.items()}
    for key, found in units.items():
        lead = leads.get(found[2], 0) if found else None
        out[key] = (found[0], lead, found[1] - lead) if found else (None, None, None)
    return out


def _got(df) -> dict:
    rows = df.collect()
    out = {(r.partition, r.offset, r.position): (r.unit, None if r.seconds_ahead is None else round(r.seconds_ahead * 1e6), _us(r.sensor_timestamp)) for r in rows}
    assert len(out) == len(rows)
    return out


def test_repaired_times_of_a_topic(spark, sf001):
    readings = brute.readings(_rows(sf001, "topic_records"))
    expected = _repaired(readings)
    out = ml_session.new_work_dir(spark, "repaired-test")
    assert _got(store_queries.repair_event_times(spark, sf001, out)) == expected
    means = brute.window_means([{**r, "us": expected.get((r["partition"], r["offset"], r["position"]), (None,) * 3)[2]} for r in readings])
    table = spark.read.parquet(out).collect()
    assert len(table) == len(means)
    for row in table:
        assert all(brute.close(row[c], mean) for c, mean in zip(AVG_COLUMNS, means[_us(row.startdate), row.sensor_name][1]))


def test_units_and_clocks_ahead(spark):
    now = dt.datetime(2026, 3, 2, 12, tzinfo=UTC)
    ns = _us(now) * 1000
    # Made up for the test: session and device time.
    times = [("a", ns + 7_000_000_999), ("a", ns + 90_000_000_000), ("a", ns // 10**3 + 5_000_000), ("a", ns // 10**6 + 500_000_000)]
    times += [("b", ns // 10**9), ("b", ns - 5 * 10**9), (None, ns + 10**12), ("c", 0), ("c", -(2**63)), ("c", 2**63 - 1), ("c", ns + 30 * 86_400 * 10**9), ("d", None)]
    times += [("c", ns + 30 * 86_400 * 10**9 + 1)]
    rows = [(0, i, 0, now, s, t) for i, (s, t) in enumerate(times)]
    flat = spark.createDataFrame(rows, "partition int, offset long, position int, arrival timestamp, sessionId string, sensor_time long")
    expected = _repaired([r.asDict() | {"arrival": now} for r in flat.collect()])
    assert _got(event_repair.repair_event_times(flat)) == expected
    assert expected[0, 0, 0][1] == 7_000_000 and expected[0, 12, 0] == (None, None, None)


def _resampled(readings: list[dict], step: int = 500_000, gap: int = 5_000_000) -> dict:
    values = defaultdict(lambda: [set() for _ in brute.CHANNELS])
    for r in readings:
        if None not in (r["sessionId"], r["sensor_name"], r["us"]):
            for found, c in zip(values[r["sessionId"], r["sensor_name"], r["us"]], brute.CHANNELS):
                if r[c] is not None:
                    found.add("nan" if math.isnan(r[c]) else r[c])
    series = defaultdict(list)
    for (session, sensor, us), found in values.items():
        series[session, sensor].append((us, [sum(map(float, v)) / len(v) if v else None for v in found]))
    out = {}
    for key, points in series.items():
        points.sort(key=lambda p: p[0])
        for us, channels in points:
            if us % step == 0:
                out[*key, us] = channels
        for (a, from_), (b, to) in zip(points, points[1:]):
            if b - a <= gap:
                for at in range((a // step + 1) * step, b, step):
                    out[*key, at] = [None if None in (x, y) else x + (y - x) * (at - a) / (b - a) for x, y in zip(from_, to)]
    return out


def _check_grid(df, expected: dict) -> None:
    rows = df.collect()
    assert len(rows) == len(expected)
    for r in rows:
        for c, value in zip(CHANNEL_COLUMNS, expected[r.sessionId, r.sensor_name, _us(r.grid_time)]):
            assert brute.close(r[c], value, 1e-6), (r, c, value)


def test_resampled_sessions_of_a_topic(spark, sf001):
    _check_grid(topic_queries.resample_sessions(spark, sf001), _resampled(brute.readings(_rows(sf001, "topic_records"))))


def test_points_on_the_grid_and_across_stretches(spark):
    # Made up for the test: seconds and x. Stretches of time begin at multiples of 100 s.
    points = [(0.5, 1.0), (0.5, 3.0), (0.5, 3.0), (1.2, None), (2.0, 4.0), (7.0, 9.0), (12.000001, 1.0), (98.0, 0.0), (103.0, 5.0), (104.0, float("nan")), (-3.2, 1.0), (-0.1, 2.0)]
    rows = [{"sessionId": s, "sensor_name": "gravity", "us": round(t * 1e6), **dict.fromkeys(brute.CHANNELS), "x": x} for t, x in points for s in "ab"]
    rows.append({**rows[0], "sessionId": None})
    schema = "sessionId string, sensor_name string, micros long, " + ", ".join(f"{c} float" for c in CHANNEL_COLUMNS)
    flat = spark.createDataFrame([(r["sessionId"], r["sensor_name"], r["us"], *(r[c] for c in brute.CHANNELS)) for r in rows], schema)
    flat = flat.selectExpr("*", "timestamp_micros(micros) AS sensor_timestamp").drop("micros")
    expected = _resampled(rows)
    assert ("a", "gravity", 100_000_000) in expected
    _check_grid(resampling.resample_sessions(flat), expected)


def _lost(uploads: list[dict]) -> set:
    seen = defaultdict(dict)
    for u in uploads:
        m = brute.parse(u["body"])
        number = m["messageId"]
        if m["sessionId"] is not None and number and len(number) <= 18 and set(number) <= set("0123456789"):
            numbers = seen[m["sessionId"]]
            numbers[int(number)] = min(_us(u["received_at"]), numbers.get(int(number), 2**63))
    return {(s, a + 1, b - 1, b - a - 1, n[a], n[b]) for s, n in seen.items() for a, b in zip(sorted(n), sorted(n)[1:]) if b - a > 1}


def _holes(df) -> list:
    return sorted((r.sessionId, r.first_lost, r.last_lost, r.lost, _us(r.seen_before), _us(r.seen_after)) for r in df.collect())


def test_lost_messages_of_landed_uploads(spark, sf001):
    assert _holes(upload_queries.find_lost_messages(spark, sf001)) == sorted(_lost(_rows(sf001, "raw_uploads")))


def test_holes_within_and_between_blocks(spark):
    # Made up for the test.
    ids = [3, "3", "005", 7, 99_999, 100_000, 100_002, 999_999_999_999_999_999, "1" * 19, "8\n", "", " 6", -1, 1.5, None, True]
    bodies = [json.dumps({"sessionId": s, "messageId": i}) for i in ids for s in ("a", None)] + ["{", "[]", '{"sessionId":"b","messageId":1}']
    rows = [{"body": body, "received_at": EPOCH + dt.timedelta(seconds=100 - i)} for i, body in enumerate(bodies)]
    expected = sorted(_lost(rows))
    assert [hole[1:4] for hole in expected] == [(4, 4, 1), (6, 6, 1), (8, 99_998, 99_991), (100_001, 100_001, 1), (100_003, 10**18 - 2, 10**18 - 100_004)]
    assert _holes(lost_messages.find_lost_messages(spark.createDataFrame(rows, "body string, received_at timestamp"))) == expected
