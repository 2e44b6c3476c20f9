"""Topic queries against the plain-Python statement of the rules, on the
small landed tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from motionlake.plans import topic_queries as tq
from tests import brute

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def records(sf001):
    table = pq.read_table(os.path.join(sf001, "topic_records.parquet"))
    return table.to_pylist()


@pytest.fixture(scope="module")
def flat(records):
    return brute.readings(records)


def _us(ts: dt.datetime | None) -> int | None:
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def test_parse_messages_matches_rules(spark, sf001, records):
    got = {(r.partition, r.offset): r for r in tq.parse_messages(spark, sf001).collect()}
    logs = [r for r in records if r["topic"] == "logs"]
    assert len(got) == len(logs)
    for r in logs:
        m = brute.parse(brute.decode(r["value"]))
        g = got[(r["partition"], r["offset"])]
        assert g.messageId == m["messageId"]
        assert g.sessionId == m["sessionId"]
        assert g.deviceId == m["deviceId"]
        assert g.timestamp == m["timestamp"]
        assert g.sensor_count == (None if m["sensors"] is None else len(m["sensors"]))


def test_flatten_channels_matches_rules(spark, sf001, flat):
    got = {(r.partition, r.offset, r.position): r for r in tq.flatten_channels(spark, sf001).collect()}
    assert len(got) == len(flat)
    for row in flat:
        g = got[(row["partition"], row["offset"], row["position"])]
        assert g.sensor_name == row["sensor_name"]
        assert g.sensor_time == row["sensor_time"]
        assert g.sessionId == row["sessionId"]
        for key, col in zip(brute.CHANNELS, ("x_value", "y_value", "z_value") + brute.CHANNELS[3:]):
            a, b = getattr(g, col), row[key]
            assert (a is None and b is None) or (a == b) or (math.isnan(a) and math.isnan(b))


def test_event_time_rounds_down(spark, sf001, flat):
    got = {(r.partition, r.offset, r.position): r.sensor_timestamp for r in tq.event_time(spark, sf001).collect()}
    for row in flat:
        assert _us(got[(row["partition"], row["offset"], row["position"])]) == row["us"]


def test_windowed_sensor_avg_matches_rules(spark, sf001, flat):
    expected = brute.window_means(flat)
    got = tq.windowed_sensor_avg(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        assert _us(r.enddate) - _us(r.startdate) == 10_000_000
        _, means = expected[(_us(r.startdate), r.sensor_name)]
        cols = ("avg_x_value", "avg_y_value", "avg_z_value", "avg_yaw", "avg_pitch", "avg_roll",
                "avg_qw", "avg_qx", "avg_qy", "avg_qz")
        for c, m in zip(cols, means):
            assert brute.close(getattr(r, c), m), (c, getattr(r, c), m)


def test_window_reading_counts_and_hourly_law(spark, sf001, flat):
    expected = brute.window_means(flat)
    counts = {(_us(r.startdate), r.sensor_name): r.readings for r in tq.window_reading_counts(spark, sf001).collect()}
    assert counts == {k: v[0] for k, v in expected.items()}
    hourly = brute.window_means(flat, 3_600_000_000)
    got = tq.hourly_sensor_avg(spark, sf001).collect()
    assert {(_us(r.startdate), r.sensor_name): r.readings for r in got} == {k: v[0] for k, v in hourly.items()}


def test_sliding_windows_cover_each_reading_twice(spark, sf001, flat):
    got = tq.sliding_sensor_avg(spark, sf001)
    timed = [r for r in flat if r["us"] is not None]
    keys = {(r["us"] // 5_000_000 * 5_000_000 - d, r["sensor_name"]) for r in timed for d in (0, 5_000_000)}
    assert {(_us(r.startdate), r.sensor_name) for r in got.collect()} == keys


def test_device_sensor_avg_counts_add_up(spark, sf001, flat):
    per_device = tq.device_sensor_avg(spark, sf001).collect()
    totals = Counter()
    for r in per_device:
        totals[(_us(r.startdate), r.sensor_name)] += r.readings
    assert dict(totals) == {k: v[0] for k, v in brute.window_means(flat).items()}


def test_session_gaps_match_sorted_times(spark, sf001, flat):
    times = defaultdict(set)
    for r in flat:
        if r["sessionId"] is not None and r["us"] is not None:
            times[r["sessionId"]].add(r["us"])
    expected = set()
    for s, ts in times.items():
        ordered = sorted(ts)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 5_000_000:
                expected.add((s, a, b))
    got = {(r.sessionId, _us(r.gap_start), _us(r.gap_end)) for r in tq.session_gaps(spark, sf001).collect()}
    assert got == expected


def test_top_devices(spark, sf001, flat):
    counts = Counter(r["deviceId"] for r in flat if r["deviceId"] is not None)
    total = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = tq.top_devices(spark, sf001).orderBy("rank").collect()
    assert [(r.deviceId, r.readings) for r in got] == ranked
    assert [r.rank for r in got] == list(range(1, len(ranked) + 1))
    assert all(math.isclose(r.share, r.readings / total) for r in got)


def test_unreadable_records_reasons(spark, sf001, records):
    expected = {}
    for r in records:
        if r["topic"] != "logs":
            continue
        text = brute.decode(r["value"])
        m = brute.parse(text)
        if m["sensors"]:
            continue
        if r["value"] is None:
            reason = "null_value"
        else:
            try:
                obj = json.loads(text)
            except ValueError:
                obj, reason = None, "not_json"
            else:
                if not isinstance(obj, dict):
                    reason = "not_object"
                elif obj.get("sensors") is None:
                    reason = "no_sensors"
                elif not isinstance(obj["sensors"], list) or any(not isinstance(e, dict) for e in obj["sensors"]):
                    reason = "bad_sensors"
                else:
                    reason = "empty_sensors"
        expected[(r["partition"], r["offset"])] = reason
    got = {(r.partition, r.offset): r.reason for r in tq.unreadable_records(spark, sf001).collect()}
    assert got == expected


def test_duplicate_deliveries_and_dedup_law(spark, sf001, records):
    groups = defaultdict(list)
    for r in records:
        if r["topic"] == "logs" and r["value"] is not None:
            groups[bytes(r["value"])].append(r)
    expected = {
        min((g["partition"], g["offset"]) for g in grp): len(grp) for grp in groups.values() if len(grp) > 1
    }
    got = {(r.partition, r.offset): r.copies for r in tq.duplicate_deliveries(spark, sf001).collect()}
    assert got == expected
    seen, firsts = set(), []
    for r in sorted(records, key=lambda r: (r["partition"], r["offset"])):
        key = None if r["value"] is None else bytes(r["value"])
        if r["topic"] == "logs" and (key is None or key not in seen):
            seen.add(key)
            firsts.append(r)
    dedup = brute.window_means(brute.readings(firsts))
    got_dedup = tq.dedup_sensor_avg(spark, sf001).collect()
    assert {(_us(r.startdate), r.sensor_name) for r in got_dedup} == set(dedup)


def test_sensor_name_inventory_and_state_growth(spark, sf001, flat):
    names = Counter(r["sensor_name"] for r in flat)
    got = {r.sensor_name: r.readings for r in tq.sensor_name_inventory(spark, sf001).collect()}
    assert got == dict(names)
    keys = brute.window_means(flat)
    per_day = Counter(k[0] // 86_400_000_000 for k in keys)
    got_days = {(r.day - dt.date(1970, 1, 1)).days: r.keys for r in tq.state_key_growth(spark, sf001).collect()}
    assert got_days == dict(per_day)


def test_approximate_queries_within_bounds(spark, sf001, flat):
    lags = defaultdict(list)
    for r in flat:
        if r["us"] is not None:
            lags[r["sensor_name"]].append((_us(r["arrival"]) - r["us"]) / 1e6)
    for row in tq.arrival_lag_quantiles(spark, sf001).collect():
        values = sorted(lags[row.sensor_name])
        n = len(values)
        assert row.readings == n
        for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, est, abs_tol=1e-6)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    devices = defaultdict(set)
    for r in flat:
        if r["us"] is not None and r["deviceId"] is not None:
            devices[(r["sensor_name"], r["us"] // 3_600_000_000)].add(r["deviceId"])
    for row in tq.distinct_devices_approx(spark, sf001).collect():
        exact = len(devices.get((row.sensor_name, _us(row.hour) // 3_600_000_000), ()))
        assert abs(row.devices_estimate - exact) <= max(1, 0.15 * exact)


def test_window_channel_stats(spark, sf001, flat):
    import statistics

    groups = defaultdict(list)
    for r in flat:
        if r["us"] is None:
            continue
        for c in brute.CHANNELS:
            if r[c] is not None:
                groups[(r["us"] // 10_000_000 * 10_000_000, r["sensor_name"], c)].append(r[c])
    got = tq.window_channel_stats(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(_us(r.startdate), r.sensor_name, r.channel)]
        assert r.n == len(vals)
        assert brute.close(r.mean, math.fsum(vals) / len(vals))
        assert r.min_value == min(vals) and r.max_value == max(vals)
        assert (r.stddev is None) if len(vals) == 1 else brute.close(r.stddev, statistics.stdev(vals), 1e-6)


def test_event_time_anomalies(spark, sf001, flat):
    expected = {}
    for r in flat:
        arrival = _us(r["arrival"])
        if r["us"] is None:
            reason = "no_time"
        elif r["us"] < arrival - 24 * 3_600_000_000:
            reason = "too_old"
        elif r["us"] > arrival + 5 * 60_000_000:
            reason = "ahead"
        else:
            continue
        expected[(r["partition"], r["offset"], r["position"])] = reason
    got = {(r.partition, r.offset, r.position): r.reason for r in tq.event_time_anomalies(spark, sf001).collect()}
    assert got == expected


def test_channel_key_inventory(spark, sf001, records):
    counts, numeric = Counter(), Counter()
    for r in records:
        if r["topic"] != "logs":
            continue
        m = brute.parse(brute.decode(r["value"]))
        if not m["sensors"]:
            continue
        raw = json.loads(brute.decode(r["value"]))["sensors"]
        for s, e in zip(m["sensors"], raw):
            if isinstance(e.get("values"), dict):
                for k, v in e["values"].items():
                    counts[(s["name"], k)] += 1
                    numeric[(s["name"], k)] += brute._is_number(v)
    got = tq.channel_key_inventory(spark, sf001).collect()
    assert {(r.sensor_name, r.channel_key): (r.readings, r.numeric) for r in got} == {
        k: (counts[k], numeric[k]) for k in counts
    }
    assert all(r.mapped == (r.channel_key in brute.CHANNELS) for r in got)


def test_message_reading_stats(spark, sf001, flat):
    per = defaultdict(list)
    for r in flat:
        per[(r["partition"], r["offset"])].append(r)
    got = {(r.partition, r.offset): r for r in tq.message_reading_stats(spark, sf001).collect()}
    assert set(got) == set(per)
    for key, rs in per.items():
        times = [r["us"] for r in rs if r["us"] is not None]
        g = got[key]
        assert (g.readings, g.timed_readings) == (len(rs), len(times))
        assert _us(g.first_event) == (min(times) if times else None)
        assert _us(g.last_event) == (max(times) if times else None)


def test_session_summary_and_device_days(spark, sf001, flat):
    sessions = defaultdict(list)
    for r in flat:
        sessions[r["sessionId"]].append(r)
    got = {r.sessionId: r for r in tq.session_summary(spark, sf001).collect()}
    assert set(got) == set(sessions)
    for s, rs in sessions.items():
        g = got[s]
        assert g.readings == len(rs)
        assert g.messages == len({(r["partition"], r["offset"]) for r in rs})
        assert g.devices == len({r["deviceId"] for r in rs if r["deviceId"] is not None})
        assert g.sensors == len({r["sensor_name"] for r in rs if r["sensor_name"] is not None})
    days = defaultdict(list)
    for r in flat:
        days[(r["deviceId"], _us(r["arrival"]) // 86_400_000_000)].append(r)
    got_days = {(r.deviceId, (r.day - dt.date(1970, 1, 1)).days): r for r in tq.device_daily_activity(spark, sf001).collect()}
    assert set(got_days) == set(days)
    for key, rs in days.items():
        assert got_days[key].readings == len(rs)
        assert got_days[key].messages == len({(r["partition"], r["offset"]) for r in rs})


def test_channel_quantiles_within_rank_bounds(spark, sf001, flat):
    groups = defaultdict(list)
    for r in flat:
        if r["us"] is None:
            continue
        for c in brute.CHANNELS:
            v = r[c]
            if v is not None and not math.isnan(v):
                groups[(r["sensor_name"], r["us"] // 3_600_000_000, c)].append(v)
    got = tq.channel_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.sensor_name, _us(r.hour) // 3_600_000_000, r.channel)])
        n = len(values)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sensor_sample_rate_and_clock_skew(spark, sf001, flat):
    groups = defaultdict(list)
    for r in flat:
        if r["us"] is not None:
            groups[(r["sessionId"], r["sensor_name"])].append(r["us"])
    got = {(r.sessionId, r.sensor_name): r for r in tq.sensor_sample_rate(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, times in groups.items():
        span = (max(times) - min(times)) / 1e6
        g = got[key]
        assert g.readings == len(times) and brute.close(g.span_seconds, span)
        assert (g.readings_per_second is None) if span == 0 else brute.close(g.readings_per_second, (len(times) - 1) / span)
    lags = defaultdict(list)
    for r in flat:
        if r["us"] is not None and r["deviceId"] is not None:
            lags[r["deviceId"]].append((_us(r["arrival"]) - r["us"]) / 1e6)
    for row in tq.device_clock_skew(spark, sf001).collect():
        values = sorted(lags[row.deviceId])
        n = len(values)
        assert row.readings == n
        assert brute.close(row.ahead_share, sum(v < 0 for v in values) / n)
        ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, row.p50_lag, abs_tol=1e-6)]
        assert ranks and min(abs(k - 0.5 * n) for k in ranks) <= 0.01 * n + 1


def test_project_readings_accuracy_and_channel_count(spark, sf001, records):
    expected = {}
    for r in records:
        if r["topic"] != "logs":
            continue
        m = brute.parse(brute.decode(r["value"]))
        for pos, s in enumerate(m["sensors"] or []):
            expected[(r["partition"], r["offset"], pos)] = (
                s["accuracy"],
                None if s["values"] is None else len(s["values"]),
            )
    got = {
        (r.partition, r.offset, r.position): (r.sensor_accuracy, r.channel_count)
        for r in tq.project_readings(spark, sf001).collect()
    }
    assert got == expected


def test_quaternion_norms_and_accuracy_levels(spark, sf001, flat, records):
    per = defaultdict(list)
    for r in flat:
        q = [r[c] for c in ("qw", "qx", "qy", "qz")]
        if all(v is not None for v in q):
            per[r["sensor_name"]].append(abs(math.sqrt(sum(v * v for v in q)) - 1.0))
    got = {r.sensor_name: r for r in tq.quaternion_norms(spark, sf001).collect()}
    assert set(got) == set(per)
    for name, dists in per.items():
        assert got[name].readings == len(dists)
        assert got[name].off_unit == sum(d > 1e-3 for d in dists)
    acc = Counter()
    for r in records:
        if r["topic"] != "logs":
            continue
        for s in brute.parse(brute.decode(r["value"]))["sensors"] or []:
            acc[(s["name"], s["accuracy"])] += 1
    got_acc = {(r.sensor_name, r.accuracy): r.readings for r in tq.accuracy_levels(spark, sf001).collect()}
    assert got_acc == dict(acc)
