"""A plain-Python statement of the reading and ingest rules, for tests.

Everything here works on Python values row by row with the standard ``json``
module, independently of Spark, so the Spark jobs can be checked against it
on small tables.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np

CHANNELS = ("x", "y", "z", "yaw", "pitch", "roll", "qw", "qx", "qy", "qz")
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", "replace")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    return json.dumps(v, separators=(",", ":"))


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse(text: str | None) -> dict:
    """The message fields as the permissive fixed-schema parse gives them."""
    empty = {"messageId": None, "sessionId": None, "deviceId": None, "timestamp": None, "sensors": None}
    if text is None:
        return empty
    try:
        obj = json.loads(text)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {k: _text(obj.get(k)) for k in ("messageId", "sessionId", "deviceId", "timestamp")}
    sensors = obj.get("sensors")
    if not isinstance(sensors, list) or any(not isinstance(e, dict | None) for e in sensors):
        out["sensors"] = None
    else:
        out["sensors"] = [_reading(e or {}) for e in sensors]
    return out


def _reading(e: dict) -> dict:
    t = e.get("time")
    time = t if isinstance(t, int) and not isinstance(t, bool) and LONG_MIN <= t <= LONG_MAX else None
    vals = e.get("values")
    if isinstance(vals, dict) and all(_is_number(v) for v in vals.values()):
        values = {k: float(np.float32(v)) for k, v in vals.items()}
    else:
        values = None
    acc = e.get("accuracy")
    return {
        "name": _text(e.get("name")),
        "time": time,
        "values": values,
        "accuracy": float(np.float32(acc)) if _is_number(acc) else None,
    }


def event_us(ns: int | None) -> int | None:
    return None if ns is None else ns // 1000


def readings(records) -> list[dict]:
    """Flat readings of topic records (dicts with partition, offset, value,
    timestamp, topic); only topic 'logs'."""
    out = []
    for r in records:
        if r["topic"] != "logs":
            continue
        m = parse(decode(r["value"]))
        for pos, s in enumerate(m["sensors"] or []):
            vals = s["values"] or {}
            row = {
                "partition": r["partition"],
                "offset": r["offset"],
                "position": pos,
                "messageId": m["messageId"],
                "sessionId": m["sessionId"],
                "deviceId": m["deviceId"],
                "sensor_name": s["name"],
                "sensor_time": s["time"],
                "us": event_us(s["time"]),
                "arrival": r["timestamp"],
            }
            for c in CHANNELS:
                row[c] = vals.get(c)
            out.append(row)
    return out


def window_means(rows, width_us: int = 10_000_000) -> dict:
    """(window start in µs, sensor) -> (count, tuple of 10 means or None)."""
    groups = defaultdict(list)
    for r in rows:
        if r["us"] is None:
            continue
        groups[(r["us"] // width_us * width_us, r["sensor_name"])].append(r)
    out = {}
    for key, rs in groups.items():
        means = []
        for c in CHANNELS:
            vals = [r[c] for r in rs if r[c] is not None]
            means.append(math.fsum(vals) / len(vals) if vals else None)
        out[key] = (len(rs), tuple(means))
    return out


def close(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


# -- ingest ----------------------------------------------------------------


def reject_reason(body: str) -> str | None:
    """The first validation rule a body breaks, as the upload service reads JSON."""
    try:
        v = json.loads(body)
    except ValueError:
        return "invalid_json"
    if not v and not (isinstance(v, float) and math.isnan(v)):
        return "empty"
    if not isinstance(v, dict):
        return "not_object"
    if "payload" in v:
        p = v["payload"]
        if p is None or isinstance(p, (bool, int, float)):
            return "bad_payload"
        if isinstance(p, (str, dict)) and p:
            return "bad_payload"
        if isinstance(p, list) and any(not isinstance(e, dict) for e in p):
            return "bad_payload"
    return None


def normalized(body: str, timestamp: str) -> dict:
    v = json.loads(body)
    sensors = []
    for e in v.get("payload") or []:
        s = {"name": e.get("name"), "time": e.get("time"), "values": e.get("values")}
        if "accuracy" in e:
            s["accuracy"] = e["accuracy"]
        sensors.append(s)
    return {
        "messageId": v.get("messageId"),
        "sessionId": v.get("sessionId"),
        "deviceId": v.get("deviceId"),
        "timestamp": timestamp,
        "sensors": sensors,
    }
