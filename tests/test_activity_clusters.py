"""Groups of motion windows: features by plain Python, and groups that are settled."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

import pyarrow.parquet as pq

from motionlake.operators import activity_clusters
from motionlake.plans import topic_queries
from tests import brute

FEATURES = activity_clusters.FEATURES


def _settled_share(rows) -> float:
    """Share of rows to which no other group's mean is nearer than their own's."""
    columns = list(zip(*([row[c] for c in FEATURES] for row in rows)))
    spread = [(statistics.fmean(c), statistics.pstdev(c)) for c in columns]
    points = [[(row[c] - m) / s if s else 0.0 for c, (m, s) in zip(FEATURES, spread)] for row in rows]
    groups = {}
    for row, point in zip(rows, points):
        groups.setdefault(row["cluster"], []).append(point)
    means = {k: [statistics.fmean(c) for c in zip(*group)] for k, group in groups.items()}
    own = [math.dist(point, means[row["cluster"]]) <= min(math.dist(point, m) for m in means.values()) + 1e-9 for row, point in zip(rows, points)]
    return sum(own) / len(own)


def test_windows_are_grouped_by_motion(spark, sf001):
    found = topic_queries.activity_clusters(spark, sf001).collect()
    records = [r for r in pq.read_table(os.path.join(sf001, "topic_records.parquet")).to_pylist() if r["topic"] == "logs"]
    sizes: dict[tuple, dict] = {}
    for r in brute.readings(records):
        axes = [r[axis] for axis in "xyz"]
        if r["sensor_name"] in ("accelerometer", "gyroscope") and None not in (r["us"], r["sessionId"], *axes) and all(map(math.isfinite, axes)):
            window = r["sessionId"], r["us"] // 10_000_000 * 10_000_000
            sizes.setdefault(window, {}).setdefault(r["sensor_name"], []).append(math.hypot(*axes))
    want = {key: s for key, s in sizes.items() if len(s) == 2}
    assert len(found) == len(want) == len({(r.sessionId, r.startdate) for r in found})
    for row in found:
        window = want[row.sessionId, round(row.startdate.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)]
        for sensor, name in (("accelerometer", "accel"), ("gyroscope", "gyro")):
            assert math.isclose(row[f"{name}_mean"], statistics.fmean(window[sensor]), rel_tol=1e-9)
            assert math.isclose(row[f"{name}_sd"], statistics.pstdev(window[sensor]), rel_tol=1e-6, abs_tol=1e-6)
    assert {row.cluster for row in found} == set(range(5))
    assert _settled_share(found) >= 0.99
    calm = [statistics.fmean(row.accel_sd for row in found if row.cluster == k) for k in range(5)]
    assert calm == sorted(calm)


def test_few_and_equal_windows(spark):
    schema = "sessionId string, startdate timestamp, " + ", ".join(f"{c} double" for c in FEATURES)
    start = dt.datetime(2026, 3, 2)
    rows = [("a", start, 9.8, 0.1, 0.0, 0.0)] * 50 + [("b", start, 9.8, float(i), 0.0, 0.0) for i in (1, 2, 3, 9)]
    features = spark.createDataFrame(rows, schema)
    found = activity_clusters.cluster_windows(features).collect()
    assert {row.accel_sd: row.cluster for row in found} == {0.1: 0, 1.0: 1, 2.0: 2, 3.0: 3, 9.0: 4}
    assert {row.cluster for row in activity_clusters.cluster_windows(features.where("sessionId = 'a'")).collect()} == {0}
    assert activity_clusters.cluster_windows(features.where("false")).count() == 0
