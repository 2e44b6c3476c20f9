"""Uploads taken all the way to the dashboard, and a device taken out of the stored means."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from motionlake import session as ml_session
from motionlake.operators import metrics, serving
from motionlake.plans import store_queries, topic_queries, upload_queries
from motionlake.schema import AVG_COLUMNS, RAW_UPLOAD_SCHEMA
from motionlake.sources import metric_store
from tests import brute

DEVICE = "d1c0ffee-7a11-4e5b-9c2d-00000000a11c"


def _text(value: float | None) -> str:
    return "none" if value is None else "nan" if math.isnan(value) else f"{value:.6g}"


def _points(series):
    return sorted((r.sensor_name, r.series, str(r.startdate), _text(r.value)) for r in series.collect())


def test_uploads_reach_the_dashboard_in_any_parts(spark, sf001, tmp_path):
    batch = upload_queries.uploads_to_metrics(spark, sf001).withColumn("batch_id", F.lit(0).cast("long"))
    expected = _points(serving.chart_series_latest_windows(batch))
    uploads = spark.read.parquet(os.path.join(sf001, "raw_uploads.parquet"))
    landing, folder = str(tmp_path / "raw_uploads.parquet"), str(tmp_path / "system")
    for part in (1, 0):
        # The second landing repeats a few uploads of the first.
        uploads.where((F.col("upload_id") % 2 == part) | (F.col("upload_id") % 50 == 1)).write.mode("append").parquet(landing)
        series = store_queries.stream_uploads_to_dashboard(spark, str(tmp_path), folder)
    assert _points(series) == expected
    assert _points(store_queries.stream_uploads_to_dashboard(spark, str(tmp_path), folder)) == expected
    refused = {r.upload_id for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert refused == {r.upload_id for r in upload_queries.ingest_uploads(spark, sf001).where("reject_reason IS NOT NULL").collect()}


def test_no_uploads_give_an_empty_dashboard(spark, tmp_path):
    spark.createDataFrame([], RAW_UPLOAD_SCHEMA).write.parquet(str(tmp_path / "raw_uploads.parquet"))
    assert store_queries.stream_uploads_to_dashboard(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("stored", [True, False])
def test_stored_means_lose_an_erased_device(spark, sf001, stored):
    before = topic_queries.windowed_sensor_avg(spark, sf001)
    old, new, data = (ml_session.new_work_dir(spark, f"erase-metrics-{name}") for name in ("old", "new", "data"))
    changelog = metric_store.ParquetChangelog(old)
    for batch in (3, 4):
        changelog.write_batch(before, batch)
    windows = {(r.startdate, r.sensor_name): r for r in store_queries.erase_device_metrics(spark, sf001, DEVICE, old if stored else None, new).collect()}
    store_queries.erase_device_data(spark, sf001, DEVICE, data)
    expected = {(r.startdate, r.sensor_name): r for r in topic_queries.windowed_sensor_avg(spark, data).collect()}
    rows = metric_store.ParquetChangelog(new).scan(spark)
    got = {(r.startdate, r.sensor_name): r for r in serving.latest_revisions(rows).collect()}
    assert windows and got.keys() == expected.keys()
    assert all(brute.close(row[c], expected[key][c]) for key, row in got.items() for c in AVG_COLUMNS)
    assert {key for key, row in windows.items() if row.remaining} == windows.keys() & expected.keys()
    for key, row in windows.items():
        assert row.erased > 0
        assert all(brute.close(row[c], expected[key][c] if key in expected else None) for c in AVG_COLUMNS)
    if stored:
        assert rows.count() == 2 * len(got) - len(windows.keys() & got.keys())


def test_windows_without_names_and_without_remaining_readings(spark):
    # Made-up readings of two windows, one of a sensor without a name.
    columns = "sensor_timestamp timestamp, sensor_name string, erased boolean, x_value float, " + ", ".join(
        f"{c} float" for c in ("y_value", "z_value", "yaw", "pitch", "roll", "qw", "qx", "qy", "qz")
    )
    rows = [("a", True, 1.0), ("a", False, 3.0), (None, True, 5.0), ("b", False, 7.0)]
    flat = spark.createDataFrame([(None, name, erased, x, *[None] * 9) for name, erased, x in rows], columns)
    got = metrics.remaining_sensor_avg(flat.withColumn("sensor_timestamp", F.timestamp_seconds(F.lit(12)))).collect()
    assert {(r.sensor_name, r.erased, r.remaining, r.avg_x_value) for r in got} == {("a", 1, 1, 3.0), (None, 1, 0, None)}
