"""Plan checks: the physical plans keep the properties the jobs rely on at
scale (one parse per record, filters in the scan, partial aggregation before
the shuffle, top-k inside each task)."""

from __future__ import annotations

import re

from motionlake.plans import metric_queries as mq
from motionlake.plans import store_queries as sq
from motionlake.plans import topic_queries as tq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_parses_once_filters_in_scan_and_aggregates_partially(spark, sf0001):
    plan = _plan(tq.windowed_sensor_avg(spark, sf0001))
    assert plan.count("from_json(") == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,logs)]" in plan
    assert re.search(r"HashAggregate\(keys=\[.*\], functions=\[partial_avg", plan)
    assert "ReadSchema: struct<value:binary,topic:string" in plan


def test_filters_on_parsed_fields_do_not_parse_again(spark, sf0001):
    for query in (tq.session_gaps, tq.top_devices, tq.device_daily_activity, tq.duplicate_deliveries, tq.unreadable_records):
        plan = _plan(query(spark, sf0001))
        generators = plan.count("Generate inline(array(")
        assert plan.count("from_json(") <= 2 * max(generators, 1), query.__name__


def test_dashboard_reads_one_scan_with_pushed_names_and_task_top_k(spark, sf0001):
    plan = _plan(mq.dashboard_refresh(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [In(sensor_name, [accelerometer,gravity,gyroscope,magnetometer,orientation])]" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_rows_is_a_top_k_and_sensor_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(mq.latest_rows(spark, sf0001))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert "EqualTo(sensor_name,accelerometer)" in plan
    scanned = _plan(sq.jdbc_scan(spark, sf0001, sensor_name="accelerometer"))
    assert "EqualTo(sensor_name,accelerometer)" in scanned
