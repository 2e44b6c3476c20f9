"""Queries over the metric changelog and the uploads against the SQL that states them."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from motionlake.operators import serving
from motionlake.plans import metric_queries as mq
from motionlake.plans import store_queries as sq
from motionlake.plans import upload_queries as uq
from motionlake.schema import REVISION_SCHEMA

STATED = [
    (mq.filter_sensor, mq.FILTER_SENSOR_SQL),
    (mq.latest_rows, mq.LATEST_ROWS_SQL),
    (mq.latest_rows_per_sensor, mq.LATEST_ROWS_PER_SENSOR_SQL),
    (mq.chart_series, mq.CHART_SERIES_SQL),
    (mq.dashboard_refresh, mq.DASHBOARD_REFRESH_SQL),
    (mq.latest_revisions, mq.LATEST_REVISIONS_SQL),
    (mq.latest_windows_per_sensor, mq.LATEST_WINDOWS_PER_SENSOR_SQL),
    (mq.chart_series_latest_windows, mq.CHART_SERIES_LATEST_WINDOWS_SQL),
    (mq.revision_counts, mq.REVISION_COUNTS_SQL),
    (mq.changelog_retry_duplicates, mq.CHANGELOG_RETRY_DUPLICATES_SQL),
    (sq.jdbc_scan, mq.STORED_METRICS_SQL),
    (sq.jdbc_append, mq.STORED_METRICS_SQL),
    (sq.store_metric_revisions, mq.DISTINCT_REVISIONS_SQL),
    (sq.merge_metric_revisions, mq.LATEST_REVISIONS_SQL),
    (uq.receive_timestamp, uq.RECEIVE_TIMESTAMP_SQL),
]


def _plain(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return "nan" if value != value else value


@pytest.mark.parametrize("query, sql", STATED, ids=[query.__name__ for query, _ in STATED])
def test_query_returns_what_its_sql_states(spark, sf001, query, sql):
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        for name in ("metric_revisions", "raw_uploads"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(sf001, name)}.parquet'")
        stated = db.execute(sql)
        names = [column[0] for column in stated.description]
        expected = Counter(tuple(map(_plain, row)) for row in stated.fetchall())
    got = query(spark, sf001)
    assert sorted(got.columns) == sorted(names)
    assert Counter(tuple(map(_plain, row)) for row in got.select(*names).collect()) == expected


def test_audit_tells_missing_surplus_and_wrong_windows(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def row(second, name, x, y, batch):
        begin = start + dt.timedelta(seconds=second)
        return (begin, begin + dt.timedelta(seconds=10), name, x, y, *[None] * 8, batch)

    nan, inf = float("nan"), float("inf")
    stored = [row(0, None, 1.0, nan, 1), row(0, None, 5.0, nan, 0), row(10, "a", 1.0, inf, 2), row(20, "a", 2e9, None, 3), row(30, "a", 1.0, 1.0, 4)]
    expected = [row(0, None, 1.0, nan, 0), row(10, "a", nan, 1.0, 0), row(20, "a", 2e9 + 1, None, 0), row(40, "a", 1.0, 1.0, 0)]
    audit = serving.audit_stored_metrics(*(spark.createDataFrame(rows, REVISION_SCHEMA) for rows in (stored, expected)))
    got = {(_plain(r.startdate).second, r.sensor_name): (r.status, r.differing, r.batch_id) for r in audit.collect()}
    assert got == {
        (0, None): ("same", 0, 1),
        (10, "a"): ("differs", 2, 2),
        (20, "a"): ("same", 0, 3),
        (30, "a"): ("surplus", None, 4),
        (40, "a"): ("missing", None, None),
    }
