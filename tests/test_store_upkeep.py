"""Stores that follow each micro-batch: merged metrics, the live dashboard,
bounded backlogs, corrections, and publishing once."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from motionlake import session as ml_session
from motionlake.operators import serving
from motionlake.plans import store_queries
from motionlake.schema import METRIC_SCHEMA, REVISION_COLUMNS, REVISION_SCHEMA
from motionlake.sources import metric_store, topic

START = dt.datetime(2026, 3, 2)


def _rows(df) -> Counter:
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row) for row in df.collect())


def _changelog(spark, batches: int = 23):
    """Made-up revisions: late windows, a name that is null, NaN means and exact copies."""
    rng, rows = random.Random(3), []
    for batch in range(batches):
        for sensor in ("accelerometer", "orientation", "Gyroscope", None):
            for window in {rng.randrange(30) for _ in range(4)}:
                start = START + dt.timedelta(seconds=10 * window)
                means = [rng.choice([None, float("nan"), rng.random()]) for _ in range(10)]
                rows += [(start, start + dt.timedelta(seconds=10), sensor, *means, batch)] * rng.choice([1, 1, 1, 2])
    return spark.createDataFrame(rows, REVISION_SCHEMA).select(*REVISION_COLUMNS).cache()


def test_merges_in_any_order_give_the_newest_revisions(spark):
    changelog = _changelog(spark)
    path = ml_session.new_work_dir(spark, "merge-test")
    metric_store.merge_revisions(spark, changelog.where("false"), path)
    assert metric_store.read_current(spark, path).count() == 0
    order = [*range(23), 4, 22]
    random.Random(1).shuffle(order)
    for batch in order:
        metric_store.merge_revisions(spark, changelog.where(f"batch_id = {batch}"), path)
    assert _rows(metric_store.read_current(spark, path)) == _rows(serving.latest_revisions(changelog))
    # 26 merges: two runs of ten, and six of one.
    assert len(metric_store._runs(spark, path)) == 8


def test_live_dashboard_equals_a_refresh_over_all_history(spark, sf001):
    from motionlake.plans import metric_queries

    assert _rows(store_queries.keep_live_dashboard(spark, sf001)) == _rows(metric_queries.dashboard_refresh(spark, sf001))


@pytest.mark.parametrize("query", ["jdbc_append", "store_metric_revisions", "merge_metric_revisions"])
def test_a_long_changelog_is_stored_in_few_jobs(spark, tmp_path, query):
    changelog = _changelog(spark, 60)
    changelog.write.parquet(f"{tmp_path}/metric_revisions.parquet")
    spark.sparkContext.setJobGroup(str(tmp_path), query)
    try:
        found = getattr(store_queries, query)(spark, str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    expected = {"jdbc_append": changelog, "store_metric_revisions": changelog.distinct()}
    assert _rows(found) == _rows(expected.get(query, serving.latest_revisions(changelog)))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(tmp_path))) < 60


def test_backlog_is_drained_in_bounded_batches(spark, sf0001):
    from motionlake.plans import topic_queries

    keys = {(r.partition, r.offset) for r in topic_queries.topic_source(spark, sf0001).collect()}
    limit = len(keys) // 3
    changelog = ml_session.new_work_dir(spark, "backlog-test")
    log = store_queries.drain_topic_backlog(spark, sf0001, limit, changelog).collect()
    taken, last = Counter(), {}
    for row in sorted(log, key=lambda r: r.batch_id):
        inside = [offset for partition, offset in keys if partition == row.partition and row.first_offset <= offset <= row.last_offset]
        assert len(inside) == row.records and row.first_offset > last.get(row.partition, -1)
        taken[row.batch_id] += row.records
        last[row.partition] = row.last_offset
    assert sum(taken.values()) == len(keys) and max(taken.values()) <= limit
    stored = metric_store.ParquetChangelog(changelog).scan(spark)
    assert {r.batch_id for r in stored.select("batch_id").distinct().collect()} == set(taken)
    final = {(r.startdate, r.sensor_name) for r in serving.latest_revisions(stored).collect()}
    assert final == {(r.startdate, r.sensor_name) for r in topic_queries.windowed_sensor_avg(spark, sf0001).collect()}
    with pytest.raises(ValueError):
        store_queries.drain_topic_backlog(spark, sf0001, 1)


def test_later_batches_revise_corrected_windows(spark):
    store = metric_store.ParquetChangelog(ml_session.new_work_dir(spark, "corrections-test"))

    def mean(value: float):
        return spark.createDataFrame([(START, START + dt.timedelta(seconds=10), "gravity", value, *[None] * 9)], METRIC_SCHEMA)

    def newest() -> float:
        (row,) = serving.latest_revisions(store.scan(spark)).collect()
        return row.avg_x_value

    store.write_stream_batch(mean(1.0), 7)
    for _ in range(2):
        store.write_corrections(mean(2.0))
        assert newest() == 2.0 and store.scan(spark).count() == 2
    assert store.write_stream_batch(mean(3.0), 8).count() == 1 and newest() == 3.0
    store.write_corrections(mean(4.0))
    assert newest() == 4.0
    store.write_stream_batch(mean(5.0), 9)
    assert newest() == 5.0 and store.scan(spark).count() == 5


def test_a_batch_is_published_once_after_a_failure_at_any_point(spark, monkeypatch):
    path = ml_session.new_work_dir(spark, "publish-test")
    values = spark.createDataFrame([(i, f"message {i % 3}") for i in range(9)], "upload_id long, value string").repartition(3)

    def published() -> list:
        sources = topic.published_from(spark, path, "upload_id long")
        return sorted(r.upload_id for r in topic.file_topic_source(spark, path).join(sources, ["partition", "offset"]).collect())

    def stop(*_):
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patched:
        patched.setattr(topic, "_append", stop)
        with pytest.raises(RuntimeError):
            topic.publish_once(spark, values, path, "a")
    # Another batch may come first; it takes other offsets.
    topic.publish_once(spark, values.where("upload_id = 8").selectExpr("upload_id + 100 AS upload_id", "value"), path, "b")
    for _ in range(2):
        topic.publish_once(spark, values, path, "a")
        assert published() == [*range(9), 108]
