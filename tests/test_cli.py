"""The command-line jobs on the file-backed topic."""

from __future__ import annotations

import os

from motionlake import cli
from motionlake import session as ml_session
from motionlake.plans import topic_queries as tq
from motionlake.sources import metric_store


def test_recompute_stream_and_dashboard_commands(spark, sf001):
    topic_file = os.path.join(sf001, "topic_records.parquet")
    out = ml_session.new_work_dir(spark, "cli-recompute")
    cli.main(["recompute", "--topic-dir", topic_file, "--out", out])
    assert spark.read.parquet(out).count() == tq.windowed_sensor_avg(spark, sf001).count()

    store = ml_session.new_work_dir(spark, "cli-store")
    cli.main(["metric-stream", "--topic-dir", topic_file, "--store", store, "--once",
              "--checkpoint", ml_session.new_work_dir(spark, "cli-checkpoint")])
    assert metric_store.ParquetChangelog(store).scan(spark).count() == spark.read.parquet(out).count()

    board = ml_session.new_work_dir(spark, "cli-board")
    cli.main(["dashboard", "--store", store, "--out", board])
    assert 0 < spark.read.parquet(board).count() <= 190


def test_ingest_stream_command(spark, sf001):
    from motionlake.plans import upload_queries as uq
    from motionlake.sources.ingest_outputs import read_outcomes

    outcomes = ml_session.new_work_dir(spark, "cli-outcomes")
    cli.main([
        "ingest-stream", "--landing", os.path.join(sf001, "raw_uploads.parquet"), "--once",
        "--outcomes", outcomes, "--quarantine", ml_session.new_work_dir(spark, "cli-quarantine"),
        "--topic-dir", ml_session.new_work_dir(spark, "cli-topic"),
        "--checkpoint", ml_session.new_work_dir(spark, "cli-ingest-checkpoint"),
    ])
    got = {r.upload_id: r.reject_reason for r in read_outcomes(spark, outcomes).collect()}
    assert got == {r.upload_id: r.reject_reason for r in uq.ingest_uploads(spark, sf001).collect()}
