"""Command-line entry for the long-running and scheduled jobs.

    spark-submit --py-files motionlake.zip motionlake/cli.py metric-stream \
        --kafka broker:9092 --store s3://b/sensor_metrics --checkpoint s3://b/checkpoints/sensor_metrics
    spark-submit --py-files motionlake.zip motionlake/cli.py ingest-stream --landing s3://b/landing \
        --topic-dir s3://b/topic --outcomes s3://b/ingest --quarantine s3://b/quarantine \
        --checkpoint s3://b/checkpoints/ingest
    spark-submit --py-files motionlake.zip motionlake/cli.py recompute --topic-dir s3://b/topic \
        --out s3://b/sensor_metrics_batch
    spark-submit --py-files motionlake.zip motionlake/cli.py dashboard --store s3://b/sensor_metrics \
        --out s3://b/dashboard

(``python -m motionlake.cli ...`` does the same on a local session.)

Each command builds its plan from the library functions; nothing runs on
the driver beyond starting the queries.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from motionlake import session
from motionlake.operators import metrics, readings, serving
from motionlake.schema import RAW_UPLOAD_SCHEMA
from motionlake.sources import ingest_outputs, metric_store, topic
from motionlake.sources.tables import claim_table, mark_table, stream_path
from motionlake.streaming import ingest_stream, metric_stream
from motionlake.streaming.live_dashboard import LiveDashboard


def _records(spark: SparkSession, args: argparse.Namespace, streaming: bool):
    if args.kafka:
        return topic.kafka_source(
            spark,
            args.kafka,
            args.topic,
            streaming=streaming,
            min_partitions=args.min_partitions,
            max_offsets_per_trigger=args.max_offsets_per_trigger,
        )
    return topic.file_topic_source(spark, args.topic_dir, topic=None, streaming=streaming, max_files_per_trigger=args.max_files_per_trigger)


def metric_stream_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.jdbc_url:
        store = metric_store.JdbcMetricTable(args.jdbc_url, args.jdbc_table)
    else:
        store = metric_store.ParquetChangelog(args.store)
    query = metric_stream.start_metric_stream(
        _records(spark, args, streaming=True),
        metric_stream.MicrobatchSink(store, args.current, LiveDashboard(args.live) if args.live else None),
        checkpoint=args.checkpoint,
        watermark=args.watermark,
        available_now=args.once,
        processing_time=args.trigger,
        query_name="sensor_metrics",
    )
    query.awaitTermination()


def ingest_stream_command(spark: SparkSession, args: argparse.Namespace) -> None:
    reader = spark.readStream.schema(RAW_UPLOAD_SCHEMA)
    if args.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", args.max_files_per_trigger)
    landed = reader.parquet(stream_path(spark, args.landing))
    sink = ingest_outputs.IngestSink(
        spark, args.outcomes, args.quarantine, topic_path=args.topic_dir, kafka_servers=args.kafka, topic=args.topic
    )
    query = ingest_stream.start_ingest_stream(
        landed, sink, args.checkpoint, available_now=args.once, processing_time=args.trigger, copy_window=args.copy_window
    )
    query.awaitTermination()


def recompute_command(spark: SparkSession, args: argparse.Namespace) -> None:
    means = metrics.windowed_sensor_avg(readings.readings(_records(spark, args, streaming=False)))
    metric_store.replace_table(means, args.out)


def dashboard_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.live:
        _write_view(spark, LiveDashboard(args.live).series(spark), args.out)
        return
    table = metric_store.JdbcMetricTable(args.jdbc_url, args.jdbc_table) if args.jdbc_url else metric_store.ParquetChangelog(args.store)
    if args.final:
        view = serving.chart_series_latest_windows(table.scan(spark))
    elif args.jdbc_url:
        view = serving.chart_series(table.latest_rows(spark))
    else:
        view = serving.dashboard_refresh(table.scan(spark))
    _write_view(spark, view, args.out)


def _write_view(spark: SparkSession, view: DataFrame, out: str) -> None:
    claim_table(spark, out)
    view.write.mode("overwrite").parquet(out)
    mark_table(spark, out)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="motionlake", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    def source_args(sp: argparse.ArgumentParser) -> None:
        sp.add_argument("--kafka", help="bootstrap servers; without it --topic-dir is read")
        sp.add_argument("--topic", default="logs")
        sp.add_argument("--topic-dir", help="folder of topic records in Parquet")
        sp.add_argument("--min-partitions", type=int, default=None)
        sp.add_argument(
            "--max-offsets-per-trigger", type=int, default=None, help="cap on records per micro-batch"
        )
        sp.add_argument("--max-files-per-trigger", type=int, default=None, help="cap on topic files per micro-batch")

    m = sub.add_parser("metric-stream", help="window means as an append-only changelog")
    source_args(m)
    m.add_argument("--store", help="Parquet changelog folder")
    m.add_argument("--jdbc-url")
    m.add_argument("--jdbc-table", default="sensor_metrics")
    m.add_argument("--current", help="also keep the keyed current-metrics table here")
    m.add_argument("--live", help="also keep the small table of newest rows here, for the dashboard command")
    m.add_argument("--checkpoint", required=True)
    m.add_argument("--watermark", default=None)
    m.add_argument("--trigger", default=None, help="processing-time trigger such as '10 seconds'")
    m.add_argument("--once", action="store_true", help="drain what is available, then stop")
    m.set_defaults(run=metric_stream_command)

    i = sub.add_parser("ingest-stream", help="validate, normalise and publish landed uploads")
    i.add_argument("--landing", required=True)
    i.add_argument("--outcomes", required=True)
    i.add_argument("--quarantine", required=True)
    i.add_argument("--topic-dir")
    i.add_argument("--kafka")
    i.add_argument("--topic", default="logs")
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--copy-window", default=None)
    i.add_argument("--max-files-per-trigger", type=int, default=None, help="cap on landed files per micro-batch")
    i.add_argument("--trigger", default=None)
    i.add_argument("--once", action="store_true")
    i.set_defaults(run=ingest_stream_command)

    r = sub.add_parser("recompute", help="recompute window means over the whole topic")
    source_args(r)
    r.add_argument("--out", required=True)
    r.set_defaults(run=recompute_command)

    d = sub.add_parser("dashboard", help="write the newest chart series")
    d.add_argument("--store", help="Parquet changelog folder")
    d.add_argument("--jdbc-url", help="read the newest rows from a relational table instead")
    d.add_argument("--jdbc-table", default="sensor_metrics")
    d.add_argument("--live", help="read the newest rows that the metric stream keeps here, instead of the changelog")
    d.add_argument("--out", required=True)
    d.add_argument("--final", action="store_true", help="ten newest windows with final means")
    d.set_defaults(run=dashboard_command)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = session.prepare(SparkSession.builder.appName(f"motionlake-{args.command}").getOrCreate())
    args.run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
