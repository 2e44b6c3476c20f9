"""Jobs that write: the metric stream, the batch recompute, the ingest stream,
the topic sink and the metric stores. Each writes into a fresh folder under
the cluster's shared folder (``spark.checkpoint.dir``) and returns what it
wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake import session
from motionlake.operators import erasure, event_repair, ingest, metrics, readings, serving
from motionlake.schema import METRIC_COLUMNS, RAW_UPLOAD_SCHEMA, REVISION_SCHEMA
from motionlake.sources import ingest_outputs, metric_store, topic, uploads
from motionlake.sources.tables import METRIC_REVISIONS, RAW_UPLOADS, TOPIC_RECORDS, claim_table, read_table, stored, stream_path, table_path
from motionlake.streaming import archive, backlog, ingest_stream, live_dashboard, metric_stream, presence


def stream_sensor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metric stream over the landed topic from the earliest record
    until it is drained, and return the appended changelog."""
    session.prepare(spark)
    records = topic.file_topic_source(spark, table_path(data_dir, TOPIC_RECORDS), topic=None, streaming=True)
    store = metric_store.ParquetChangelog(session.new_work_dir(spark, "sensor-metrics"))
    query = metric_stream.start_metric_stream(
        records,
        metric_stream.MicrobatchSink(store),
        checkpoint=session.new_work_dir(spark, "sensor-metrics-checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    return store.scan(spark)


def watermarked_sensor_avg(spark: SparkSession, data_dir: str, watermark: str = "1 minute") -> DataFrame:
    """Window means with a watermark: each window is written once, when the
    watermark passes its end, and readings later than that are dropped.
    Windows still open when the input is drained are not written."""
    session.prepare(spark)
    records = topic.file_topic_source(spark, table_path(data_dir, TOPIC_RECORDS), topic=None, streaming=True)
    store = metric_store.ParquetChangelog(session.new_work_dir(spark, "sensor-metrics-watermarked"))
    query = metric_stream.start_metric_stream(
        records,
        metric_stream.MicrobatchSink(store),
        checkpoint=session.new_work_dir(spark, "sensor-metrics-watermarked-checkpoint"),
        watermark=watermark,
        available_now=True,
    )
    query.awaitTermination()
    return store.scan(spark).select(*METRIC_COLUMNS)


def recompute_sensor_metrics(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Recompute the window means over the whole topic in one batch run and
    replace the stored metric table at ``out`` (by default a new one) with
    them."""
    session.prepare(spark)
    path = out or session.new_work_dir(spark, "sensor-metrics-recomputed")
    recomputed = metrics.windowed_sensor_avg(readings.readings(read_table(spark, data_dir, TOPIC_RECORDS)))
    metric_store.replace_table(recomputed, path)
    return spark.read.parquet(path).select(*METRIC_COLUMNS)


def repair_event_times(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Repair device times sent in a wrong unit or by a clock running ahead,
    and replace the metric table at ``out`` (by default a new one) with the
    window means of the repaired times."""
    session.prepare(spark)
    flat = readings.readings(read_table(spark, data_dir, TOPIC_RECORDS))
    repaired = stored(event_repair.repair_event_times(flat), "repaired-readings")
    metric_store.replace_table(metrics.windowed_sensor_avg(repaired), out or session.new_work_dir(spark, "sensor-metrics-repaired"))
    return repaired.select("partition", "offset", "position", "unit", "seconds_ahead", "sensor_timestamp")


def correct_relayed_windows(
    spark: SparkSession, records: DataFrame, store: metric_store.ParquetChangelog, topic_path: str | None = None
) -> DataFrame:
    """Correct the windows in ``store`` whose readings were relayed in a form
    that the metric job cannot read, and list them with their corrected means.

    The corrections are newer than all revisions stored so far, and older than
    those that a stream writes later; a rerun replaces them. A stream keeps its
    own running means, which lack the recovered readings. With ``topic_path``,
    the file-backed topic that it reads, their messages are therefore put there
    once more in the right form: the stream takes them in when it goes on.
    """
    if topic_path:
        repairs = topic.published_batches(spark, topic_path, "repaired-")
        if repairs:
            # The last repair may have stopped before all its messages were published.
            topic.publish_once(spark, readings.repaired_messages(records), topic_path, repairs[-1])
        repaired = topic.published_from(spark, topic_path, "from_partition int, from_offset long", "repaired-")
        done = repaired.select(F.col("from_partition").alias("partition"), F.col("from_offset").alias("offset"))
        records = records.join(stored(done, "repaired-records"), ["partition", "offset"], "left_anti")
    corrected = stored(metrics.backfilled_sensor_avg(readings.readings_with_relayed(records)), "backfilled-windows")
    if not store.exists(spark):
        store.write_batch(metrics.windowed_sensor_avg(readings.readings(records)), 0)
    if topic_path:
        messages = stored(readings.repaired_messages(records), "repaired-messages")
        if not messages.isEmpty():
            store.write_corrections(corrected)
            topic.publish_once(spark, messages, topic_path, f"repaired-{len(repairs):09d}")
    else:
        store.write_corrections(corrected)
    return corrected


def backfill_relayed_readings(spark: SparkSession, data_dir: str, changelog: str | None = None) -> DataFrame:
    """Correct the windows of relayed readings in the metric changelog at
    ``changelog`` and list them with their corrected means.

    Without a changelog there, one is first filled with the means of the
    ordinary readings.
    """
    session.prepare(spark)
    store = metric_store.ParquetChangelog(changelog or session.new_work_dir(spark, "sensor-metrics-backfilled"))
    return correct_relayed_windows(spark, read_table(spark, data_dir, TOPIC_RECORDS), store)


def erase_device_data(
    spark: SparkSession, data_dir: str, device: str = "d1c0ffee-7a11-4e5b-9c2d-00000000a11c", out: str | None = None
) -> DataFrame:
    """Write the landed uploads and the topic without the rows of one device,
    and list the rows left out.

    Both tables go to the data folder ``out`` (by default a new one), under
    their own names; a rerun on that folder erases nothing.
    """
    session.prepare(spark)
    landed, records = read_table(spark, data_dir, RAW_UPLOADS), read_table(spark, data_dir, TOPIC_RECORDS)
    erased = stored(erasure.device_rows(landed, records, device), "erased-rows")
    out = out or session.new_work_dir(spark, "erased")
    for rows, name, key in ((landed, RAW_UPLOADS, erasure.UPLOAD_KEY), (records, TOPIC_RECORDS, erasure.RECORD_KEY)):
        metric_store.replace_table(erasure.without_rows(rows, erased, name, key), table_path(out, name))
    return erased


def erase_device_metrics(
    spark: SparkSession,
    data_dir: str,
    device: str = "d1c0ffee-7a11-4e5b-9c2d-00000000a11c",
    changelog: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Take one device's readings out of the stored window means, and list the
    windows that held any with the means of what remains.

    The changelog at ``changelog`` is copied to ``out`` (by default a new one).
    The listed windows lose all their revisions there and get a corrected one,
    or none when no reading remains. The old changelog stays until its owner
    removes it. A metric stream holds running means of the erased readings too:
    start it anew, over the topic that :func:`erase_device_data` leaves.
    """
    session.prepare(spark)
    landed, records = read_table(spark, data_dir, RAW_UPLOADS), read_table(spark, data_dir, TOPIC_RECORDS)
    rows = stored(erasure.device_rows(landed, records, device), "erased-rows")
    flat = readings.readings(records)
    gone = rows.where((F.col("source") == TOPIC_RECORDS) & (F.col("topic") == readings.MESSAGE_TOPIC))
    marked = flat.join(gone.select("partition", "offset", F.lit(True).alias("erased")), ["partition", "offset"], "left")
    windows = stored(metrics.remaining_sensor_avg(marked.fillna(False, "erased")), "corrected-windows")
    target = metric_store.ParquetChangelog(out or session.new_work_dir(spark, "sensor-metrics-erased"))
    if changelog:
        metric_store.ParquetChangelog(changelog).copy_without(windows, target)
        target.write_corrections(windows.where("remaining > 0"))
    else:
        # Nothing is stored yet: the first table is made without the device.
        kept = flat.join(gone.select("partition", "offset"), ["partition", "offset"], "left_anti")
        target.write_batch(metrics.windowed_sensor_avg(kept), 0)
    return windows


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream over the landing folder until drained; return
    the ingest log (one row per upload id)."""
    session.prepare(spark)
    landed = spark.readStream.schema(RAW_UPLOAD_SCHEMA).parquet(stream_path(spark, table_path(data_dir, RAW_UPLOADS)))
    sink = ingest_outputs.IngestSink(
        spark,
        outcome_path=session.new_work_dir(spark, "ingest-outcomes"),
        quarantine_path=session.new_work_dir(spark, "ingest-quarantine"),
        topic_path=session.new_work_dir(spark, "ingest-topic"),
    )
    query = ingest_stream.start_ingest_stream(
        landed, sink, checkpoint=session.new_work_dir(spark, "ingest-checkpoint"), available_now=True
    )
    query.awaitTermination()
    return ingest_outputs.read_outcomes(spark, sink.outcome_path).select("upload_id", "reject_reason", "value")


def stream_uploads_to_dashboard(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Take landed uploads all the way to the dashboard's chart series.

    One stream validates them and publishes their messages, the next keeps the
    window means of that topic, and the series come from the stored means. All
    tables and checkpoints are kept in ``folder`` (by default a new one); a
    later run there takes in only what has landed since.
    """
    session.prepare(spark)
    folder = (folder or session.new_work_dir(spark, "uploads-to-dashboard")).rstrip("/")
    landed = spark.readStream.schema(RAW_UPLOAD_SCHEMA).parquet(stream_path(spark, table_path(data_dir, RAW_UPLOADS)))
    messages = f"{folder}/topic"
    claim_table(spark, messages)
    sink = ingest_outputs.IngestSink(spark, f"{folder}/outcomes", f"{folder}/quarantine", topic_path=messages)
    ingest_stream.start_ingest_stream(landed, sink, f"{folder}/ingest-checkpoint", available_now=True).awaitTermination()
    store = metric_store.ParquetChangelog(f"{folder}/metrics")
    metric_stream.start_metric_stream(
        topic.file_topic_source(spark, messages, topic=None, streaming=True),
        metric_stream.MicrobatchSink(store),
        f"{folder}/metric-checkpoint",
        available_now=True,
    ).awaitTermination()
    return serving.chart_series_latest_windows(store.scan(spark))


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every accepted, normalised upload to a topic and read the
    topic back."""
    session.prepare(spark)
    landed = uploads.drop_landed_copies(read_table(spark, data_dir, RAW_UPLOADS))
    accepted = ingest.ingest_uploads(landed, copies_removed=True).where(F.col("value").isNotNull())
    path = session.new_work_dir(spark, "topic")
    topic.publish_to_folder(spark, accepted.select("value"), path, "logs")
    return topic.file_topic_source(spark, path).select("key", "value", "topic", "partition", "offset")


def jdbc_scan(spark: SparkSession, data_dir: str, sensor_name: str | None = None) -> DataFrame:
    """Every stored row and column of the metric table, for serving."""
    session.prepare(spark)
    return metric_store.ParquetChangelog(table_path(data_dir, METRIC_REVISIONS)).scan(spark, sensor_name)


def jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the metric rows, one micro-batch after the other, to a table
    that does not exist yet and read the table back."""
    session.prepare(spark)
    store = metric_store.ParquetChangelog(session.new_work_dir(spark, "metric-append"))
    store.append_batches(read_table(spark, data_dir, METRIC_REVISIONS))
    return store.scan(spark)


def store_metric_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the changelog partitioned by micro-batch. The last batch is written
    once more, as after a restart, and replaces its own partition."""
    session.prepare(spark)
    store = metric_store.ParquetChangelog(session.new_work_dir(spark, "metric-changelog"))
    changelog = read_table(spark, data_dir, METRIC_REVISIONS)
    store.write_batches(changelog)
    last = changelog.agg(F.max("batch_id")).first()[0]
    store.write_batches(changelog.where(F.col("batch_id") == last))
    return store.scan(spark)


def merge_metric_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changelog, one micro-batch after the other, into a keyed
    current-metrics table."""
    session.prepare(spark)
    path = session.new_work_dir(spark, "metric-current")
    metric_store.merge_batches(spark, read_table(spark, data_dir, METRIC_REVISIONS), path)
    return metric_store.read_current(spark, path)


def keep_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a small table of the newest metric rows from a stream of the
    changelog, and answer a dashboard refresh from that table alone."""
    session.prepare(spark)
    revisions = spark.readStream.schema(REVISION_SCHEMA).parquet(stream_path(spark, table_path(data_dir, METRIC_REVISIONS)))
    dashboard = live_dashboard.LiveDashboard(session.new_work_dir(spark, "live-dashboard"))
    checkpoint = session.new_work_dir(spark, "live-dashboard-checkpoint")
    live_dashboard.start_live_dashboard(revisions, dashboard, checkpoint, available_now=True).awaitTermination()
    return dashboard.series(spark)


def drain_topic_backlog(spark: SparkSession, data_dir: str, max_records: int = 5000, changelog: str | None = None) -> DataFrame:
    """Run the metric stream over the whole topic in micro-batches of at most
    ``max_records``, and return which records each one took."""
    session.prepare(spark)
    records = readings.topic_records(topic.file_topic_source(spark, table_path(data_dir, TOPIC_RECORDS), topic=None))
    sink = metric_stream.MicrobatchSink(metric_store.ParquetChangelog(changelog or session.new_work_dir(spark, "backlog-metrics")))
    checkpoint = session.new_work_dir(spark, "backlog-checkpoint")

    def start(stream: DataFrame):
        return metric_stream.start_metric_stream(stream, sink, checkpoint, available_now=True)

    return backlog.drain_backlog(spark, records, session.new_work_dir(spark, "backlog"), start, max_records)


def archive_readings(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the topic into a lasting archive at ``out`` (by default a new
    one), and return all its readings."""
    session.prepare(spark)
    records = topic.file_topic_source(spark, table_path(data_dir, TOPIC_RECORDS), topic=None, streaming=True)
    kept = archive.ReadingArchive(out or session.new_work_dir(spark, "archive"))
    archive.start_archive_stream(records, kept, session.new_work_dir(spark, "archive-checkpoint"), available_now=True).awaitTermination()
    return kept.readings(spark)


def track_online_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the topic as a stream and return each device's unbroken periods
    of messages."""
    session.prepare(spark)
    records = topic.file_topic_source(spark, table_path(data_dir, TOPIC_RECORDS), topic=None, streaming=True)
    online = presence.OnlinePeriods(session.new_work_dir(spark, "online-devices"))
    checkpoint = session.new_work_dir(spark, "online-devices-checkpoint")
    presence.start_presence_stream(records, online, checkpoint, available_now=True).awaitTermination()
    return online.periods(spark)
