"""Batch queries over landed upload bodies: the ingest side of the system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake import session
from motionlake.operators import ingest, lost_messages, metrics, readings
from motionlake.sources import topic
from motionlake.sources import uploads as upload_source
from motionlake.sources.ingest_outputs import IngestSink, read_outcomes
from motionlake.sources.tables import RAW_UPLOADS, TOPIC_RECORDS, has_data, read_table, stored


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row, copies included."""
    session.prepare(spark)
    return read_table(spark, data_dir, RAW_UPLOADS)


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each upload once: landed copies are removed before any body is parsed."""
    session.prepare(spark)
    return upload_source.drop_landed_copies(read_table(spark, data_dir, RAW_UPLOADS))


def raw_message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed body as a text row with its landing metadata."""
    session.prepare(spark)
    return upload_source.raw_message_source(spark, upload_source.landed_path(data_dir))


def _outputs(spark: SparkSession, name: str, publish: bool) -> IngestSink:
    """An ingest writer with fresh log, quarantine and (optionally) topic
    folders under the shared folder."""
    return IngestSink(
        spark,
        outcome_path=session.new_work_dir(spark, f"{name}-log"),
        quarantine_path=session.new_work_dir(spark, f"{name}-quarantine"),
        topic_path=session.new_work_dir(spark, f"{name}-topic") if publish else None,
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or refused, with the reason, for every upload; refused bodies
    go to a quarantine table with their reason."""
    validated = ingest.parse_uploads(_uploads(spark, data_dir)).select("upload_id", "endpoint", "reject_reason", "body")
    outputs = _outputs(spark, "validation", publish=False)
    outputs(validated, 0)
    return read_outcomes(spark, outputs.outcome_path).select("upload_id", "reject_reason")


def normalize_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids, receive time and reading count of each accepted upload."""
    return ingest.normalize_envelope(_landed(spark, data_dir))


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading of each accepted upload, fields untyped."""
    return ingest.normalize_readings(_uploads(spark, data_dir), copies_removed=True)


def receive_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The receive time of each upload as zone-less ISO text."""
    return ingest.receive_timestamp(_landed(spark, data_dir))


def serialize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted upload's normalised message as JSON text."""
    out = ingest.ingest_uploads(_uploads(spark, data_dir), copies_removed=True)
    return out.where(F.col("value").isNotNull()).select("upload_id", "value")


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch ingest job: validate every landed body, quarantine refusals
    with their reason, publish accepted messages (stamped with their receive
    time) to the topic without a key, and return the ingest log."""
    outputs = _outputs(spark, "ingest", publish=True)
    outputs(ingest.ingest_outcomes(_uploads(spark, data_dir), copies_removed=True), 0)
    return read_outcomes(spark, outputs.outcome_path)


def raw_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed body that is JSON, unchanged in meaning."""
    return ingest.raw_relay(_landed(spark, data_dir))


def relay_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pass-through job: publish every JSON body posted to the relay
    endpoint to the topic unchanged in meaning, refuse the rest."""
    outputs = _outputs(spark, "relay", publish=True)
    outputs(ingest.relay_outcomes(_uploads(spark, data_dir), copies_removed=True), 0)
    log = read_outcomes(spark, outputs.outcome_path)
    return log.select("upload_id", F.col("reject_reason").isNull().alias("accepted"), "value")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct uploads per endpoint and validation outcome."""
    return ingest.reject_reason_counts(_landed(spark, data_dir))


def uploads_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end in batch: ingest the landed uploads (quarantining refusals
    and publishing accepted messages to a topic), then compute 10-second
    window means from that topic exactly as the metric job reads it."""
    outputs = _outputs(spark, "uploads-to-metrics", publish=True)
    outputs(ingest.ingest_outcomes(_uploads(spark, data_dir), copies_removed=True), 0)
    records = topic.file_topic_source(spark, outputs.topic_path)
    return metrics.windowed_sensor_avg(readings.readings(records))


def republish_lost_uploads(spark: SparkSession, data_dir: str, republished: str | None = None) -> DataFrame:
    """Publish accepted uploads that never reached the topic, and list them.

    They go to the file-backed topic at ``republished`` (by default a new
    one). What an earlier run published there counts as arrived, so a rerun
    publishes nothing again.
    """
    path = republished or session.new_work_dir(spark, "republished")
    records = read_table(spark, data_dir, TOPIC_RECORDS)
    if has_data(spark, path):
        records = records.unionByName(topic.file_topic_source(spark, path))
    lost = stored(ingest.lost_messages(_uploads(spark, data_dir), records), "lost-uploads")
    topic.publish_to_folder(spark, lost.select("value"), path)
    return lost


def find_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each session's message numbers: messages that never landed."""
    return lost_messages.find_lost_messages(_landed(spark, data_dir))


# Reference SQL (DuckDB) for the receive time text of each upload.
RECEIVE_TIMESTAMP_SQL = """
SELECT DISTINCT upload_id,
  CASE WHEN epoch_us(received_at) % 1000000 = 0
       THEN strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp
FROM raw_uploads
"""
