"""Where ingest outcomes go: the ingest log, the quarantine and the topic.

One writer serves the batch ingest jobs and, through ``foreachBatch``, the
ingest stream, so both leave the same three outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.sources import topic as topic_io
from motionlake.sources.tables import claim_table

OUTCOME_SCHEMA = "upload_id long, reject_reason string, value string, body string, batch_id long"


class IngestSink:
    """Writer for one batch of ingest outcomes: a batch job calls it once, a
    stream hands it to ``foreachBatch``.

    The ingest log and the quarantine are written under the micro-batch id
    with dynamic partition overwrite, so re-running a batch replaces its own
    files. A file-backed topic takes each message of a batch once, however
    often the batch is run, so different batches need different ids. Publishing
    to Kafka is at-least-once, as any producer is: a batch re-run after a
    failure can publish a message again, which the duplicate-delivery views detect.
    """

    def __init__(self, spark: SparkSession, outcome_path: str, quarantine_path: str, topic_path: str | None = None,
                 kafka_servers: str | None = None, topic: str = "logs") -> None:
        self.spark = spark
        self.outcome_path = outcome_path
        self.quarantine_path = quarantine_path
        self.topic_path = topic_path
        self.kafka_servers = kafka_servers
        self.topic = topic

    def _write(self, rows: DataFrame, path: str, batch_id: int) -> None:
        claim_table(self.spark, path)
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Write one batch of outcomes (``upload_id``, ``reject_reason``,
        ``body``, and ``value`` when there is a message to publish).

        The batch is computed once, for the log, which keeps the body of
        refused uploads. Quarantine and topic are then filled from the log.
        """
        refused = F.col("reject_reason").isNotNull()
        self._write(batch.withColumn("body", F.when(refused, F.col("body"))), self.outcome_path, batch_id)
        logged = self.spark.read.schema(OUTCOME_SCHEMA).parquet(self.outcome_path).where(F.col("batch_id") == batch_id)
        self._write(logged.where(refused).select("upload_id", "reject_reason", "body"), self.quarantine_path, batch_id)
        if "value" in batch.columns and (self.kafka_servers or self.topic_path):
            accepted = logged.where(~refused & F.col("value").isNotNull()).select("upload_id", "value")
            if self.kafka_servers:
                topic_io.publish_to_kafka(accepted.select("value"), self.kafka_servers, self.topic)
            else:
                topic_io.publish_once(self.spark, accepted, self.topic_path, f"batch-{batch_id:019d}", self.topic)


def read_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """The ingest log written by :class:`IngestSink`, without batch ids and bodies.

    ``value`` is NULL throughout where nothing was published. A log without
    rows gives an empty table.
    """
    return spark.read.schema(OUTCOME_SCHEMA).parquet(path).drop("batch_id", "body")


def published_uploads(spark: SparkSession, topic_path: str) -> DataFrame:
    """The records that ingest put on a file-backed topic, with the upload each one comes from."""
    records = topic_io.file_topic_source(spark, topic_path, topic=None).select("partition", "offset", F.col("value").cast("string").alias("value"))
    uploads = topic_io.published_from(spark, topic_path, "upload_id long", "batch-")
    return records.join(uploads, ["partition", "offset"]).select("upload_id", "partition", "offset", "value")
