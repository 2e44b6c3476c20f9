"""A lasting archive of all readings, by the day they were taken.

A topic keeps its records only for a while. The archive stream reads each
message once, however often it was delivered, and stores its readings with all
channels as they were sent. Records without readings are kept as they are, so
that they can be read again when their producer is understood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from motionlake.functions.json_text import decode_value, expand_once, json_text, parse_message
from motionlake.functions.timeconv import event_time, utc_day
from motionlake.operators.readings import MESSAGE_TOPIC, explode_readings, topic_records
from motionlake.schema import MESSAGE_SCHEMA, READING_SCHEMA, TOPIC_RECORD_SCHEMA
from motionlake.sources.tables import claim_table, has_data
from motionlake.streaming.state import use_rocksdb_state

ARCHIVE_SCHEMA = (
    T.StructType()
    .add("event_day", T.DateType())
    .add("messageId", T.StringType())
    .add("sessionId", T.StringType())
    .add("deviceId", T.StringType())
    .add("recording_timestamp", T.StringType())
    .add("position", T.IntegerType())
    .add("sensor_name", T.StringType())
    .add("sensor_time", T.LongType())
    .add("sensor_timestamp", T.TimestampType())
    .add("channels", T.StringType())
    .add("sensor_accuracy", T.FloatType())
)

# The message with each reading's values left as they were sent.
_UNTYPED_READING = T.StructType([T.StructField(f.name, T.VariantType()) if f.name == "values" else f for f in READING_SCHEMA])
_UNTYPED_MESSAGE = T.StructType([T.StructField(f.name, T.ArrayType(_UNTYPED_READING)) if f.name == "sensors" else f for f in MESSAGE_SCHEMA])


def distinct_messages(records: DataFrame, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """Messages with readings, once for each different value, and every record without readings.

    A message has its fields, and its ``record`` is NULL; a record without
    readings is in ``record``. On a stream, the digests of all messages seen are
    kept as state.
    """
    whole = F.struct(*TOPIC_RECORD_SCHEMA.names).alias("record")
    decoded = topic_records(records, topic).select(whole, decode_value("value").alias("json"))
    parsed = expand_once(decoded, ["record"], parse_message(F.col("json"), _UNTYPED_MESSAGE))
    unread = ~F.coalesce(F.size("sensors") > 0, F.lit(False))

    def of_unread(value: str) -> Column:
        return F.when(unread, F.col(value))

    keyed = parsed.select(
        F.unhex(F.sha2("record.value", 256)).alias("digest"),
        of_unread("record.partition").alias("own_partition"),
        of_unread("record.offset").alias("own_offset"),
        *MESSAGE_SCHEMA.names,
        of_unread("record").alias("record"),
    )
    return keyed.dropDuplicates(["digest", "own_partition", "own_offset"])


def archived_readings(messages: DataFrame) -> DataFrame:
    """One row per reading of :func:`distinct_messages`, in the archive's columns.

    ``channels`` is the JSON text of all values sent, equal to them as parsed
    JSON: ``1.0`` may be written as ``1``.
    """
    values = F.col("sensor.values")
    timestamp = event_time("sensor.time")
    return explode_readings(messages.where("record IS NULL").select(*MESSAGE_SCHEMA.names)).select(
        utc_day(timestamp).alias("event_day"),
        "messageId",
        "sessionId",
        "deviceId",
        "recording_timestamp",
        "position",
        F.col("sensor.name").alias("sensor_name"),
        F.col("sensor.time").alias("sensor_time"),
        timestamp.alias("sensor_timestamp"),
        F.when(~F.is_variant_null(values), json_text(values)).alias("channels"),
        F.col("sensor.accuracy").alias("sensor_accuracy"),
    )


class ReadingArchive:
    """``foreachBatch`` writer of the archive under ``path``.

    Readings are stored by ``event_day``, late ones with their own day, and
    within it by micro-batch: a batch that is processed again after a failure
    replaces what it wrote before.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self.readings_path = f"{path}/readings"
        self.unread_path = f"{path}/unread"

    def _write(self, rows: DataFrame, path: str, batch_id: int, *by: str) -> None:
        tagged = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        tagged.write.option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch_id").mode("overwrite").parquet(path)

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        claim_table(messages.sparkSession, self.path)
        messages.persist()
        try:
            self._write(archived_readings(messages), self.readings_path, batch_id, "event_day")
            self._write(messages.where("record IS NOT NULL").select("record.*"), self.unread_path, batch_id)
        finally:
            messages.unpersist()

    def _read(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        if not has_data(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(path).select(*schema.names)

    def readings(self, spark: SparkSession) -> DataFrame:
        """All archived readings; a filter on ``event_day`` opens only those days."""
        return self._read(spark, self.readings_path, ARCHIVE_SCHEMA)

    def unread(self, spark: SparkSession) -> DataFrame:
        """All records without readings, as they were on the topic."""
        return self._read(spark, self.unread_path, TOPIC_RECORD_SCHEMA)


def start_archive_stream(records: DataFrame, archive: ReadingArchive, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``archive`` up to date from a stream of topic records."""
    use_rocksdb_state(records.sparkSession)
    writer = distinct_messages(records).writeStream.foreachBatch(archive).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
