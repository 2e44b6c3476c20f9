"""Which phones are sending: unbroken periods of messages, kept up to date by a stream.

Periods can be joined in any order: those of a micro-batch and those stored so
far give the same periods as all records at once. Each micro-batch therefore
adds only its own periods to the store, however old or late its records are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from motionlake.functions.json_text import decode_value, expand_once, parse_message
from motionlake.functions.timeconv import floor_div
from motionlake.operators.readings import MESSAGE_TOPIC, topic_records
from motionlake.schema import MESSAGE_SCHEMA
from motionlake.sources.metric_store import add_run, read_runs

PERIOD_SCHEMA = "deviceId STRING, online_from TIMESTAMP, online_until TIMESTAMP, messages LONG"


def device_records(records: DataFrame, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """``deviceId`` and arrival of each record that names a device, as a period of one message."""
    decoded = topic_records(records, topic).select("timestamp", decode_value("value").alias("json"))
    owner = parse_message(F.col("json"), StructType([MESSAGE_SCHEMA["deviceId"]]))
    named = expand_once(decoded, ["timestamp"], owner).where("deviceId IS NOT NULL")
    return named.select("deviceId", F.col("timestamp").alias("online_from"), F.col("timestamp").alias("online_until"), F.lit(1).cast("long").alias("messages"))


def _joined(periods: DataFrame, *by: str | Column) -> DataFrame:
    return periods.groupBy("deviceId", *by).agg(
        F.min("online_from").alias("online_from"), F.max("online_until").alias("online_until"), F.sum("messages").alias("messages")
    )


def join_periods(periods: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Join periods of a device that follow each other by at most ``gap_seconds``.

    Periods that begin in the same ``gap_seconds`` of the clock always belong
    together. They are summed up first, so that what is sorted for a device
    grows with the time it was online, not with its messages.
    """
    gap_us = gap_seconds * 1_000_000
    close = _joined(periods, floor_div(F.unix_micros("online_from"), gap_us).alias("slot"))
    earlier = Window.partitionBy("deviceId").orderBy("slot")
    reached = F.max(F.unix_micros("online_until")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.unix_micros("online_from") - reached <= gap_us, 0).otherwise(1)
    numbered = close.withColumn("begins", begins).withColumn("period", F.sum("begins").over(earlier))
    return _joined(numbered, "period").drop("period")


class OnlinePeriods:
    """``foreachBatch`` writer of the periods under ``path``; a repeated micro-batch changes nothing."""

    def __init__(self, path: str, gap_seconds: int = 60) -> None:
        self.path = path
        self.gap_seconds = gap_seconds

    def _join(self, periods: DataFrame) -> DataFrame:
        return join_periods(periods, self.gap_seconds)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        add_run(batch.sparkSession, self._join(batch), self.path, self._join, batch_id)

    def periods(self, spark: SparkSession) -> DataFrame:
        """All periods so far, those still open included."""
        return self._join(read_runs(spark, self.path, PERIOD_SCHEMA))


def start_presence_stream(records: DataFrame, online: OnlinePeriods, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``online`` up to date from a stream of topic records."""
    writer = device_records(records).writeStream.foreachBatch(online).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
