"""The streaming ingest job over the landing folder.

Each new landed upload is validated and normalised once. Copies of an upload
id are dropped by Spark's streaming de-duplication before any body is parsed;
its state (one entry per upload id) lives in the checkpoint, so a copy
arriving in a later micro-batch or after a restart adds nothing. Each
micro-batch then goes to three places: accepted messages to the message
topic, refusals with their reason to a quarantine table, and every outcome to
the ingest log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionlake.operators import ingest
from motionlake.sources.ingest_outputs import IngestSink
from motionlake.streaming.state import use_rocksdb_state


def ingest_updates(
    landed: DataFrame, endpoint: str = ingest.LOGS_ENDPOINT, copy_window: str | None = None
) -> DataFrame:
    """Validated, normalised uploads of one endpoint, each upload id once.

    ``landed`` has the raw upload columns (``body`` holding the text). By
    default every upload id ever seen stays in the de-duplication state, so a
    copy is dropped however late it lands. ``copy_window`` (such as
    ``"1 hour"``) bounds that state instead: ids are forgotten once the
    receive-time watermark passes them, which suits landing retries that
    follow the original within the window.
    """
    source = landed.where(F.col("endpoint") == F.lit(endpoint))
    if copy_window:
        source = source.withWatermark("received_at", copy_window).dropDuplicatesWithinWatermark(["upload_id"])
    else:
        source = source.dropDuplicates(["upload_id"])
    return ingest.ingest_outcomes(source, endpoint, copies_removed=True)


def start_ingest_stream(landed: DataFrame, sink: IngestSink, checkpoint: str, available_now: bool = False,
                        processing_time: str | None = None, copy_window: str | None = None) -> StreamingQuery:
    """Start the ingest stream over streaming landed uploads."""
    use_rocksdb_state(landed.sparkSession)
    writer = (
        ingest_updates(landed, copy_window=copy_window)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

