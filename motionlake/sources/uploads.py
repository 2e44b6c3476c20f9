"""Landed upload bodies as a batch or streaming source.

The upload endpoints land each POST body unchanged with its id, receive time
and endpoint. Landing is at-least-once, so a body can appear twice; readers
keep every copy and leave de-duplication to the jobs that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.schema import RAW_UPLOAD_SCHEMA
from motionlake.sources.tables import RAW_UPLOADS, stored, stream_path, table_path


def landed_path(data_dir: str) -> str:
    """Where the landed upload table of a data folder lives."""
    return table_path(data_dir, RAW_UPLOADS)


def raw_message_source(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed bodies as ``upload_id, received_at, endpoint, value`` rows.

    ``fmt="parquet"`` reads landed rows with their metadata. ``fmt="text"``
    reads files holding one body per line; each line's file modification time
    stands in for the receive time, the file name for the endpoint, and the
    id is NULL. The body is never trimmed or re-encoded.
    """
    if fmt == "text":
        reader = spark.readStream if streaming else spark.read
        if streaming and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.format("text").load(path)
        return lines.select(
            F.lit(None).cast("long").alias("upload_id"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.col("_metadata.file_name").alias("endpoint"),
            F.col("value"),
        )
    if streaming:
        reader = spark.readStream.schema(RAW_UPLOAD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        landed = reader.parquet(stream_path(spark, path))
    else:
        landed = spark.read.schema(RAW_UPLOAD_SCHEMA).parquet(path)
    return landed.select("upload_id", "received_at", "endpoint", F.col("body").alias("value"))


def drop_landed_copies(landed: DataFrame) -> DataFrame:
    """Landed rows with every repeated copy of an ``upload_id`` removed.

    Copies are identical rows, so any one may stay; the first by landing
    position (file, row) is kept. The full shuffle carries only the 8-byte
    ids, to find the ids landed more than once (about one in a hundred);
    positions are looked up for those ids alone. The list of repeats is written
    to the shared folder first: while it is small, the rows on it are removed
    without shuffling any body; a list too long to broadcast costs one shuffle.

    ``landed`` must be a file scan (its ``_metadata`` column names each row's
    file and position).
    """
    repeated_ids = (
        landed.groupBy("upload_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1).select("upload_id")
    )
    position = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    candidates = landed.select("upload_id", position.alias("pos")).join(repeated_ids, "upload_id", "left_semi")
    first = candidates.groupBy("upload_id").agg(F.min("pos").alias("first"))
    repeats = candidates.join(first, "upload_id").where(F.col("pos") != F.col("first")).select(
        F.col("pos.file").alias("_file"), F.col("pos.row").alias("_row")
    )
    tagged = landed.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))
    return tagged.join(stored(repeats, "landed-repeats"), ["_file", "_row"], "left_anti").drop("_file", "_row")
