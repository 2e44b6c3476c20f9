"""The message topic as a source and a sink.

In production the topic is Kafka: :func:`kafka_source` and
:func:`kafka_sink_options` build the Spark Kafka connector calls, which need
the ``spark-sql-kafka`` package on the classpath. The same record shape can
also live in a folder of Parquet files (a landed copy of the topic), which the
file-backed functions read and write with identical columns, so every job runs
unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motionlake.schema import TOPIC_RECORD_SCHEMA
from motionlake.sources.tables import folder_exists, folder_names, has_data, publish_folder, read_number, stored, stream_path, write_number


def kafka_source_options(
    servers: str,
    topic: str = "logs",
    streaming: bool = True,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``format("kafka")`` subscribing to ``topic`` from
    ``starting_offsets``. ``min_partitions`` splits large topic partitions
    across more tasks; ``max_offsets_per_trigger`` caps a micro-batch."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger and streaming:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(options or {})
    return opts


def kafka_source(
    spark: SparkSession,
    servers: str,
    topic: str = "logs",
    streaming: bool = True,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` from ``starting_offsets``; records keep the
    connector's seven columns (see :func:`kafka_source_options`)."""
    reader = spark.readStream if streaming else spark.read
    opts = kafka_source_options(
        servers, topic, streaming, starting_offsets, min_partitions, max_offsets_per_trigger, options
    )
    return reader.format("kafka").options(**opts).load()


def kafka_sink_options(servers: str, topic: str = "logs") -> dict[str, str]:
    """Options for ``write.format("kafka")`` publishing to ``topic``."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def file_topic_source(
    spark: SparkSession,
    path: str,
    topic: str | None = "logs",
    streaming: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records kept as Parquet files, in the stream source's shape.

    As a stream, files are taken oldest first, ``max_files_per_trigger`` at a
    time, and the checkpoint remembers which files were consumed.
    """
    if streaming:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        records = reader.parquet(stream_path(spark, path))
    else:
        records = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)
    return records if topic is None else records.where(F.col("topic") == F.lit(topic))


def as_records(values: DataFrame, topic: str = "logs") -> DataFrame:
    """Unkeyed records for ``topic`` from a ``value`` text or bytes column."""
    value = F.col("value")
    if dict(values.dtypes)["value"] == "string":
        value = F.encode(value, "UTF-8")
    return values.select(F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def publish_to_kafka(values: DataFrame, servers: str, topic: str = "logs") -> None:
    """Write unkeyed records to a Kafka topic (batch)."""
    as_records(values, topic).select("value").write.format("kafka").options(
        **kafka_sink_options(servers, topic)
    ).save()


_NEXT_OFFSET = "_next_offset"
_PUBLISHING = -1
# Bits of an offset that hold the write task; the row's place in its task is above them.
_TASK_BITS = 21


def _next_offset(spark: SparkSession, path: str) -> int:
    """The first offset above all that the topic holds.

    A publish that did not finish leaves no number behind; the offsets on the
    topic, and those already given to its records, are then read instead.
    """
    known = read_number(spark, f"{path}/{_NEXT_OFFSET}")
    if known is not None and known != _PUBLISHING:
        return known
    used = published_from(spark, path, "value string").select("offset")
    if has_data(spark, path):
        used = used.union(spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path).select("offset"))
    highest = used.agg(F.max("offset")).first()[0]
    return 0 if highest is None else highest + 1


def publish_to_folder(
    spark: SparkSession, values: DataFrame, path: str, topic: str = "logs", partitions: int = 8
) -> None:
    """Append unkeyed records to a file-backed topic, without a shuffle.

    Each write task publishes to topic partition ``task % partitions``.
    Offsets start above all earlier ones and never repeat: within a write
    they are made of the row's place in its task and the task, so they rise
    but need not be dense. The next free offset is kept in a small file inside
    the topic folder, hidden from readers of the records. It is marked as
    unknown before any record is written, so a publish that follows a crash
    looks up which offsets were used.
    """
    path = path.rstrip("/")
    _append(spark, _numbered(values, _next_offset(spark, path), partitions), path, topic)


def _numbered(values: DataFrame, first: int, partitions: int) -> DataFrame:
    """Add ``partition`` and ``offset``, from ``first`` on, by write task and place."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return values.select(
        "*",
        F.pmod(F.spark_partition_id(), F.lit(partitions)).alias("partition"),
        (F.lit(first).cast("long") + F.shiftleft(place, _TASK_BITS) + F.spark_partition_id()).alias("offset"),
    )


def _append(spark: SparkSession, numbered: DataFrame, path: str, topic: str) -> None:
    write_number(spark, f"{path}/{_NEXT_OFFSET}", _PUBLISHING)
    published = Observation()
    records = numbered.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("value", "UTF-8").alias("value") if dict(numbered.dtypes)["value"] == "string" else "value",
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.observe(published, F.max("offset").alias("highest")).write.mode("append").parquet(path)
    highest = published.get["highest"]
    # Without new records the offsets in use are looked up next time.
    write_number(spark, f"{path}/{_NEXT_OFFSET}", _PUBLISHING if highest is None else highest + 1)


# Which records each batch was given, inside the topic folder but hidden from its readers.
_PUBLISHED = "_published"


def publish_once(spark: SparkSession, values: DataFrame, path: str, batch: str, topic: str = "logs", partitions: int = 8) -> None:
    """Append the records of one named batch to a file-backed topic exactly once.

    ``values`` has a ``value`` and columns that tell where it comes from. Their
    offsets are written down before anything is published. A batch that is
    published again, after a failure at any point, keeps these, and only those
    of its records that are not on the topic yet are appended. One job
    publishes to a topic at a time.
    """
    path = path.rstrip("/")
    log = f"{path}/{_PUBLISHED}/{batch}"
    again = folder_exists(spark, log)
    if not again:
        first = _next_offset(spark, path)
        write_number(spark, f"{path}/{_NEXT_OFFSET}", _PUBLISHING)
        publish_folder(_numbered(values, first, partitions), log)
    given = spark.read.schema(_numbered(values, 0, partitions).schema).parquet(log)
    if again and has_data(spark, path):
        span = given.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).first()
        there = spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path).where(F.col("offset").between(span["first"], span["last"]))
        given = stored(given.join(there.select("partition", "offset"), ["partition", "offset"], "left_anti"), "unpublished")
        if given.isEmpty():
            return
    _append(spark, given, path, topic)


def published_batches(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the batches that :func:`publish_once` was given, in order."""
    return folder_names(spark, f"{path.rstrip('/')}/{_PUBLISHED}", prefix)


def published_from(spark: SparkSession, path: str, origin: str, prefix: str = "") -> DataFrame:
    """Partition and offset of the records that :func:`publish_once` gave to
    batches whose names start with ``prefix``, and where they come from:
    ``origin`` declares the columns, such as ``upload_id long``."""
    log = f"{path.rstrip('/')}/{_PUBLISHED}"
    schema = f"{origin}, partition int, offset long"
    batches = [f"{log}/{name}" for name in published_batches(spark, path, prefix)]
    return spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)
