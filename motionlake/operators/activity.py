"""Device and session activity over the message topic.

Record-level figures (messages, readings per message) come straight from the
parsed ``sensors`` array, so they need no explode and no shuffle of readings;
reading-level figures aggregate the flat table with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlake.functions.timeconv import event_time, floor_div, utc_day
from motionlake.session import shared_dir


def with_reading_count(parsed: DataFrame) -> DataFrame:
    """Parsed records that hold at least one reading, with ``readings``."""
    return parsed.withColumn("readings", F.size("sensors")).where(
        F.col("sensors").isNotNull() & (F.col("readings") > 0)
    )


def device_daily_activity(parsed: DataFrame) -> DataFrame:
    """Messages, readings and sessions per device and UTC arrival day.

    The distinct session count is planned by Spark as a two-level aggregate,
    so a heavy device is spread over its sessions before the final merge.
    """
    return (
        with_reading_count(parsed)
        .groupBy("deviceId", utc_day("arrival").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("readings").cast("long").alias("readings"),
            F.count_distinct("sessionId").alias("sessions"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
    )


def message_reading_stats(parsed: DataFrame) -> DataFrame:
    """Per record with readings: how many, how many carry a time, and the
    event-time span, computed from the array itself (no explode)."""
    times = F.transform("sensors", lambda s: s["time"])
    return with_reading_count(parsed).select(
        "partition",
        "offset",
        "deviceId",
        "sessionId",
        F.col("readings").cast("int").alias("readings"),
        F.size(F.filter(times, lambda t: t.isNotNull())).cast("int").alias("timed_readings"),
        event_time(F.array_min(times)).alias("first_event"),
        event_time(F.array_max(times)).alias("last_event"),
        F.col("arrival"),
    )


def top_devices(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices sending the most readings, with their share.

    Readings per device come from per-record counts, so no reading is
    shuffled. The per-device table (one row per device) is checkpointed to
    the shared folder once, and both the ranking and the grand total are read
    from it, so the topic is read and parsed a single time.
    """
    shared_dir(parsed.sparkSession)
    per_device = (
        with_reading_count(parsed)
        .where(F.col("deviceId").isNotNull())
        .groupBy("deviceId")
        .agg(F.sum("readings").cast("long").alias("readings"), F.count(F.lit(1)).alias("messages"))
        .checkpoint()
    )
    total = per_device.agg(F.sum("readings")).scalar()
    order = (F.col("readings").desc(), F.col("deviceId").asc())
    ranked = per_device.orderBy(*order).limit(k)
    return ranked.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int").alias("rank"),
        "deviceId",
        "readings",
        "messages",
        (F.col("readings") / total).cast("double").alias("share"),
    )


def session_summary(flat: DataFrame) -> DataFrame:
    """Devices, messages, readings, sensors and time spans per session.

    Readings are first summed per session, device and sensor name, so that
    distinct devices and sensors are counted over few rows. A record is
    counted by its first reading.
    """
    parts = flat.groupBy("sessionId", "deviceId", "sensor_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("position") == 0).alias("messages"),
        F.min("sensor_timestamp").alias("first_event"),
        F.max("sensor_timestamp").alias("last_event"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )
    return parts.groupBy("sessionId").agg(
        F.count_distinct("deviceId").alias("devices"),
        F.sum("messages").alias("messages"),
        F.sum("readings").alias("readings"),
        F.count_distinct("sensor_name").alias("sensors"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def session_gaps(flat: DataFrame, gap_seconds: float = 5.0, bucket_seconds: int = 60) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between consecutive distinct event
    times of each session.

    A session can hold a large share of all readings, so it is never sorted
    as one group. Times are shuffled once, by (session, minute bucket), which
    spreads a heavy session over many tasks; de-duplication, ordering within a
    bucket and the bucket's first and last time all reuse that partitioning.
    Gaps that cross a bucket edge come from one (first, last) pair per bucket,
    ordered per session: a row per minute of the session, not per reading.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    bucket_us = bucket_seconds * 1_000_000
    times = (
        flat.where(F.col("sessionId").isNotNull() & F.col("sensor_timestamp").isNotNull())
        .select("sessionId", F.unix_micros("sensor_timestamp").alias("us"))
        .withColumn("bucket", floor_div(F.col("us"), bucket_us))
        .repartition("sessionId", "bucket")
        .groupBy("sessionId", "bucket", "us")
        .agg(F.lit(1).alias("_one"))
        .drop("_one")
    )
    inner_w = Window.partitionBy("sessionId", "bucket").orderBy("us")
    inner = times.select(
        "sessionId", F.lag("us").over(inner_w).alias("start_us"), F.col("us").alias("end_us")
    )
    edges = times.groupBy("sessionId", "bucket").agg(F.min("us").alias("lo"), F.max("us").alias("hi"))
    edge_w = Window.partitionBy("sessionId").orderBy("bucket")
    across = edges.select(
        "sessionId", F.lag("hi").over(edge_w).alias("start_us"), F.col("lo").alias("end_us")
    )
    gaps = inner.unionByName(across).where(
        F.col("start_us").isNotNull() & ((F.col("end_us") - F.col("start_us")) > gap_us)
    )
    return gaps.select(
        "sessionId",
        F.timestamp_micros("start_us").alias("gap_start"),
        F.timestamp_micros("end_us").alias("gap_end"),
        ((F.col("end_us") - F.col("start_us")) / 1_000_000.0).alias("gap_seconds"),
    )


def sensor_sample_rate(flat: DataFrame) -> DataFrame:
    """Sampling rate of each sensor within each recording session.

    Per (session, sensor name) over timed readings: the count, the event-time
    span and the mean rate in readings per second over that span (NULL when
    all readings share one instant). A rate far from the others of its sensor
    points at dropped or repeated readings.
    """
    agg = (
        flat.where(F.col("sensor_timestamp").isNotNull())
        .groupBy("sessionId", "sensor_name")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("sensor_timestamp").alias("first_event"),
            F.max("sensor_timestamp").alias("last_event"),
        )
    )
    span = (F.unix_micros("last_event") - F.unix_micros("first_event")) / 1_000_000.0
    return agg.select(
        "sessionId",
        "sensor_name",
        "readings",
        "first_event",
        "last_event",
        span.alias("span_seconds"),
        F.when(span > 0, (F.col("readings") - 1) / span).alias("readings_per_second"),
    )
