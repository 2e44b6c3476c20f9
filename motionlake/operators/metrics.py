"""Event-time window aggregates over the flat reading table.

Every aggregate here is an ordinary ``groupBy`` with built-in aggregate
functions, so Spark computes partial aggregates before the shuffle: however
many readings one device or one window holds, only one small buffer per group
and task crosses the network. The same functions run on streaming input,
where Spark keeps the buffers in its state store.

Means are taken in double precision over the 32-bit channel values, skip
NULLs, give NULL when every value is NULL and NaN when any value is NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlake.functions.timeconv import utc_day
from motionlake.schema import AVG_COLUMNS, CHANNEL_COLUMNS, CHANNEL_KEYS, WINDOW_DURATION


def channel_means() -> list[Column]:
    """``avg_x_value`` ... ``avg_qz``: the ten channel means."""
    return [F.avg(c).alias(a) for c, a in zip(CHANNEL_COLUMNS, AVG_COLUMNS)]


def timed(flat: DataFrame) -> DataFrame:
    """Readings that carry an event time."""
    return flat.where(F.col("sensor_timestamp").isNotNull())


def tumbling_window(flat: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Add ``startdate, enddate``: the epoch-aligned window ``[start, start + D)``.

    Readings without an event time get no row; a reading on a boundary
    belongs to the later window.
    """
    w = F.window("sensor_timestamp", duration)
    return (
        timed(flat)
        .withColumn("window", w)
        .withColumn("startdate", F.col("window.start"))
        .withColumn("enddate", F.col("window.end"))
        .drop("window")
    )


def window_bounds(aggregated: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Split the ``window`` struct into ``startdate, enddate`` and fix the
    public column order: bounds, ``sensor_name``, ``extra``, the ten means."""
    return aggregated.select(
        F.col("window.start").alias("startdate"),
        F.col("window.end").alias("enddate"),
        "sensor_name",
        *extra,
        *AVG_COLUMNS,
    )


def windowed_sensor_avg(flat: DataFrame, duration: str = WINDOW_DURATION, slide: str | None = None) -> DataFrame:
    """Mean of each channel per event-time window and sensor name.

    All devices and sessions are pooled; names are compared exactly and NULL
    is its own group. With ``slide`` the windows overlap.
    """
    w = F.window("sensor_timestamp", duration, slide) if slide else F.window("sensor_timestamp", duration)
    agg = timed(flat).groupBy(w.alias("window"), "sensor_name").agg(*channel_means())
    return window_bounds(agg)


def backfilled_sensor_avg(flat: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Means of the windows that readings of relayed messages belong to.

    ``flat`` holds ordinary and relayed readings
    (:func:`motionlake.operators.readings.readings_with_relayed`). The means
    are over both; ``recovered`` counts the relayed ones.
    """
    agg = (
        timed(flat)
        .groupBy(F.window("sensor_timestamp", duration).alias("window"), "sensor_name")
        .agg(F.count_if("relayed").alias("recovered"), *channel_means())
    )
    return window_bounds(agg.where(F.col("recovered") > 0), ("recovered",))


def remaining_sensor_avg(flat: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Means of the windows that ``erased`` readings belong to, over the other readings alone.

    ``erased`` and ``remaining`` count both kinds; without remaining readings
    the means are NULL.
    """
    left = [F.avg(F.when(~F.col("erased"), F.col(c))).alias(a) for c, a in zip(CHANNEL_COLUMNS, AVG_COLUMNS)]
    agg = (
        timed(flat)
        .groupBy(F.window("sensor_timestamp", duration).alias("window"), "sensor_name")
        .agg(F.count_if("erased").alias("_erased"), F.count_if(~F.col("erased")).alias("remaining"), *left)
    )
    return window_bounds(agg.where(F.col("_erased") > 0).withColumnRenamed("_erased", "erased"), ("erased", "remaining"))


def windowed_sensor_avg_counted(flat: DataFrame, duration: str = WINDOW_DURATION, by: tuple[str, ...] = ()) -> DataFrame:
    """Window means with the reading count behind each row.

    ``by`` adds group keys such as ``deviceId`` between the bounds and the
    sensor name, so one device's motion is not pooled with others'.
    """
    agg = (
        timed(flat)
        .groupBy(F.window("sensor_timestamp", duration).alias("window"), *by, "sensor_name")
        .agg(F.count(F.lit(1)).alias("readings"), *channel_means())
    )
    return agg.select(
        F.col("window.start").alias("startdate"),
        F.col("window.end").alias("enddate"),
        *by,
        "sensor_name",
        "readings",
        *AVG_COLUMNS,
    )


def session_sensor_avg(flat: DataFrame) -> DataFrame:
    """Channel means per recording session and sensor name over the whole
    session, with the reading count and event-time span."""
    return (
        timed(flat)
        .groupBy("sessionId", "sensor_name")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("sensor_timestamp").alias("first_event"),
            F.max("sensor_timestamp").alias("last_event"),
            *channel_means(),
        )
    )


def window_reading_counts(flat: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Readings and non-NULL values of each channel per window and sensor:
    the weights needed to merge or judge window means."""
    counts = [F.count(c).alias("n_" + k) for c, k in zip(CHANNEL_COLUMNS, CHANNEL_KEYS)]
    agg = (
        timed(flat)
        .groupBy(F.window("sensor_timestamp", duration).alias("window"), "sensor_name")
        .agg(F.count(F.lit(1)).alias("readings"), *counts)
    )
    return agg.select(
        F.col("window.start").alias("startdate"),
        F.col("window.end").alias("enddate"),
        "sensor_name",
        "readings",
        *["n_" + k for k in CHANNEL_KEYS],
    )


def window_channel_stats(flat: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Count, mean, extremes and sample standard deviation per window, sensor
    name and channel, as one long table.

    The statistics are computed wide (five per channel) and only the
    aggregated rows are turned long, so the reading table is never multiplied
    by the number of channels. NaN propagates to mean and deviation and
    orders above every number.
    """
    stats = []
    for c, k in zip(CHANNEL_COLUMNS, CHANNEL_KEYS):
        stats += [
            F.count(c).alias(f"{k}__n"),
            F.avg(c).alias(f"{k}__mean"),
            F.min(c).cast("double").alias(f"{k}__min"),
            F.max(c).cast("double").alias(f"{k}__max"),
            F.stddev_samp(c).alias(f"{k}__std"),
        ]
    wide = (
        timed(flat)
        .groupBy(F.window("sensor_timestamp", duration).alias("window"), "sensor_name")
        .agg(*stats)
    )
    long = wide.select(
        "window",
        "sensor_name",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("channel"),
                        F.col(f"{k}__n").alias("n"),
                        F.col(f"{k}__mean").alias("mean"),
                        F.col(f"{k}__min").alias("min_value"),
                        F.col(f"{k}__max").alias("max_value"),
                        F.col(f"{k}__std").alias("stddev"),
                    )
                    for k in CHANNEL_KEYS
                ]
            )
        ).alias("s"),
    ).where(F.col("s.n") > 0)
    return long.select(
        F.col("window.start").alias("startdate"),
        F.col("window.end").alias("enddate"),
        "sensor_name",
        "s.channel",
        "s.n",
        "s.mean",
        "s.min_value",
        "s.max_value",
        "s.stddev",
    )


def state_key_growth(flat: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Window-and-sensor keys per UTC day of the window start: the state an
    aggregate without a watermark keeps growing."""
    keys = (
        timed(flat)
        .groupBy(F.window("sensor_timestamp", duration).alias("window"), "sensor_name")
        .agg(F.lit(1).alias("one"))
        .select(F.col("window.start").alias("startdate"), "sensor_name")
    )
    return keys.groupBy(utc_day("startdate").alias("day")).agg(
        F.count(F.lit(1)).alias("keys"),
        (
            F.count_distinct("sensor_name")
            + F.max(F.when(F.col("sensor_name").isNull(), 1).otherwise(0))
        ).cast("long").alias("sensor_names"),
    )
