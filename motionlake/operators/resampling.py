"""All sensors of a session on one regular time grid."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlake.functions.timeconv import floor_div
from motionlake.schema import CHANNEL_COLUMNS
from motionlake.sources.tables import stored

_POINT = ("sessionId", "sensor_name", "micros")


def session_points(flat: DataFrame) -> DataFrame:
    """One row per session, sensor and time (``micros``), with the channels as doubles.

    Of several readings at one time, each channel is the mean of its different
    values, so repeated deliveries change nothing. Only where values differ are
    the readings looked at a second time.
    """
    known = flat.where("sessionId IS NOT NULL AND sensor_name IS NOT NULL AND sensor_timestamp IS NOT NULL")
    channels = [F.col(c).cast("double").alias(c) for c in CHANNEL_COLUMNS]
    rows = stored(known.select("sessionId", "sensor_name", F.unix_micros("sensor_timestamp").alias("micros"), *channels), "session-readings")
    extremes = [f(c).alias(f"{name}_{c}") for c in CHANNEL_COLUMNS for name, f in (("least", F.min), ("most", F.max))]
    differ = reduce(Column.__or__, (~F.col(f"least_{c}").eqNullSafe(F.col(f"most_{c}")) for c in CHANNEL_COLUMNS))
    points = stored(rows.groupBy(*_POINT).agg(*extremes).select(*_POINT, *(F.col(f"least_{c}").alias(c) for c in CHANNEL_COLUMNS), differ.alias("differ")), "session-points")
    several = rows.join(points.where("differ").select(*_POINT), list(_POINT), "left_semi")
    means = several.groupBy(*_POINT).agg(*(F.expr(f"avg(DISTINCT {c})").alias(c) for c in CHANNEL_COLUMNS))
    return points.where("NOT differ").drop("differ").unionByName(means)


def resample_sessions(flat: DataFrame, step: float = 0.5, max_gap: float = 5.0) -> DataFrame:
    """Channels of every session and sensor at the multiples of ``step`` seconds since 1970.

    A grid time has a row when it is the time of a point, or lies between two
    consecutive points at most ``max_gap`` seconds apart. Between points each
    channel is interpolated linearly; it is NULL when it is NULL at either one.

    Sessions are cut into stretches of time. A point near the start of a
    stretch is also put into the one before, where it ends the last interval,
    so a long session is spread over many tasks.
    """
    step_us, gap_us = round(step * 1_000_000), round(max_gap * 1_000_000)
    stretch_us = 20 * gap_us
    own = floor_div(F.col("micros"), stretch_us)
    near_start = floor_div(F.col("micros") - gap_us, stretch_us)
    spread = session_points(flat).withColumn("own", own).withColumn("stretch", F.explode(F.array_distinct(F.array(own, near_start))))
    following = F.lead(F.struct("micros", *CHANNEL_COLUMNS)).over(Window.partitionBy("sessionId", "sensor_name", "stretch").orderBy("micros"))
    pairs = spread.withColumn("next", following).where("stretch = own")
    first = floor_div(F.col("micros") - 1, step_us) + 1
    joined = F.col("next.micros") - F.col("micros") <= gap_us
    last = floor_div(F.when(joined, F.col("next.micros") - 1).otherwise(F.col("micros")), step_us)
    steps = pairs.withColumn("first", first).withColumn("last", last).where("first <= last")
    placed = steps.withColumn("at", F.explode(F.sequence(F.col("first") * step_us, F.col("last") * step_us, F.lit(step_us).cast("long"))))
    share = (F.col("at") - F.col("micros")) / (F.col("next.micros") - F.col("micros"))

    def value(channel: str) -> Column:
        between = F.col(channel) + (F.col(f"next.{channel}") - F.col(channel)) * share
        return F.when(F.col("at") == F.col("micros"), F.col(channel)).otherwise(between).alias(channel)

    return placed.select("sessionId", "sensor_name", F.timestamp_micros("at").alias("grid_time"), *map(value, CHANNEL_COLUMNS))
