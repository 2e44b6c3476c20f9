"""Repair of device times sent in a wrong unit or by a clock that runs ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlake.functions.json_text import expand_once
from motionlake.functions.timeconv import floor_div
from motionlake.sources.tables import stored

_UNITS = {"ns": 1, "us": 1_000, "ms": 1_000_000, "s": 1_000_000_000}
_NS_PER_DAY = 86_400_000_000_000
_LONG_MAX = 2**63 - 1
# The median is looked for in ranges of 2^28 microseconds, then of 2^14, then one by one.
_RANGE_BITS = (28, 14, 0)


def with_unit(flat: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Add ``unit`` and ``micros`` to readings that have a ``sensor_time``.

    ``unit`` is the one that puts the device time nearest to the record's
    arrival, and ``micros`` the time since 1970 read in it, cut down to whole
    microseconds. Both are NULL when every unit is more than ``max_age_days`` off.
    """
    most_away = max_age_days * _NS_PER_DAY

    def scaled(value: Column, factor: int, most: int) -> Column:
        """``value * factor``, or NULL beyond ``most``; almost all times overflow in some unit."""
        return F.when(value.between(-(most // factor), most // factor), value * F.lit(factor).cast("long"))

    arrival = scaled(F.unix_micros("arrival"), 1000, _LONG_MAX - most_away)

    def read_as(unit: str, nanoseconds: int) -> Column:
        time = scaled(F.col("sensor_time"), nanoseconds, _LONG_MAX)
        found = F.struct(F.abs(time - arrival).alias("away"), F.lit(unit).alias("unit"), floor_div(time, 1000).alias("micros"))
        return F.when(time.between(arrival - most_away, arrival + most_away), found)

    nearest = expand_once(flat.where("sensor_time IS NOT NULL"), flat.columns, F.least(*(read_as(*unit) for unit in _UNITS.items())))
    return nearest.drop("away")


def clock_leads(timed: DataFrame) -> DataFrame:
    """Sessions whose clock runs ahead: ``sessionId`` and ``lead`` in microseconds.

    The lead is the median of device time minus arrival (the lower one of two),
    where that is above zero. It is exact and never sorts a session's readings:
    they are counted by ranges of time, and again by finer ranges within the one
    that holds the median, so a long session is spread over many tasks.
    """
    ahead = (F.col("micros") - F.unix_micros("arrival")).alias("ahead")
    counted = timed.where("micros IS NOT NULL AND sessionId IS NOT NULL").groupBy("sessionId", ahead).agg(F.count("*").alias("n"))
    counted = stored(counted, "clock-differences")
    session = Window.partitionBy("sessionId")
    found = None
    for bits in _RANGE_BITS:
        if found is None:
            rows, place = counted, F.floor((F.sum("n").over(session) + 1) / 2)
        else:
            rows = counted.withColumn("range", F.shiftright("ahead", coarser)).join(found, ["sessionId", "range"]).drop("range")
            place = F.max("place").over(session)
        keys = ["sessionId", F.shiftright("ahead", bits).alias("range")]
        ranges = rows.groupBy(*keys).agg(F.sum("n").alias("n"), *([F.max("place").alias("place")] if found is not None else []))
        ranges = ranges.select("sessionId", "range", "n", place.alias("place"), F.sum("n").over(session.orderBy("range")).alias("upto"))
        holds = ranges.where("range >= 0 AND place <= upto AND place > upto - n")
        found = stored(holds.select("sessionId", "range", (F.col("place") - F.col("upto") + F.col("n")).alias("place")), "median-ranges")
        coarser = bits
    return found.where("range > 0").select("sessionId", F.col("range").alias("lead"))


def repair_event_times(flat: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Readings that have a device time, with ``unit``, ``seconds_ahead`` and a repaired ``sensor_timestamp``.

    All three are NULL when the time is unusable in every unit. A clock that is
    ahead is set back by its session's lead. One that is behind stays, since it
    looks the same as late delivery; so do readings without a session.
    """
    timed = stored(with_unit(flat, max_age_days), "timed-readings")
    lead = F.when(F.col("micros").isNotNull(), F.coalesce("lead", F.lit(0)))
    return timed.join(clock_leads(timed), "sessionId", "left").select(
        *[c for c in flat.columns if c != "sensor_timestamp"],
        "unit",
        (lead / 1_000_000).alias("seconds_ahead"),
        F.timestamp_micros(F.col("micros") - lead).alias("sensor_timestamp"),
    )
