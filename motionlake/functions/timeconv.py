"""Time conversions. All arithmetic is exact integer arithmetic in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_HOUR = 3_600_000_000
_US_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, divisor: int) -> Column:
    """``x`` divided by a positive ``divisor``, rounded toward minus infinity.

    Spark's integral ``div`` truncates toward zero; the result steps down once
    for a negative value with a remainder. Exact for every 64-bit value.
    """
    x = x.cast("long")
    truncated = F.call_function("div", x, F.lit(divisor))
    step = F.when((x < 0) & (x % divisor != 0), F.lit(1)).otherwise(F.lit(0))
    return truncated - step


def event_time(nanos: Column | str) -> Column:
    """Event timestamp of an epoch-nanosecond device time.

    Nanoseconds are cut to whole microseconds by integer division rounding
    down, so no time moves across a window boundary the way a floating-point
    division can move it. NULL stays NULL; implausible values are converted
    as they are.
    """
    return F.timestamp_micros(floor_div(_col(nanos), 1000))


def utc_hour(ts: Column | str) -> Column:
    """The whole UTC hour a timestamp falls in."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(_US_PER_HOUR)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), _US_PER_DAY).cast("int"))


def iso_receive_time(ts: Column | str) -> Column:
    """Receive time as ISO text without a zone, ``yyyy-MM-ddTHH:mm:ss.ffffff``.

    The text is the UTC wall-clock time, built with integer arithmetic so it
    does not depend on the session time zone. The fraction and its dot are
    left out when the microseconds are zero, as Python's
    ``datetime.isoformat`` writes it.
    """
    us = F.unix_micros(_col(ts))
    day = floor_div(us, _US_PER_DAY)
    of_day = us - day * _US_PER_DAY

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    hours = F.call_function("div", of_day, F.lit(3_600_000_000))
    minutes = F.pmod(F.call_function("div", of_day, F.lit(60_000_000)), F.lit(60))
    seconds = F.pmod(F.call_function("div", of_day, F.lit(1_000_000)), F.lit(60))
    fraction = F.pmod(of_day, F.lit(1_000_000))
    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("T"),
        two(hours),
        F.lit(":"),
        two(minutes),
        F.lit(":"),
        two(seconds),
        F.when(fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )
