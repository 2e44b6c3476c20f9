"""Windows of recording sessions grouped by how the phone moves, without labels.

Every 10-second window of a session is described by the mean and spread of its
accelerometer and gyroscope magnitudes. The groups are found by k-means: Spark
assigns each window to the nearest group mean and computes the new means, until
(almost) no window changes its group. Only the group means reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlake.operators.metrics import timed
from motionlake.schema import WINDOW_DURATION
from motionlake.sources.tables import stored

FEATURES = ("accel_mean", "accel_sd", "gyro_mean", "gyro_sd")
GROUPS = 5
# Share of windows that may lie nearer to the mean of another group than to their own.
UNSETTLED_SHARE = 0.005


def motion_features(flat: DataFrame, duration: str = WINDOW_DURATION) -> DataFrame:
    """Magnitude statistics per session and window that has both sensors.

    Readings without a session or an event time, or with a missing or
    non-finite x, y or z, are left out; repeated deliveries count.
    """
    axes = [F.col(f"{axis}_value").cast("double") for axis in "xyz"]
    finite = F.lit(True)
    for axis in axes:
        finite = finite & (F.abs(axis) < float("inf"))
    rows = timed(flat).where(F.col("sessionId").isNotNull() & F.col("sensor_name").isin("accelerometer", "gyroscope") & finite)
    size = F.sqrt(sum((axis * axis for axis in axes[1:]), axes[0] * axes[0]))
    statistics = []
    for sensor, name in (("accelerometer", "accel"), ("gyroscope", "gyro")):
        own = F.when(F.col("sensor_name") == sensor, F.col("magnitude"))
        statistics += [F.avg(own).alias(f"{name}_mean"), F.stddev_pop(own).alias(f"{name}_sd")]
    windows = rows.withColumn("magnitude", size).groupBy("sessionId", F.window("sensor_timestamp", duration).alias("window")).agg(*statistics)
    both = F.col("accel_mean").isNotNull() & F.col("gyro_mean").isNotNull()
    return windows.where(both).select("sessionId", F.col("window.start").alias("startdate"), *FEATURES)


def _scaled(rows: DataFrame) -> DataFrame:
    """Add ``point``: the features with mean 0 and standard deviation 1, or 0 where all are equal."""
    found = rows.agg(*(F.avg(c).alias(c) for c in FEATURES), *(F.stddev_pop(c).alias(f"{c}_by") for c in FEATURES)).first()
    parts = [(F.col(c) - found[c]) / found[f"{c}_by"] if found[f"{c}_by"] else F.lit(0.0) for c in FEATURES]
    return rows.withColumn("point", F.array(*parts))


def _distances(means: Sequence[Sequence[float]]) -> Column:
    """Squared distances of ``point`` to each mean."""
    parts = [F.col("point")[i] for i in range(len(FEATURES))]
    return F.array(*(sum(((part - x) * (part - x) for part, x in zip(parts, mean)), F.lit(0.0)) for mean in means))


def _nearest(means: Sequence[Sequence[float]]) -> Column:
    distances = _distances(means)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _first_means(rows: DataFrame, k: int) -> list[list[float]]:
    """Means of ``k`` equal slices of the windows, from calm to lively."""
    liveliness = F.col("point")[1] + F.col("point")[3]
    cuts = rows.agg(F.percentile_approx(liveliness, [i / k for i in range(1, k)]).alias("cuts")).first()["cuts"]
    part = sum((F.when(liveliness > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    return _means(rows, part)[0]


def _means(rows: DataFrame, group: Column, before: Column | None = None) -> tuple[list[list[float]], int]:
    """The mean point of each group that has rows, and how many rows were in another group ``before``."""
    moved = F.count_if(group != before) if before is not None else F.lit(0)
    sums = rows.groupBy(group.alias("group")).agg(*(F.avg(F.col("point")[i]).alias(c) for i, c in enumerate(FEATURES)), moved.alias("moved"))
    found = sorted(sums.collect(), key=lambda row: row["group"])
    return [[row[c] for c in FEATURES] for row in found], sum(row["moved"] for row in found)


def cluster_windows(features: DataFrame, k: int = GROUPS) -> DataFrame:
    """Add ``cluster``: one of ``k`` groups of similar windows, 0 being the calmest.

    Groups are numbered by their rising mean ``accel_sd``. All ``k`` occur if
    there are as many different windows. A group that runs empty starts anew
    at the window that lies farthest from its group's mean.
    """
    rows = stored(features, "motion-features")
    n = rows.count()
    if not n:
        return rows.withColumn("cluster", F.lit(None).cast("int"))
    rows = stored(_scaled(rows), "scaled-features")
    means, settled = _first_means(rows, k), None
    while True:
        after, moved = _means(rows, _nearest(means), _nearest(settled) if settled else None)
        if len(after) < k:
            far = F.array_min(_distances(after))
            farthest = rows.select("point", far.alias("far")).orderBy(F.desc("far"), "point").first()
            if farthest["far"] > 1e-18:
                means, settled = [*after, farthest["point"]], None
                continue
        if settled and moved <= UNSETTLED_SHARE * n:
            break
        settled, means = means, after
    # ``means`` are those of the groups that ``settled`` makes.
    order = sorted(range(len(means)), key=lambda i: means[i][1])
    number = F.array(*(F.lit(order.index(i)) for i in range(len(means))))
    return rows.select(*features.columns, number[_nearest(settled)].alias("cluster"))
