"""Serving the stored window-metric changelog to the dashboard.

The metric table is a changelog: each micro-batch appends one cumulative row
per (window, sensor) it revised, tagged with its ``batch_id``. These functions
pick rows from it and reshape them into chart series.

Top-k per sensor is a ``row_number`` filter, which Spark plans as a
``WindowGroupLimit``: each task keeps only its best ``n`` rows per sensor
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlake.schema import AVG_COLUMNS, CHART_CATALOGUE, CHARTED_SENSORS, REVISION_COLUMNS



def _newest_first() -> tuple:
    return (F.col("enddate").desc(), F.col("batch_id").desc())


def filter_sensor(metrics: DataFrame, name: str = "accelerometer") -> DataFrame:
    """Rows of one sensor by exact, case-sensitive name; NULL never matches."""
    return metrics.where(F.col("sensor_name") == F.lit(name))


def latest_rows(metrics: DataFrame, name: str = "accelerometer", n: int = 10) -> DataFrame:
    """The newest ``n`` rows of one sensor by window end, then batch id.

    Rows count, not windows: revisions of one window each take a place.
    """
    return filter_sensor(metrics, name).orderBy(*_newest_first()).limit(n)


def latest_rows_per_sensor(
    metrics: DataFrame, names: Sequence[str] = CHARTED_SENSORS, n: int = 10
) -> DataFrame:
    """:func:`latest_rows` for several sensors in one scan."""
    w = Window.partitionBy("sensor_name").orderBy(*_newest_first())
    return (
        metrics.where(F.col("sensor_name").isin(*names))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )


def latest_revisions(metrics: DataFrame) -> DataFrame:
    """The newest revision of each (window start, sensor name).

    Each column is taken with ``max_by`` on ``batch_id``: with primitive
    values these are hash aggregates with partial aggregation, so a window
    revised by many batches is reduced inside each task before the shuffle
    and nothing is sorted. Rows of one key and batch are exact copies, so the
    columns always come from one row.
    """
    others = [c for c in REVISION_COLUMNS if c not in ("startdate", "sensor_name", "batch_id")]
    newest = metrics.groupBy("startdate", "sensor_name").agg(
        *[F.max_by(c, "batch_id").alias(c) for c in others], F.max("batch_id").alias("batch_id")
    )
    return newest.select(*REVISION_COLUMNS)


def latest_windows_per_sensor(
    metrics: DataFrame, names: Sequence[str] = CHARTED_SENSORS, n: int = 10
) -> DataFrame:
    """The ``n`` newest windows of each charted sensor, final means only.

    The windows are chosen first, so only their revisions are reduced.
    """
    w = Window.partitionBy("sensor_name").orderBy(F.col("startdate").desc())
    ranked = metrics.where(F.col("sensor_name").isin(*names)).withColumn("_rank", F.dense_rank().over(w))
    return latest_revisions(ranked.where(F.col("_rank") <= n))


def chart_series(metrics: DataFrame, keep_batch_id: bool = True) -> DataFrame:
    """One point per series of each charted row: X, Y, Z for the three-axis
    sensors and Yaw, Pitch, Roll, QW, QX, QY, QZ for orientation.

    Rows of other sensors give nothing; NULL and NaN means are kept.
    """
    cases = None
    for sensor, pairs in CHART_CATALOGUE.items():
        points = F.array(*[F.struct(F.lit(label).alias("series"), F.col(col).alias("value")) for label, col in pairs])
        cases = (F.when if cases is None else cases.when)(F.col("sensor_name") == sensor, points)
    exploded = metrics.where(F.col("sensor_name").isin(*CHART_CATALOGUE)).select(
        "sensor_name", "startdate", *(["batch_id"] if keep_batch_id else []), F.explode(cases).alias("p")
    )
    return exploded.select(
        "sensor_name",
        F.col("p.series").alias("series"),
        "startdate",
        *(["batch_id"] if keep_batch_id else []),
        F.col("p.value").alias("value"),
    )


def dashboard_refresh(metrics: DataFrame, names: Sequence[str] = CHARTED_SENSORS, n: int = 10) -> DataFrame:
    """One dashboard refresh: newest ``n`` rows per charted sensor, as series."""
    return chart_series(latest_rows_per_sensor(metrics, names, n))


def chart_series_latest_windows(metrics: DataFrame, names: Sequence[str] = CHARTED_SENSORS, n: int = 10) -> DataFrame:
    """Chart series of the ``n`` newest windows per sensor, final revisions only."""
    return chart_series(latest_windows_per_sensor(metrics, names, n), keep_batch_id=False)


def revision_counts(metrics: DataFrame) -> DataFrame:
    """How many micro-batches revised each (window start, sensor name)."""
    return metrics.groupBy("startdate", "sensor_name").agg(
        F.count_distinct("batch_id").alias("revisions"),
        F.count(F.lit(1)).alias("rows"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )


def changelog_retry_duplicates(metrics: DataFrame) -> DataFrame:
    """Rows written more than once (every column equal, NULL and NaN equal
    to themselves), with the number of copies."""
    return (
        metrics.groupBy(*REVISION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("startdate", "sensor_name", "batch_id", "copies")
    )


def audit_stored_metrics(stored: DataFrame, expected: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare the final means of a stored changelog with ``expected`` means.

    One row per (window start, sensor name) of either side: ``missing`` when
    it is not stored, ``surplus`` when it is not expected, ``differs`` when at
    least one of the ten means disagrees, else ``same``. ``differing`` counts
    these means. Finite means agree within ``tolerance``, relative to the larger
    one or to 1; NULL, NaN and infinite means agree with their like.
    """

    def agree(column: str) -> Column:
        a, b = F.col("found")[column], F.col("wanted")[column]
        finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
        close = finite & (F.abs(a - b) <= tolerance * F.greatest(F.lit(1.0), F.abs(a), F.abs(b)))
        return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))

    found = latest_revisions(stored).select("startdate", "sensor_name", "batch_id", F.struct(*AVG_COLUMNS).alias("found"))
    wanted = expected.select(
        F.col("startdate").alias("_start"), F.col("sensor_name").alias("_name"), F.struct(*AVG_COLUMNS).alias("wanted")
    )
    both = found.join(
        wanted, (F.col("startdate") == F.col("_start")) & F.col("sensor_name").eqNullSafe(F.col("_name")), "full"
    )
    in_both = F.col("found").isNotNull() & F.col("wanted").isNotNull()
    differing = F.when(in_both, sum((~agree(c)).cast("int") for c in AVG_COLUMNS))
    status = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("wanted").isNull(), "surplus")
        .when(F.col("differing") > 0, "differs")
        .otherwise("same")
    )
    return both.withColumn("differing", differing).select(
        F.coalesce("startdate", "_start").alias("startdate"),
        F.coalesce("sensor_name", "_name").alias("sensor_name"),
        status.alias("status"),
        "differing",
        "batch_id",
    )
