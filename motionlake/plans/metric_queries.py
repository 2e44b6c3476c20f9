"""Queries over the stored window-metric changelog, as the dashboard and
its operators read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionlake import session
from motionlake.operators import serving
from motionlake.operators.metrics import windowed_sensor_avg
from motionlake.operators.readings import readings
from motionlake.sources.tables import METRIC_REVISIONS, TOPIC_RECORDS, read_table


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, METRIC_REVISIONS)


def filter_sensor(spark: SparkSession, data_dir: str, name: str = "accelerometer") -> DataFrame:
    """Stored rows of one sensor, by exact name."""
    return serving.filter_sensor(_metrics(spark, data_dir), name)


def latest_rows(spark: SparkSession, data_dir: str, name: str = "accelerometer", n: int = 10) -> DataFrame:
    """The newest ten stored rows of one sensor, as one chart reads them."""
    return serving.latest_rows(_metrics(spark, data_dir), name, n)


def latest_rows_per_sensor(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest ten stored rows of each charted sensor, in one scan."""
    return serving.latest_rows_per_sensor(_metrics(spark, data_dir), n=n)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every charted row reshaped into labelled series points."""
    return serving.chart_series(_metrics(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard refresh: newest rows per charted sensor as 19 series."""
    return serving.dashboard_refresh(_metrics(spark, data_dir))


def latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final revision of each window and sensor."""
    return serving.latest_revisions(_metrics(spark, data_dir))


def latest_windows_per_sensor(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten newest windows of each charted sensor, final means only."""
    return serving.latest_windows_per_sensor(_metrics(spark, data_dir), n=n)


def chart_series_latest_windows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Chart series of the ten newest windows per charted sensor."""
    return serving.chart_series_latest_windows(_metrics(spark, data_dir), n=n)


def revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batches and stored rows behind each window and sensor."""
    return serving.revision_counts(_metrics(spark, data_dir))


def changelog_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written more than once by retried micro-batches."""
    return serving.changelog_retry_duplicates(_metrics(spark, data_dir))


def audit_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored windows that are missing, surplus or wrong against means
    recomputed from the topic."""
    expected = windowed_sensor_avg(readings(read_table(spark, data_dir, TOPIC_RECORDS)))
    return serving.audit_stored_metrics(_metrics(spark, data_dir), expected)


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the queries above return; the tests compare each query with it.

_CHARTED = "('accelerometer', 'gyroscope', 'gravity', 'orientation', 'magnetometer')"

FILTER_SENSOR_SQL = "SELECT * FROM metric_revisions WHERE sensor_name = 'accelerometer'"

LATEST_ROWS_SQL = """
SELECT * FROM metric_revisions WHERE sensor_name = 'accelerometer'
ORDER BY enddate DESC, batch_id DESC LIMIT 10
"""

LATEST_ROWS_PER_SENSOR_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_name ORDER BY enddate DESC, batch_id DESC) AS rn
  FROM metric_revisions WHERE sensor_name IN {_CHARTED}
) WHERE rn <= 10
"""

LATEST_REVISIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY startdate, sensor_name ORDER BY batch_id DESC) AS rn
  FROM metric_revisions
) WHERE rn = 1
"""

LATEST_WINDOWS_PER_SENSOR_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_name ORDER BY startdate DESC) AS rn
  FROM ({LATEST_REVISIONS_SQL}) WHERE sensor_name IN {_CHARTED}
) WHERE rn <= 10
"""


def _series_sql(source: str, with_batch: bool) -> str:
    batch = " batch_id," if with_batch else ""
    axis = "('accelerometer', 'gyroscope', 'gravity', 'magnetometer')"
    parts = [
        f"SELECT sensor_name, '{label}' AS series, startdate,{batch} {col} AS value FROM ({source}) "
        f"WHERE sensor_name IN {axis}"
        for label, col in (("X", "avg_x_value"), ("Y", "avg_y_value"), ("Z", "avg_z_value"))
    ] + [
        f"SELECT sensor_name, '{label}' AS series, startdate,{batch} {col} AS value FROM ({source}) "
        "WHERE sensor_name = 'orientation'"
        for label, col in (
            ("Yaw", "avg_yaw"), ("Pitch", "avg_pitch"), ("Roll", "avg_roll"),
            ("QW", "avg_qw"), ("QX", "avg_qx"), ("QY", "avg_qy"), ("QZ", "avg_qz"),
        )
    ]
    return "\nUNION ALL\n".join(parts)


CHART_SERIES_SQL = _series_sql("SELECT * FROM metric_revisions", True)
DASHBOARD_REFRESH_SQL = _series_sql(LATEST_ROWS_PER_SENSOR_SQL, True)
CHART_SERIES_LATEST_WINDOWS_SQL = _series_sql(LATEST_WINDOWS_PER_SENSOR_SQL, False)

REVISION_COUNTS_SQL = """
SELECT startdate, sensor_name, count(DISTINCT batch_id) AS revisions, count(*) AS rows,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM metric_revisions GROUP BY startdate, sensor_name
"""

CHANGELOG_RETRY_DUPLICATES_SQL = """
SELECT startdate, sensor_name, batch_id, count(*) AS copies FROM metric_revisions
GROUP BY startdate, enddate, sensor_name, avg_x_value, avg_y_value, avg_z_value,
         avg_yaw, avg_pitch, avg_roll, avg_qw, avg_qx, avg_qy, avg_qz, batch_id
HAVING count(*) >= 2
"""

STORED_METRICS_SQL = "SELECT * FROM metric_revisions"

DISTINCT_REVISIONS_SQL = "SELECT DISTINCT * FROM metric_revisions"
