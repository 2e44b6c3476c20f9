"""Batch queries over the message topic, one function per query.

Each function takes a session and the folder holding the landed tables and
returns a DataFrame; nothing is collected. They share the reading pipeline of
:mod:`motionlake.operators.readings`, so every query sees the same readings
the streaming metric job aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionlake import session
from motionlake.operators import activity, activity_clusters as clusters, metrics, quality, readings, resampling, sketches
from motionlake.schema import CHANNEL_COLUMNS
from motionlake.sources.tables import TOPIC_RECORDS, read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, TOPIC_RECORDS)


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.readings(_records(spark, data_dir))


# -- scans and scalar functions ---------------------------------------------


def topic_source(spark: SparkSession, data_dir: str, topic: str = readings.MESSAGE_TOPIC) -> DataFrame:
    """Every record of one topic, all partitions, from the earliest offset."""
    return readings.topic_records(_records(spark, data_dir), topic)


def decode_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value decoded as UTF-8 text."""
    return readings.decode_records(_records(spark, data_dir))


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record parsed against the fixed message schema."""
    return readings.parse_messages(_records(spark, data_dir))


def explode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading with the message ids and receive time."""
    exploded = readings.explode_readings(readings.parsed_records(_records(spark, data_dir)))
    return exploded.select(
        "partition", "offset", "position", "messageId", "sessionId", "deviceId", "recording_timestamp"
    )


def project_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's typed name, device time, channel count and accuracy."""
    projected = readings.project_readings(readings.explode_readings(readings.parsed_records(_records(spark, data_dir))))
    return projected.select(
        "partition", "offset", "position", "sensor_name", "sensor_time", "channel_count", "sensor_accuracy"
    )


def flatten_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat reading table: ids, name, device time, ten channels, accuracy."""
    flat = readings.flatten_channels(
        readings.project_readings(readings.explode_readings(readings.parsed_records(_records(spark, data_dir))))
    )
    return flat.select(
        "partition",
        "offset",
        "position",
        "messageId",
        "sessionId",
        "deviceId",
        "recording_timestamp",
        "sensor_name",
        "sensor_time",
        *CHANNEL_COLUMNS,
        "sensor_accuracy",
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's device time converted to its event timestamp."""
    return _flat(spark, data_dir).select("partition", "offset", "position", "sensor_time", "sensor_timestamp")


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed reading with its 10-second event-time window."""
    return metrics.tumbling_window(_flat(spark, data_dir)).select(
        "partition", "offset", "position", "startdate", "enddate"
    )


# -- window metrics ----------------------------------------------------------


def windowed_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten channel means per 10-second window and sensor name: the flagship."""
    return metrics.windowed_sensor_avg(_flat(spark, data_dir))


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window metrics with flat bounds in the public column order."""
    return metrics.windowed_sensor_avg(_flat(spark, data_dir))


def hourly_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly channel means per sensor name with their reading counts."""
    return metrics.windowed_sensor_avg_counted(_flat(spark, data_dir), "1 hour")


def sliding_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel means over 10-second windows starting every 5 seconds."""
    return metrics.windowed_sensor_avg(_flat(spark, data_dir), "10 seconds", "5 seconds")


def device_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel means per 10-second window, device and sensor name."""
    return metrics.windowed_sensor_avg_counted(_flat(spark, data_dir), by=("deviceId",))


def session_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel means per session and sensor name over the whole session."""
    return metrics.session_sensor_avg(_flat(spark, data_dir))


def window_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and non-NULL channel values per window and sensor name."""
    return metrics.window_reading_counts(_flat(spark, data_dir))


def window_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, extremes and deviation per window, sensor and channel."""
    return metrics.window_channel_stats(_flat(spark, data_dir))


def state_key_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window-and-sensor keys per day, the state kept without a watermark."""
    return metrics.state_key_growth(_flat(spark, data_dir))


def dedup_sensor_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window means counting each distinct delivered message once."""
    first = quality.first_deliveries(_records(spark, data_dir))
    return metrics.windowed_sensor_avg(readings.readings(first))


# -- activity and quality ----------------------------------------------------


def device_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, readings and sessions per device and arrival day."""
    return activity.device_daily_activity(readings.parsed_records(_records(spark, data_dir)))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices, messages, readings, sensors and spans per session."""
    return activity.session_summary(_flat(spark, data_dir))


def top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten devices sending the most readings."""
    return activity.top_devices(readings.parsed_records(_records(spark, data_dir)))


def message_reading_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading counts and event-time span of each message."""
    return activity.message_reading_stats(readings.parsed_records(_records(spark, data_dir)))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than five seconds without readings in each session."""
    return activity.session_gaps(_flat(spark, data_dir))


def sensor_sample_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per second of each sensor within each session."""
    return activity.sensor_sample_rate(_flat(spark, data_dir))


def unreadable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that yield no reading, with the reason."""
    return quality.unreadable_records(_records(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once."""
    return quality.duplicate_deliveries(_records(spark, data_dir))


def event_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a missing, too old or future device time."""
    return quality.event_time_anomalies(_flat(spark, data_dir))


def sensor_name_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor name as it arrives, with counts and devices."""
    return quality.sensor_name_inventory(_flat(spark, data_dir))


def channel_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel keys per sensor and how often they hold numbers."""
    return quality.channel_key_inventory(_records(spark, data_dir))


# -- sketches ----------------------------------------------------------------


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-lag quantiles per sensor name."""
    return sketches.arrival_lag_quantiles(_flat(spark, data_dir))


def channel_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile per sensor, hour and channel."""
    return sketches.channel_quantiles_approx(_flat(spark, data_dir))


def distinct_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per sensor name and hour."""
    return sketches.distinct_devices_approx(_flat(spark, data_dir))



def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-lag percentiles per device, to find devices with wrong clocks."""
    return sketches.device_clock_skew(_flat(spark, data_dir))


def quaternion_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orientation readings whose quaternion is not of unit length."""
    return quality.quaternion_norms(_flat(spark, data_dir))


def accuracy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and devices per sensor name and reported accuracy."""
    return quality.accuracy_levels(_flat(spark, data_dir))


def align_session_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accelerometer reading beside its session's latest gyroscope,
    gravity, magnetometer and orientation readings."""
    return readings.align_session_sensors(_flat(spark, data_dir))


def activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows of each session grouped by how the phone moves, calmest first."""
    return clusters.cluster_windows(clusters.motion_features(_flat(spark, data_dir)))


def resample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sensors of each session at every half second."""
    return resampling.resample_sessions(_flat(spark, data_dir))
