"""Schemas, channel names and the chart catalogue shared by every job.

The column names here are the public contract of the library: the flat
reading table, the window-metric table and the chart series all use them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Channels lifted out of a reading's ``values`` map, as (map key, flat column).
CHANNELS: tuple[tuple[str, str], ...] = (
    ("x", "x_value"),
    ("y", "y_value"),
    ("z", "z_value"),
    ("yaw", "yaw"),
    ("pitch", "pitch"),
    ("roll", "roll"),
    ("qw", "qw"),
    ("qx", "qx"),
    ("qy", "qy"),
    ("qz", "qz"),
)
CHANNEL_KEYS: tuple[str, ...] = tuple(k for k, _ in CHANNELS)
CHANNEL_COLUMNS: tuple[str, ...] = tuple(c for _, c in CHANNELS)
# Mean column written for each flat channel column.
AVG_COLUMNS: tuple[str, ...] = tuple("avg_" + c for c in CHANNEL_COLUMNS)

WINDOW_DURATION = "10 seconds"

# One parsed reading inside a topic message.
READING_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("time", T.LongType(), True),
        T.StructField("values", T.MapType(T.StringType(), T.FloatType()), True),
        T.StructField("accuracy", T.FloatType(), True),
    ]
)

# The normalised message as it travels on the topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("messageId", T.StringType(), True),
        T.StructField("sessionId", T.StringType(), True),
        T.StructField("deviceId", T.StringType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("sensors", T.ArrayType(READING_SCHEMA), True),
    ]
)

# The stream source's record shape.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Landed upload bodies.
RAW_UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("endpoint", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

METRIC_KEY_COLUMNS: tuple[str, ...] = ("startdate", "enddate", "sensor_name")
METRIC_COLUMNS: tuple[str, ...] = METRIC_KEY_COLUMNS + AVG_COLUMNS

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("startdate", T.TimestampType(), True),
        T.StructField("enddate", T.TimestampType(), True),
        T.StructField("sensor_name", T.StringType(), True),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in AVG_COLUMNS]
)

# The stored changelog adds the micro-batch that wrote each row.
REVISION_SCHEMA = T.StructType(
    METRIC_SCHEMA.fields + [T.StructField("batch_id", T.LongType(), True)]
)
REVISION_COLUMNS: tuple[str, ...] = METRIC_COLUMNS + ("batch_id",)

# Sensors drawn on the dashboard, in the order the page lays them out.
CHARTED_SENSORS: tuple[str, ...] = (
    "accelerometer",
    "gyroscope",
    "gravity",
    "orientation",
    "magnetometer",
)

# Chart catalogue: the series label and mean column of each charted sensor.
_AXIS_SERIES = (("X", "avg_x_value"), ("Y", "avg_y_value"), ("Z", "avg_z_value"))
_ORIENTATION_SERIES = (
    ("Yaw", "avg_yaw"),
    ("Pitch", "avg_pitch"),
    ("Roll", "avg_roll"),
    ("QW", "avg_qw"),
    ("QX", "avg_qx"),
    ("QY", "avg_qy"),
    ("QZ", "avg_qz"),
)
CHART_CATALOGUE: dict[str, tuple[tuple[str, str], ...]] = {
    "accelerometer": _AXIS_SERIES,
    "gyroscope": _AXIS_SERIES,
    "gravity": _AXIS_SERIES,
    "orientation": _ORIENTATION_SERIES,
    "magnetometer": _AXIS_SERIES,
}
