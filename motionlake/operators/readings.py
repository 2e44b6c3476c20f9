"""From topic records to the flat, typed reading table.

Each step is a plain ``DataFrame -> DataFrame`` function that works the same
on a batch DataFrame and on a streaming one. Record identity
``(partition, offset)`` and the record's arrival ``timestamp`` travel along so
every reading can be traced back to the record it came from.

The message JSON is parsed exactly once per record (see
:func:`motionlake.functions.json_text.expand_once`), so no filter placed on
parsed fields, by a query or by the optimizer, parses a record again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from motionlake.functions.json_text import decode_value, expand_once, parse_json_variant, parse_message
from motionlake.functions.timeconv import event_time, floor_div
from motionlake.schema import CHANNELS, MESSAGE_SCHEMA

MESSAGE_TOPIC = "logs"

_ID_COLUMNS = ("messageId", "sessionId", "deviceId")


def topic_records(records: DataFrame, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """Records of one topic, matched exactly; all seven columns unchanged."""
    return records.where(F.col("topic") == F.lit(topic))


def decode_records(records: DataFrame, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """``partition, offset, json``: each record's value decoded as UTF-8 text."""
    return topic_records(records, topic).select(
        "partition", "offset", decode_value("value").alias("json")
    )


def parsed_records(records: DataFrame, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """Each record of ``topic`` with its message parsed into typed fields.

    Columns: ``partition, offset, arrival`` (the record timestamp),
    ``messageId, sessionId, deviceId, timestamp`` and ``sensors`` (NULL when
    missing, null, not an array, or holding an element that is neither an
    object nor null; a null element is a reading without fields).
    """
    decoded = topic_records(records, topic).select(
        "partition", "offset", F.col("timestamp").alias("arrival"), decode_value("value").alias("json")
    )
    parsed = expand_once(decoded, ["partition", "offset", "arrival"], parse_message(F.col("json")))
    return parsed.select(
        "partition",
        "offset",
        "arrival",
        *_ID_COLUMNS,
        "timestamp",
        "sensors",
    )


def parsed_with_relayed(records: DataFrame, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """:func:`parsed_records`, with the readings of relayed messages.

    A message relayed as it was uploaded names its readings ``payload``. When
    its ``sensors`` are missing or null, they are taken from there and
    ``relayed`` is true. Only such messages are parsed a second time, to tell
    missing ``sensors`` from unreadable ones.
    """
    schema = StructType([*MESSAGE_SCHEMA.fields, StructField("payload", MESSAGE_SCHEMA["sensors"].dataType)])
    decoded = topic_records(records, topic).select(
        "partition", "offset", F.col("timestamp").alias("arrival"), decode_value("value").alias("json")
    )
    parsed = expand_once(decoded, ["partition", "offset", "arrival", "json"], parse_message(F.col("json"), schema))
    untyped = F.try_variant_get(parse_json_variant(F.col("json")), "$.sensors", "variant")
    relayed = F.when(F.col("sensors").isNull() & F.col("payload").isNotNull(), untyped.isNull() | F.is_variant_null(untyped))
    marked = expand_once(parsed, [c for c in parsed.columns if c != "json"], F.struct(F.coalesce(relayed, F.lit(False)).alias("relayed")))
    return marked.withColumn("sensors", F.when(F.col("relayed"), F.col("payload")).otherwise(F.col("sensors"))).drop("payload")


def repaired_messages(records: DataFrame, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """Relayed messages written anew, with their readings named as the metric job reads them.

    Returns ``from_partition`` and ``from_offset`` of the record and the message's ``value``.
    """
    relayed = parsed_with_relayed(records, topic).where("relayed")
    message = F.to_json(F.struct(*_ID_COLUMNS, "timestamp", "sensors"), {"ignoreNullFields": "false"})
    return relayed.select(F.col("partition").alias("from_partition"), F.col("offset").alias("from_offset"), message.alias("value"))


def parse_messages(records: DataFrame, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """One row per record: the message ids, receive time and reading count.

    ``sensor_count`` is NULL when the record has no readable ``sensors`` array
    (relayed raw bodies and simulator objects included) and 0 for ``[]``.
    """
    return parsed_records(records, topic).select(
        "partition",
        "offset",
        *_ID_COLUMNS,
        "timestamp",
        F.when(F.col("sensors").isNotNull(), F.size("sensors")).alias("sensor_count"),
    )


def explode_readings(parsed: DataFrame) -> DataFrame:
    """One row per element of each record's ``sensors`` array.

    ``position`` counts from 0 in array order; the ids are repeated and the
    message ``timestamp`` becomes ``recording_timestamp``. Records without
    readings give no rows. The element stays as the struct column ``sensor``.
    """
    return (
        parsed.select(
            *[c for c in parsed.columns if c not in ("timestamp", "sensors")],
            F.col("timestamp").alias("recording_timestamp"),
            F.posexplode_outer("sensors").alias("position", "sensor"),
        )
        .where(F.col("position").isNotNull())
    )


def project_readings(exploded: DataFrame) -> DataFrame:
    """Lift each reading's fields into typed columns.

    Adds ``sensor_name, sensor_time, sensor_values`` (text to 32-bit float, or
    NULL when any entry is not a number), ``channel_count`` and
    ``sensor_accuracy``; drops the struct.
    """
    values = F.col("sensor.values")
    values = F.when(~F.exists(F.map_values(values), lambda value: value.isNull()), values)
    return exploded.select(
        *[c for c in exploded.columns if c != "sensor"],
        F.col("sensor.name").alias("sensor_name"),
        F.col("sensor.time").alias("sensor_time"),
        values.alias("sensor_values"),
        F.when(values.isNotNull(), F.size(F.array_distinct(F.map_keys(values)))).alias("channel_count"),
        F.col("sensor.accuracy").alias("sensor_accuracy"),
    )


def flatten_channels(projected: DataFrame) -> DataFrame:
    """Turn the ten channel keys into nullable 32-bit columns.

    Keys match exactly (``X`` is not ``x``), whatever the sensor; a missing
    key is NULL and other keys are ignored.
    """
    keep = [c for c in projected.columns if c not in ("sensor_values", "sensor_accuracy", "channel_count")]
    return projected.select(
        *keep,
        *[F.col("sensor_values").getItem(key).alias(column) for key, column in CHANNELS],
        "sensor_accuracy",
    )


def with_event_time(flat: DataFrame) -> DataFrame:
    """Add ``sensor_timestamp``, the event time of the device's ``sensor_time``."""
    return flat.withColumn("sensor_timestamp", event_time("sensor_time"))


def readings(records: DataFrame, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """The full flat reading table of a topic, with event time.

    Columns: ``partition, offset, arrival, messageId, sessionId, deviceId,
    recording_timestamp, position, sensor_name, sensor_time``, the ten
    channels, ``sensor_accuracy`` and ``sensor_timestamp``.
    """
    return _flat(parsed_records(records, topic))


def readings_with_relayed(records: DataFrame, topic: str = MESSAGE_TOPIC) -> DataFrame:
    """:func:`readings` and those of relayed messages, told apart by ``relayed``."""
    return _flat(parsed_with_relayed(records, topic))


def _flat(parsed: DataFrame) -> DataFrame:
    return with_event_time(flatten_channels(project_readings(explode_readings(parsed))))


# Sensors matched to each accelerometer reading, with the channels copied.
_MATCHED = {
    "gyroscope": ("x_value", "y_value", "z_value"),
    "gravity": ("x_value", "y_value", "z_value"),
    "magnetometer": ("x_value", "y_value", "z_value"),
    "orientation": ("qw", "qx", "qy", "qz"),
}
_SECOND = 1_000_000_000


def align_session_sensors(flat: DataFrame) -> DataFrame:
    """Each accelerometer reading with its session's latest other readings.

    A match is the newest reading of the same session that is not later and
    at most one second older; of several at that time, the one last on the
    topic. Its channels are copied, NULLs included. Readings without a session
    or a time match nothing.

    Sessions are cut into seconds, and every reading that may be matched is
    also put into the second after its own. All matches then lie within one
    second of one session, so a long session is spread over many tasks.
    """
    place = ("sensor_time", "partition", "offset", "position")
    own = [F.col(f"{axis}_value").alias(f"accelerometer_{axis}") for axis in "xyz"]
    channels = sorted({c for names in _MATCHED.values() for c in names})
    rows = flat.where(F.col("sensor_name").isin("accelerometer", *_MATCHED)).select(*place, "sessionId", "sensor_name", *channels)
    placed = F.col("sessionId").isNotNull() & F.col("sensor_time").isNotNull()
    is_own = F.col("sensor_name") == "accelerometer"
    second = floor_div(F.col("sensor_time"), _SECOND)
    spread = rows.where(placed).withColumn(
        "second", F.explode(F.when(is_own, F.array(second)).otherwise(F.array(second, second + 1)))
    )
    # Readings at the same time belong to the frame, whatever their order.
    until_now = Window.partitionBy("sessionId", "second").orderBy("sensor_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = {
        name: F.max(F.when(F.col("sensor_name") == name, F.struct(*place, *names))).over(until_now) for name, names in _MATCHED.items()
    }
    matched = spread.select("*", *(value.alias(f"_{name}") for name, value in latest.items())).where(is_own)
    copied, missing = [], []
    for name, names in _MATCHED.items():
        match = F.col(f"_{name}")
        recent = F.col("sensor_time") - match["sensor_time"] <= _SECOND
        for channel in names:
            title = f"{name}_{channel.removesuffix('_value')}"
            copied.append(F.when(recent, match[channel]).alias(title))
            missing.append(F.lit(None).cast("float").alias(title))
    keys = ("partition", "offset", "position", "sessionId", "sensor_time")
    return matched.select(*keys, *own, *copied).unionByName(rows.where(is_own & ~placed).select(*keys, *own, *missing))
