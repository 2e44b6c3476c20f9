"""Finding everything that one device left behind, to erase it on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionlake.functions.json_text import decode_value, expand_once, parse_message
from motionlake.schema import MESSAGE_SCHEMA
from motionlake.sources.tables import stored

UPLOAD_KEY = ("upload_id",)
RECORD_KEY = ("topic", "partition", "offset")
_OWNER = StructType([MESSAGE_SCHEMA["sessionId"], MESSAGE_SCHEMA["deviceId"]])


def _owners(rows: DataFrame, source: str, key: tuple[str, ...], text: Column, device: str) -> DataFrame:
    """Key, session and device of the rows that may be the device's; ``named`` when the text holds its id."""
    texts = rows.select(*key, text.alias("text"))
    parsed = expand_once(texts, [*key, "text"], parse_message(F.col("text"), _OWNER))
    named = F.coalesce(F.contains(F.lower("text"), F.lit(device.lower())), F.lit(False))
    own = F.coalesce(F.lower("deviceId") == device.lower(), F.lit(False))
    marked = parsed.select(F.lit(source).alias("source"), *key, "sessionId", F.col("deviceId").isNull().alias("anonymous"), own.alias("own"), named.alias("named"))
    return marked.where(F.col("named") | F.col("own") | (F.col("anonymous") & F.col("sessionId").isNotNull()))


def device_rows(uploads: DataFrame, records: DataFrame, device: str) -> DataFrame:
    """``source, upload_id, topic, partition, offset`` of every row of ``device``.

    A row is the device's when its text holds the id anywhere, letter case
    ignored, even in text that is not JSON; also when its message names no
    device but a session that some message of the device belongs to. Each text
    is parsed once; only keys and sessions are written and joined.
    """
    candidates = _owners(uploads, "raw_uploads", UPLOAD_KEY, F.col("body"), device).unionByName(
        _owners(records, "topic_records", RECORD_KEY, decode_value("value"), device), allowMissingColumns=True
    )
    candidates = stored(candidates, "device-candidates")
    sessions = candidates.where("own AND sessionId IS NOT NULL").select("sessionId").distinct()
    in_session = candidates.where("anonymous AND NOT named").join(sessions, "sessionId", "left_semi")
    keys = ("source", *UPLOAD_KEY, *RECORD_KEY)
    return candidates.where("named").select(*keys).unionByName(in_session.select(*keys)).distinct()


def without_rows(rows: DataFrame, erased: DataFrame, source: str, key: tuple[str, ...]) -> DataFrame:
    """``rows`` without those listed in ``erased`` under ``source``, all copies of a key included."""
    return rows.join(erased.where(F.col("source") == source).select(*key), list(key), "left_anti").select(*rows.columns)
