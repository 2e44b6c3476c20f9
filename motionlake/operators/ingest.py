"""Ingest of landed upload bodies: validate, normalise, relay.

A body is parsed once into a ``VARIANT``, which reads JSON the way the upload
service does (white space around the value, the last of repeated keys, bare
``NaN`` and ``Infinity`` as numbers). Every later decision and the
normalised message are derived from that one value, inside the JVM.

Validation is all or nothing per body; refusals are kept as rows with a
reason code rather than dropped, so they can be quarantined.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motionlake.functions.json_text import expand_once, json_text, parse_json_variant, parse_message, serialize
from motionlake.functions.timeconv import iso_receive_time
from motionlake.operators.readings import MESSAGE_TOPIC, decode_records
from motionlake.schema import MESSAGE_SCHEMA
from motionlake.sources.tables import stored

LOGS_ENDPOINT = "/logs"
RELAY_ENDPOINT = "/sensor_data"

_ENVELOPE_IDS = ("messageId", "sessionId", "deviceId")
_READING_FIELDS = ("name", "time", "values")

# Refusal reasons, in the order the rules are tested.
INVALID_JSON = "invalid_json"
EMPTY = "empty"
NOT_OBJECT = "not_object"
BAD_PAYLOAD = "bad_payload"


def _is_object(v: Column) -> Column:
    """Whether a (small) VARIANT holds an object."""
    return F.schema_of_variant(v).startswith("OBJECT")


def _field(v: Column, key: str) -> Column:
    """The value under ``key`` as a VARIANT: SQL NULL when the key is
    missing, a variant null when it holds JSON ``null``."""
    return F.try_variant_get(v, f"$.{key}", "variant")


# The first two characters of a body that are not JSON white space. For a
# body that parses, the first one names the top-level type, and the pair
# tells ``{}`` and ``[]`` apart from other objects and arrays, without
# walking or re-serialising the document.
_HEAD = r"^[ \t\n\r]*(.)[ \t\n\r]*(.?)"
_NUMBER_START = ("-", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "N", "I")


def _head(body: Column, which: int) -> Column:
    return F.regexp_extract(body, _HEAD, which)


def _is_falsy(v: Column, body: Column) -> Column:
    """``{}``, ``[]``, ``null``, ``false``, ``""`` or a zero number."""
    first, second = _head(body, 1), _head(body, 2)
    empty_container = ((first == "{") & (second == "}")) | ((first == "[") & (second == "]"))
    empty_text = (first == '"') & (F.try_variant_get(v, "$", "string") == "")
    zero = first.isin(*_NUMBER_START) & (F.trim(body).try_cast("double") == 0)
    return F.is_variant_null(v) | (first == "f") | empty_container | empty_text | zero


def _payload_is_bad(v: Column, items: Column) -> Column:
    """``payload`` present and null, a scalar other than ``""``, an object
    other than ``{}``, or an array holding a non-object element.

    ``items`` is the payload read as an array of VARIANTs (NULL when it is not
    an array); only a payload that is not an array is inspected further.
    """
    p = _field(v, "payload")
    empty_text = F.try_variant_get(v, "$.payload", "string") == ""
    empty_object = F.size(F.try_variant_get(v, "$.payload", "map<string, variant>")) == 0
    not_array_bad = F.is_variant_null(p) | ~(F.coalesce(empty_text, F.lit(False)) | F.coalesce(empty_object, F.lit(False)))
    return F.when(items.isNotNull(), F.exists(items, lambda e: ~_is_object(e))).otherwise(
        p.isNotNull() & not_array_bad
    )


def reject_reason(v: Column, body: Column, items: Column) -> Column:
    """The first validation rule a parsed body breaks, or NULL if accepted.

    ``v`` is the body parsed into a VARIANT (NULL when it is not JSON) and
    ``items`` its ``payload`` as an array of VARIANTs (NULL when not an array).
    """
    return (
        F.when(v.isNull(), INVALID_JSON)
        .when(_is_falsy(v, body), EMPTY)
        .when(_head(body, 1) != "{", NOT_OBJECT)
        .when(_payload_is_bad(v, items), BAD_PAYLOAD)
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Landed uploads with the body parsed (``v``), its payload elements
    (``items``, NULL unless ``payload`` is an array) and ``reject_reason``."""
    parsed = expand_once(uploads, ["*"], F.struct(parse_json_variant(F.col("body")).alias("v")))
    with_items = parsed.withColumn("items", F.try_variant_get(F.col("v"), "$.payload", "array<variant>"))
    return with_items.withColumn(
        "reject_reason", reject_reason(F.col("v"), F.col("body"), F.col("items"))
    )


def one_per_upload(df: DataFrame, copies_removed: bool = False) -> DataFrame:
    """Keep one row per ``upload_id``: a body landed twice counts once.

    With ``copies_removed`` the input already holds each upload once (see
    :func:`motionlake.sources.uploads.drop_landed_copies`, which finds copies
    without shuffling bodies) and nothing is done; otherwise result rows are
    de-duplicated by id.
    """
    return df if copies_removed else df.dropDuplicates(["upload_id"])


def validate_messages(uploads: DataFrame, copies_removed: bool = False) -> DataFrame:
    """``upload_id, endpoint, reject_reason`` for every landed upload."""
    return one_per_upload(parse_uploads(uploads).select("upload_id", "endpoint", "reject_reason"), copies_removed)


def _payload_elements(items: Column) -> Column:
    return F.coalesce(items, F.array())


def _or_json_null(v: Column) -> Column:
    return F.coalesce(v, F.parse_json(F.lit("null")))


def normalized_message(v: Column, received_at: Column, items: Column) -> Column:
    """The normalised message of an accepted body, as a struct of VARIANTs.

    Keeps the three ids untyped (JSON ``null`` when missing), adds the receive
    time, renames ``payload`` to ``sensors`` and keeps ``name``, ``time``,
    ``values`` of each reading plus ``accuracy`` only when the reading has
    the key. Every other key is dropped; no reading is dropped.
    """

    def reading(e: Column) -> Column:
        return F.struct(
            *[_or_json_null(_field(e, k)).alias(k) for k in _READING_FIELDS],
            _field(e, "accuracy").alias("accuracy"),
        )

    return F.struct(
        *[_or_json_null(_field(v, k)).alias(k) for k in _ENVELOPE_IDS],
        iso_receive_time(received_at).alias("timestamp"),
        F.transform(_payload_elements(items), reading).alias("sensors"),
    )


def ingest_outcomes(uploads: DataFrame, endpoint: str = LOGS_ENDPOINT, copies_removed: bool = False) -> DataFrame:
    """``upload_id, reject_reason, value, body`` for every upload to ``endpoint``.

    ``value`` is the normalised message as JSON text for accepted bodies and
    NULL for refused ones; ``body`` is kept for the quarantine of refusals.
    """
    parsed = parse_uploads(uploads.where(F.col("endpoint") == F.lit(endpoint)))
    value = F.when(
        F.col("reject_reason").isNull(),
        serialize(normalized_message(F.col("v"), F.col("received_at"), F.col("items"))),
    )
    return one_per_upload(parsed.select("upload_id", "reject_reason", value.alias("value"), "body"), copies_removed)


def ingest_uploads(uploads: DataFrame, endpoint: str = LOGS_ENDPOINT, copies_removed: bool = False) -> DataFrame:
    """``upload_id, reject_reason, value`` for every upload to ``endpoint``."""
    return ingest_outcomes(uploads, endpoint, copies_removed).drop("body")


def relay_outcomes(uploads: DataFrame, endpoint: str = RELAY_ENDPOINT, copies_removed: bool = False) -> DataFrame:
    """``upload_id, reject_reason, value, body`` for the pass-through endpoint:
    refused (``invalid_json``) only when the body is not JSON."""
    relayed = expand_once(
        uploads.where(F.col("endpoint") == F.lit(endpoint)),
        ["upload_id", "body"],
        F.struct(json_text(parse_json_variant(F.col("body"))).alias("value")),
    )
    reason = F.when(F.col("value").isNull(), F.lit(INVALID_JSON))
    return one_per_upload(relayed.select("upload_id", reason.alias("reject_reason"), "value", "body"), copies_removed)


def normalize_envelope(uploads: DataFrame, endpoint: str = LOGS_ENDPOINT, copies_removed: bool = False) -> DataFrame:
    """Envelope of each accepted upload: ids as JSON text, receive time and
    the number of readings."""
    parsed = parse_uploads(uploads.where(F.col("endpoint") == F.lit(endpoint))).where(
        F.col("reject_reason").isNull()
    )
    v = F.col("v")
    return one_per_upload(
        parsed.select(
            "upload_id",
            *[json_text(_or_json_null(_field(v, k))).alias(k) for k in _ENVELOPE_IDS],
            iso_receive_time("received_at").alias("timestamp"),
            F.size(_payload_elements(F.col("items"))).cast("int").alias("reading_count"),
        ),
        copies_removed,
    )


def normalize_readings(uploads: DataFrame, endpoint: str = LOGS_ENDPOINT, copies_removed: bool = False) -> DataFrame:
    """One row per reading of each accepted upload, fields as JSON text."""
    parsed = one_per_upload(
        parse_uploads(uploads.where(F.col("endpoint") == F.lit(endpoint)))
        .where(F.col("reject_reason").isNull())
        .select("upload_id", "items"),
        copies_removed,
    )
    elements = parsed.select("upload_id", F.posexplode(_payload_elements(F.col("items"))).alias("position", "e"))
    e = F.col("e")
    acc = _field(e, "accuracy")
    return elements.select(
        "upload_id",
        F.col("position").cast("int").alias("position"),
        *[json_text(_or_json_null(_field(e, k))).alias(k) for k in _READING_FIELDS],
        acc.isNotNull().alias("has_accuracy"),
        json_text(acc).alias("accuracy"),
    )


def receive_timestamp(uploads: DataFrame, copies_removed: bool = False) -> DataFrame:
    """``upload_id, timestamp``: the receive time as zone-less ISO text."""
    return one_per_upload(uploads.select("upload_id", iso_receive_time("received_at").alias("timestamp")), copies_removed)


def raw_relay(uploads: DataFrame) -> DataFrame:
    """Every landed row whose body is JSON, re-serialised unchanged in
    meaning; rows that are not JSON are dropped. Copies stay."""
    relayed = expand_once(uploads, ["upload_id"], F.struct(json_text(parse_json_variant(F.col("body"))).alias("value")))
    return relayed.where(F.col("value").isNotNull())


def relay_uploads(uploads: DataFrame, endpoint: str = RELAY_ENDPOINT, copies_removed: bool = False) -> DataFrame:
    """Pass-through endpoint: ``upload_id, accepted, value`` per upload.

    Any JSON is accepted, even ``null`` or a bare number; nothing is added,
    dropped or renamed.
    """
    out = relay_outcomes(uploads, endpoint, copies_removed)
    return out.select("upload_id", F.col("reject_reason").isNull().alias("accepted"), "value")


# What identifies a message on the topic: its ids and its receive time.
_IDENTITY = StructType([field for field in MESSAGE_SCHEMA.fields if field.name != "sensors"])


def lost_messages(
    uploads: DataFrame, records: DataFrame, endpoint: str = LOGS_ENDPOINT, topic: str = MESSAGE_TOPIC
) -> DataFrame:
    """``upload_id, received_at, value`` of accepted uploads missing from the topic.

    A message has arrived when a record of ``topic`` has the same ids and
    receive time, NULL matching NULL. ``uploads`` holds each upload once. The
    messages are written to the shared folder once; only their ids and times
    are shuffled to find the lost ones.
    """
    parsed = parse_uploads(uploads.where(F.col("endpoint") == F.lit(endpoint))).where(F.col("reject_reason").isNull())
    message = serialize(normalized_message(F.col("v"), F.col("received_at"), F.col("items")))
    accepted = stored(parsed.select("upload_id", "received_at", message.alias("value")), "accepted-messages")
    sent = expand_once(accepted, ["upload_id"], parse_message(F.col("value"), _IDENTITY))
    arrived = expand_once(decode_records(records, topic), [], parse_message(F.col("json"), _IDENTITY)).distinct()
    same = reduce(and_, (sent[name].eqNullSafe(arrived[name]) for name in _IDENTITY.names))
    lost = stored(sent.join(arrived, same, "left_anti").select("upload_id"), "lost-upload-ids")
    return accepted.join(lost, "upload_id", "left_semi")


def reject_reason_counts(uploads: DataFrame, copies_removed: bool = False) -> DataFrame:
    """Distinct uploads per endpoint and validation outcome (NULL = accepted)."""
    return validate_messages(uploads, copies_removed).groupBy("endpoint", "reject_reason").agg(
        F.count(F.lit(1)).alias("uploads")
    )
