"""Column expressions: decoding, JSON parsing and writing, and time conversion."""

from motionlake.functions.json_text import (
    decode_value,
    expand_once,
    json_text,
    parse_json_variant,
    parse_message,
    serialize,
)
from motionlake.functions.timeconv import (
    event_time,
    floor_div,
    iso_receive_time,
    utc_day,
    utc_hour,
)

__all__ = [
    "decode_value",
    "event_time",
    "expand_once",
    "floor_div",
    "iso_receive_time",
    "json_text",
    "parse_json_variant",
    "parse_message",
    "serialize",
    "utc_day",
    "utc_hour",
]
