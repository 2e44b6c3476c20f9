"""Decoding record bytes and reading or writing message JSON.

All of these are built-in Spark expressions, so they run inside the JVM and
never stop a job on bad input: malformed bytes are repaired, unreadable JSON
becomes NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionlake.schema import MESSAGE_SCHEMA


def decode_value(value: Column | str) -> Column:
    """UTF-8 text of a record's bytes; each malformed sequence becomes U+FFFD.

    Almost every value is valid UTF-8 and is used as it is; only a value that
    fails the (allocation-free) validity check is rewritten, which keeps the
    repair from copying every message before it is parsed.
    """
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.make_valid_utf8(text))


# Only JSON quotes count; the reader would otherwise take text in single quotes.
_STRICT = {"allowSingleQuotes": "false"}


def _checked(parsed: Column, complete: Callable[[Column], Column], value: Callable[[Column], Column]) -> Column:
    """``value`` of a parsed wrapper if it is ``complete``; the parse runs once."""
    return F.element_at(F.transform(F.array(parsed), lambda w: F.when(complete(w), value(w))), 1)


# Text that the reader would take for a number, as an entry of a reading's values.
_SPECIAL = r'("values"\s*:\s*\{[^{}]*:\s*")([+-]?(?:NaN|INF|Infinity)")'


def _special_texts_kept(text: Column) -> Column:
    """Change a quoted NaN or infinity among a reading's values, so that it is
    read as the text it is. Few messages end any text that way; others are not searched."""
    suspect = text.contains('NaN"') | text.contains('INF"') | text.contains('Infinity"')
    return F.when(suspect, F.regexp_replace(text, _SPECIAL, "$1~$2")).otherwise(text)


_TEXT_FIELDS = ("messageId", "sessionId", "deviceId", "timestamp")


def _number_as_written(text: Column, name: str) -> Column:
    """The number under ``name``, '' if there is none. What lies within a reading's values is passed over."""
    key = rf'(?<!\\)"{name}"\s*+:\s*+(?=-?[0-9])'
    return F.regexp_extract(text, rf'(?s)^(?:"values"\s*+:\s*+\{{[^{{}}]*+\}}|(?!{key}).)*+{key}([-+0-9.eE]++)', 1)


def parse_message(text: Column, schema: T.StructType = MESSAGE_SCHEMA) -> Column:
    """Parse message text against the fixed normalised-message schema, or
    against another choice of its fields.

    Parsing is permissive: text that is not JSON or not an object gives NULL,
    and a field whose value does not fit its type is NULL while its siblings
    survive. Ids are text; a number gives its literal text. The text is read
    inside a wrapper with an end mark, since the reader ignores what follows
    a first complete value.
    """
    wrapper = T.StructType([T.StructField("m", schema), T.StructField("end", T.IntegerType())])
    # Values left untyped keep their texts without help.
    kept = text if "variant" in schema.simpleString() else _special_texts_kept(text)
    ids = [name for name in _TEXT_FIELDS if name in schema.names]

    def literal(message: Column) -> Column:
        """Look up the few ids that are like a number with a fraction as they were written."""
        for name in ids:
            written = F.coalesce(F.nullif(_number_as_written(kept, name), F.lit("")), message[name])
            message = F.when(message[name].rlike("^-?[0-9]+[.E]"), message.withField(name, written)).otherwise(message)
        return message

    wrapped = F.from_json(F.concat(F.lit('{"m":'), kept, F.lit(',"end":1}')), wrapper, _STRICT)
    return _checked(wrapped, lambda w: w["end"] == 1, lambda w: literal(w["m"]))


# A VARIANT does not keep how a number was written, nor all digits of a long one, and
# has no bare NaN. Such numbers travel as texts that begin with this mark.
_NUMBER_MARK = "\ue000#"
_UNCHANGED = r"-?(?:0|[1-9][0-9]{0,18})(?:\.[0-9]{0,18}[1-9])?+(?![0-9.eE])"
_NUMBER = r"-?(?:Infinity|(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)|NaN"
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BEFORE_NUMBER = rf"(?s)\G((?:[^-+\"0-9A-Z]++|{_TEXT}|{_UNCHANGED})*+)({_NUMBER})(?![\w.+-])"
# Searched for one by one, which is faster than all at once.
_MAY_CHANGE = (r"[^0-9][0-9]{20}", r"\.[0-9]*+(?<=0)[\s,}\]]", r"[0-9][eE][+-]?[0-9]++[\s,}\]]", r"[0-9]$")


def _numbers_marked(text: Column) -> Column:
    """Turn numbers that a VARIANT would change into marked texts; few bodies hold any."""
    suspect = reduce(or_, map(text.rlike, _MAY_CHANGE), text.contains("NaN") | text.contains("Infinity"))
    return F.when(suspect, F.regexp_replace(text, _BEFORE_NUMBER, f'$1"{_NUMBER_MARK}$2"')).otherwise(text)


def _numbers_restored(json: Column) -> Column:
    return F.when(json.contains(_NUMBER_MARK), F.regexp_replace(json, f'"{_NUMBER_MARK}({_NUMBER})"', "$1")).otherwise(json)


def parse_json_variant(text: Column) -> Column:
    """Parse any JSON text into a ``VARIANT``; NULL when it is not JSON.

    This reader accepts surrounding white space, bare ``NaN``, ``Infinity`` and
    ``-Infinity``, and keeps the last value of a repeated key (with the session
    setting applied by :func:`motionlake.session.prepare`). Text after the value
    makes it unreadable: it is parsed as an array that must end in a mark after
    it. Numbers that a VARIANT would change are held as marked texts, which
    :func:`json_text` and :func:`serialize` write as they were.
    """
    wrapped = F.from_json(
        F.concat(F.lit("["), _numbers_marked(text), F.lit(',"~end"]')), "variant", {**_STRICT, "allowNonNumericNumbers": "false"}
    )
    return _checked(
        wrapped,
        lambda w: (F.try_variant_get(w, "$[1]", "string") == "~end") & F.try_variant_get(w, "$[2]", "variant").isNull(),
        lambda w: F.variant_get(w, "$[0]", "variant"),
    )


def json_text(variant: Column) -> Column:
    """JSON text of a ``VARIANT`` value (SQL NULL stays NULL)."""
    return _numbers_restored(F.to_json(variant))


def serialize(message: Column) -> Column:
    """JSON text of a message struct; NULL struct fields are left out."""
    return _numbers_restored(F.to_json(message))


def expand_once(df: DataFrame, keep: list[str | Column], struct: Column) -> DataFrame:
    """Select ``keep`` plus the fields of ``struct``, computing ``struct`` once.

    Parsing is the dominant cost of every job here. A filter on a parsed
    field would otherwise be pushed below the projection that parses, and
    the parse would run twice (once in the filter, once in the projection).
    Expanding the struct through a one-element generator keeps later filters
    above it, so each record is parsed exactly once.
    """
    return df.select(*keep, F.inline_outer(F.array(struct)))
