"""Typed casts from payload text, and the small scalar helpers the models share.

Each cast returns NULL for NULL input and NULL for text it cannot convert;
:func:`cast_payload_text` pairs that with an ``uncastable`` test so callers
can quarantine a row instead of failing the statement.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schema import BOOLEAN, DECIMAL, INT, JSON, STRING, TIMESTAMP


def as_decimal(text: Column) -> Column:
    """Exact decimal(18,2); extra places round half away from zero."""
    return text.try_cast(DECIMAL)


def as_integer(text: Column, type_name: str = INT) -> Column:
    """Integer from integer text only: '3' converts, '3.0' does not."""
    return text.try_cast(type_name)


def as_boolean(text: Column) -> Column:
    """Boolean from 'true' or 'false' in any letter case; anything else is NULL."""
    lowered = F.lower(text)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def as_timestamp(text: Column) -> Column:
    """Zoneless timestamp from ISO-8601 text.

    Accepts 'T' or a space between date and time, an optional fraction, a
    trailing 'Z' or offset (ignored), or a bare date meaning midnight. A year
    or month alone is no timestamp.
    """
    return F.when(text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), text.try_cast(TIMESTAMP))


def as_text(value: Column) -> Column:
    """Text form of a value, used to align join keys of different types."""
    return value.cast(STRING)


def cast_payload_text(text: Column, kind: str) -> Column:
    if kind == DECIMAL:
        return as_decimal(text)
    if kind == INT:
        return as_integer(text)
    if kind == BOOLEAN:
        return as_boolean(text)
    if kind == TIMESTAMP:
        return as_timestamp(text)
    return text  # string and JSON columns keep their text


def is_uncastable(text: Column, kind: str) -> Column:
    """True when present text cannot be converted to the column's type."""
    if kind in (STRING, JSON):
        return F.lit(False)
    return text.isNotNull() & cast_payload_text(text, kind).isNull()


def or_default(value: Column, fallback: Column) -> Column:
    return F.coalesce(value, fallback)


def flag_to_int(flag: Column) -> Column:
    """1 when the flag is true, else 0 (a NULL flag counts as 0)."""
    return F.when(flag, 1).otherwise(0)


def timestamp_literal(value: str) -> Column:
    """A zoneless timestamp literal, built from text so no zone is applied."""
    return F.lit(value).cast(TIMESTAMP)


def seconds_between(later: Column, earlier: Column) -> Column:
    """later minus earlier in seconds, as double, with microsecond precision.

    Computed on the zoneless values directly, so the session time zone (and
    its daylight-saving jumps) never enters.
    """
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)


def utc_instant(naive_utc: str) -> Column:
    """An instant (timestamp with zone semantics) from naive UTC text."""
    return F.lit(f"{naive_utc}+00:00").cast("timestamp")
