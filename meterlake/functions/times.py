"""Timestamp parsing and formatting. Instants use the session time zone, which is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON read/write options that preserve microseconds. The defaults truncate to milliseconds.
MICROSECOND_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|{_OFFSET})?)?\z"
)
_MICROSECOND_LENGTH = len("2026-01-01 00:00:00.000000")


def parse_time(text: Column) -> Column:
    """Parse an ISO date, or a timestamp with an optional zone. Return null for any other text.

    The time defaults to midnight and the zone to UTC. Day-first dates and epoch numbers are
    rejected as ambiguous.
    """
    # The cast rejects offsets beyond 18 hours, so apply those manually.
    local_time = F.regexp_replace(text, rf"{_OFFSET}\z", "").try_cast("timestamp")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    instant = F.coalesce(text.try_cast("timestamp"), local_time - offset)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), instant)


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``2026-02-09 07:05:00``, adding six fractional digits unless they are all zero."""
    text = timestamp.cast("string")
    padded = F.rpad(text, _MICROSECOND_LENGTH, "0")
    is_whole_second = F.unix_micros(timestamp.cast("timestamp")) % 1_000_000 == 0
    return F.when(is_whole_second, text).otherwise(padded)


def utc_text(instant: Column) -> Column:
    """``2026-03-28T10:00:00.250000+00:00``: how an envelope spells its arrival."""
    return F.concat(
        F.replace(format_timestamp(instant), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional minutes."""
    return seconds_between(start, end) / 60


def month_of(timestamp: Column | str) -> Column:
    """Return the month as ``YYYY-MM``."""
    return F.date_format(timestamp, "yyyy-MM")


def in_month(col_name: str, month: str) -> Column:
    """Test whether a ``timestamp_ntz`` column is in a month, using a range to allow pushdown."""
    month_start = F.lit(month).cast("timestamp_ntz")
    timestamp = F.col(col_name)
    return (timestamp >= month_start) & (
        timestamp < month_start + F.expr("INTERVAL 1 MONTH")
    )


def hour_partition_columns(instant: Column | str) -> dict[str, Column]:
    """Return the Bronze partition columns for an instant: ``dt`` and a two-digit ``hour``."""
    return {
        "dt": F.date_format(instant, "yyyy-MM-dd"),
        "hour": F.date_format(instant, "HH"),
    }
