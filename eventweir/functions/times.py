"""Helpers for timezone-naive UTC timestamps, independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
# JSON options for reading and writing ISO 8601 timestamps with microsecond precision.
ISO_JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}

_ISO_TIME = r"^(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"


def naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt if dt.tzinfo is None else dt.astimezone(UTC).replace(tzinfo=None)


def utc_now() -> datetime:
    return naive_utc(datetime.now(UTC))


def format_iso_time(dt: datetime) -> str:
    """Format `dt` as a fixed-width ISO 8601 string in UTC, so that the strings sort chronologically."""
    return naive_utc(dt).isoformat(timespec="microseconds")


def time_literal(dt: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{format_iso_time(dt)}'")


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function(
        "div", timestamp - time_literal(EPOCH), interval(MICROSECOND)
    )


def from_micros(micros: Column) -> Column:
    return time_literal(EPOCH) + interval(MICROSECOND) * micros


def to_instant(timestamp: Column) -> Column:
    """Convert a naive UTC timestamp to a timezone-aware one, as required by streaming watermarks."""
    return F.timestamp_micros(to_micros(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds."""
    return (to_micros(end) - to_micros(start)) / 1e6


def window_end(timestamp: Column, duration: timedelta) -> Column:
    """Return the end of the epoch-aligned tumbling window containing `timestamp` (start exclusive, end inclusive)."""
    return timestamp + interval(MICROSECOND) * F.pmod(
        -to_micros(timestamp), F.lit(duration // MICROSECOND)
    )


def parse_iso_time(text: Column) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss` into a UTC timestamp, returning null for invalid input.

    Fractional seconds and a `Z`, `+hh:mm` or `-hh:mm` suffix are optional.
    """
    local_time = F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    offset = F.when(
        has_offset,
        F.regexp_extract(text, _ISO_TIME, 2).try_cast("interval hour to minute"),
    )
    return local_time - F.coalesce(offset, interval(timedelta(0)))
