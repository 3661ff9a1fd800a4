"""Timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000

# ISO 8601 components: date, time (preceded by "T" or a space) and UTC offset.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Return null if invalid."""
    text = regexp_replace(
        trim(text), rf"^({_DATE_PATTERN}[T ]\d{{2}}:\d{{2}})(?![:\d])", "$1:00"
    )
    with_offset = (
        when(text.rlike(f"^{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}$"), text)
        .when(text.rlike(f"^{_DATE_PATTERN}{_TIME_PATTERN}$"), concat(text, lit("Z")))
        .when(text.rlike(f"^{_DATE_PATTERN}$"), concat(text, lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def time_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, 86_400).cast("int"))
