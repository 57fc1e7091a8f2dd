"""Parsing and formatting of dates and timestamps in documents and records.

Spark's cast accepts far more than these formats allow (offsets, bare years, whitespace), so a
regex validates the format first and the cast only rejects invalid dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, replace, unix_micros

from flawmill.functions.columns import extract_group

_YEAR = r"(?!0000)\d{4}"
_SOURCE_TIME = rf"({_YEAR}-\d\d?-\d\d?(?:T\d\d?:\d\d?:\d\d?(?:\.\d{{1,6}})?)?)[Zz]?"
_RECORD_DATE = rf"{_YEAR}-\d\d-\d\d"
_RECORD_TIME = rf"{_RECORD_DATE}(?:T\d\d:\d\d:\d\d(?:\.\d+)?)?"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def source_time(text: Column) -> Column:
    """Parse a publisher's timestamp. Zero padding, the time of day and the trailing Z are optional."""
    return extract_group(text, _SOURCE_TIME).try_cast("timestamp")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as ISO 8601 without a time zone. Fractional seconds have six digits and are omitted when zero."""
    return replace(
        date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), lit(".000000")
    )


def parse_record_timestamp(text: Column) -> Column:
    """Parse a record timestamp: a zero-padded ISO 8601 date or datetime without a time zone."""
    return extract_group(text, _RECORD_TIME, 0).try_cast("timestamp")


def parse_record_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, returning null if it is invalid."""
    return extract_group(text, _RECORD_DATE, 0).try_cast("date")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact signed difference ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)
