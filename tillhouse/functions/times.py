"""Strict date and timestamp parsing, and UTC date arithmetic independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Accepted formats: yyyy-MM-dd for dates and yyyy-MM-ddTHH:mm:ss[.ffffff][Z|+HH:mm|-HH:mm] for timestamps.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_LOCAL_TIME_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null unless it is a valid ``yyyy-MM-dd`` date."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text).try_cast("date")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if it cannot be parsed."""
    with_offset = F.when(
        text.rlike(rf"\A{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text
    )
    return with_offset.when(
        text.rlike(rf"\A{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // MICROSECOND


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time(), timezone.utc)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full ``bigint`` range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(bucket_size))


def time_bucket_start(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the start of the time bucket containing ``timestamp``."""
    return F.timestamp_micros(
        time_bucket_index(timestamp, bucket_size) * to_micros(bucket_size)
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add elapsed time to ``timestamp``. Unlike an interval, this ignores DST changes in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(time_bucket_index(timestamp, HOUR), F.lit(24)).cast("int")


def is_in_dates(day: Column, days: Iterable[str]) -> Column:
    """Check whether ``day`` is in ``days``, in a form that supports predicate pushdown."""
    return day.isin([F.lit(text).cast("date") for text in days])


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def run_day(landed_at: Column | str) -> Column:
    """Return the run date of the batch that processes a row: the UTC day after it landed."""
    return F.date_add(utc_date(landed_at), 1)
