"""Strict time parsing and calendar arithmetic that do not depend on the session's time zone."""

import math
from datetime import UTC, date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from feedops.functions.columns import ColumnOrName, column
from feedops.functions.numbers import floor_div

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
SECOND_MICROS = 1_000_000
HOUR_MICROS = HOUR_SECONDS * SECOND_MICROS
DAY_MICROS = DAY_SECONDS * SECOND_MICROS

TOKYO_OFFSET_SECONDS = 9 * HOUR_SECONDS
TOKYO = timezone(timedelta(seconds=TOKYO_OFFSET_SECONDS))

# Epoch seconds for the start of year 1 and the end of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd[T ]HH:mm:ss[.ffffff][Z|+HH:mm|-HH:mm]`, assuming UTC if it has no offset.

    Returns null for invalid timestamps and other formats, even those a cast would accept.
    """
    text = column(text)
    return (
        when(text.rlike(_DATETIME_PATTERN + r"\z"), concat(text, lit("Z")))
        .when(text.rlike(_DATETIME_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text)
        .try_cast("timestamp")
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd`, returning null for invalid dates and other formats."""
    text = column(text)
    return when(text.rlike(_DATE_PATTERN + r"\z"), text).try_cast("date")


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    seconds = column(seconds)
    return timestamp_seconds(
        when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
    )


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss` in UTC."""
    epoch_start = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("SECOND", unix_seconds(timestamp), epoch_start)
    return translate(utc_ntz.cast("string"), " ", "T")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def minus_one_microsecond(timestamp: ColumnOrName) -> Column:
    """Subtract one microsecond, so that midnight is assigned to the previous day."""
    return timestamp_micros(unix_micros(timestamp) - 1)


def utc_day(timestamp: ColumnOrName) -> Column:
    return _epoch_to_date(unix_seconds(timestamp))


def tokyo_day(timestamp: ColumnOrName) -> Column:
    return _epoch_to_date(unix_seconds(timestamp) + TOKYO_OFFSET_SECONDS)


def tokyo_week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts the timestamp's week in Tokyo time."""
    return trunc(tokyo_day(timestamp), "week")


def tokyo_hour(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day (0 to 23) in Tokyo time."""
    return pmod(
        floor_div(unix_seconds(timestamp) + TOKYO_OFFSET_SECONDS, HOUR_SECONDS), 24
    )


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY_SECONDS)


def within_tokyo_days(
    timestamp: ColumnOrName, first_day: date, last_day: date
) -> Column:
    """Build a timestamp predicate for an inclusive Tokyo date range that allows data skipping."""
    start, end = (
        datetime.combine(day, time(), TOKYO)
        for day in (first_day, last_day + timedelta(days=1))
    )
    return (column(timestamp) >= start) & (column(timestamp) < end)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def to_epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to whole epoch seconds, rounding down."""
    return math.floor(to_utc(dt).timestamp())


def _epoch_to_date(epoch_seconds: Column) -> Column:
    return date_from_unix_date(floor_div(epoch_seconds, DAY_SECONDS).cast("int"))
