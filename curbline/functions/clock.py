"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` values.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert such values through the session time
zone, which shifts times that fall in a daylight-saving gap. The expressions here avoid that.
"""

from datetime import date

from curbline.functions.sql import string, string_array

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
DAY_SECONDS = 86_400


def parse_timestamp_ntz(value: str) -> str:
    """Cast a string or timestamp to ``TIMESTAMP_NTZ``, or null if it cannot be parsed."""
    return f"try_cast({value} AS TIMESTAMP_NTZ)"


def date_literal(day: date) -> str:
    """Return a DATE literal."""
    return f"DATE '{day.isoformat()}'"


def year_start(year: int) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal for the start of the year."""
    return f"TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'"


def in_year(time: str, year: int) -> str:
    """Test the year with a range, which unlike ``year(time) = ...`` is pushed down to Parquet."""
    return f"({time} >= {year_start(year)} AND {time} < {year_start(year + 1)})"


def to_seconds(time: str) -> str:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01 00:00:00."""
    return f"unix_timestamp({time})"


def from_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_seconds`."""
    return f"({year_start(1970)} + ({seconds}) * INTERVAL '1' SECOND)"


def time_slot(seconds: str, slot_seconds: int) -> str:
    """Return the index of the fixed-width time slot containing a :func:`to_seconds` value."""
    return f"floor(({seconds}) / {slot_seconds:d})"


def seconds_between(start: str, end: str, time_zone: str | None = None) -> str:
    """Return the signed difference in wall-clock seconds, or elapsed seconds given a time zone."""
    if time_zone:
        start, end = (
            f"convert_timezone({string(time_zone)}, 'UTC', {t})" for t in (start, end)
        )
    return f"({to_seconds(end)} - {to_seconds(start)})"


def round_to_minutes(seconds: str) -> str:
    """Convert seconds to minutes, rounding half away from zero.

    Integer division matches ``round(seconds / 60)`` without allocating a BigDecimal per row.
    """
    return f"double(({seconds}) div 30 - ({seconds}) div 60)"


def day_number(time: str) -> str:
    """Return the number of whole days since 1970-01-01."""
    return time_slot(to_seconds(time), DAY_SECONDS)


def date_of(time: str) -> str:
    """Extract the date. Like :func:`hour_of`, uses arithmetic to avoid building a zoned time."""
    return f"date_from_unix_date(int({day_number(time)}))"


def hour_of(time: str) -> str:
    """Extract the hour, from 0 to 23."""
    return f"int(pmod({to_seconds(time)}, {DAY_SECONDS}) div 3600)"


def minute_of(time: str) -> str:
    """Extract the minute, from 0 to 59."""
    return f"int(pmod({to_seconds(time)}, 3600) div 60)"


def date_label(time: str) -> str:
    """Format the date as ``yyyy-MM-dd``."""
    return f"string({date_of(time)})"


def month_label(year: str, month: str) -> str:
    """Format a year and month number as ``yyyy-MM``."""
    return f"format_string('%04d-%02d', {year}, {month})"


def weekday_label(time: str) -> str:
    """Format the weekday as ``Mon`` to ``Sun``."""
    return f"get({string_array(WEEKDAYS)}, weekday({date_of(time)}))"


def explode_date_range(start_date: date, end_date: date) -> str:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    offsets = f"sequence(0, {(end_date - start_date).days})"
    return (
        f"explode(transform({offsets}, n -> date_add({date_literal(start_date)}, n)))"
    )
