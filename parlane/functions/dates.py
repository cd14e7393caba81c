"""Strict date parsing and wall-clock timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TIMEZONE = "America/New_York"

COMPACT_DATE_FORMAT = "yyyyMMdd"
US_DATE_FORMAT = "MM/dd/yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def parse_date(text: Column, *formats: str) -> Column:
    """Parse a date string, returning null unless it is a valid date that exactly matches one of ``formats``."""

    def parse_with_format(date_format: str) -> Column:
        pattern = re.sub("[yMd]", "[0-9]", date_format.replace("yyyy", "(?!0000)yyyy"))
        return F.when(text.rlike(rf"\A{pattern}\z"), F.try_to_date(text, date_format))

    return F.coalesce(*map(parse_with_format, formats))


def row_date(cell: Column) -> Column:
    """Parse the date cell of a price row in any of the vendor's three formats."""
    return parse_date(
        F.trim(cell), COMPACT_DATE_FORMAT, US_DATE_FORMAT, ISO_DATE_FORMAT
    )


def format_compact_date(day: Column | str) -> Column:
    """Format a date as yyyyMMdd."""
    return F.date_format(day, COMPACT_DATE_FORMAT)


def is_business_day(day: Column | str) -> Column:
    """Check whether a date is a weekday (Monday to Friday)."""
    return F.weekday(day) < 5


def date_range(start: Column, end: Column) -> Column:
    """Return all dates from ``start`` to ``end`` inclusive, or null if a bound is null or the range is reversed."""
    return F.when(start <= end, F.sequence(start, end))


def business_date_range(start: Column, end: Column) -> Column:
    """Return the weekdays in ``date_range``, including holidays."""
    return F.filter(date_range(start, end), is_business_day)


def load_time(arrived_utc: Column | str) -> Column:
    """Convert a UTC arrival timestamp to New York local time, truncated to seconds."""
    local_ts = F.convert_timezone(F.lit("UTC"), F.lit(BUSINESS_TIMEZONE), arrived_utc)
    return _set_minute_and_second(local_ts, F.minute(local_ts), F.second(local_ts))


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return _set_minute_and_second(ts, F.lit(0), F.lit(0))


def _set_minute_and_second(ts: Column, minute: Column, second: Column) -> Column:
    # date_trunc would convert through the session time zone and shift timestamps that fall in its DST gap.
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), minute, second
    )


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(ts.isoformat()).cast("timestamp_ntz")


def business_now() -> datetime:
    """Return the current New York time as a naive datetime, used to timestamp every delivery."""
    return datetime.now(ZoneInfo(BUSINESS_TIMEZONE)).replace(tzinfo=None)
