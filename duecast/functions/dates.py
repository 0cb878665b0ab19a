"""Wall-clock dates. Everything is ``timestamp_ntz``, so no result depends on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, when

from duecast.functions.expressions import integer_divide

_MICROSECOND = timedelta(microseconds=1)
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def moment(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Passing a datetime directly to ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column) -> Column:
    """Parse strings in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for malformed or invalid timestamps."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return _span(start, end, timedelta(hours=1))


def days_between(start: str, end: str) -> Column:
    """Return the days from ``start`` to ``end``, rounded down: -1 hour gives -1 and +1 hour gives 0."""
    return floor(_span(start, end, timedelta(days=1)))


def year_month(timestamp_col: str) -> Column:
    """Format a timestamp column as ``yyyy-MM``."""
    return col(timestamp_col).cast("date").cast("string").substr(1, 7)


def _span(start: str, end: str, unit: timedelta) -> Column:
    # Avoid timestamp_diff: it converts through the session time zone, shifting timestamps in a daylight saving gap.
    return integer_divide(col(end) - col(start), _MICROSECOND) / (unit / _MICROSECOND)
