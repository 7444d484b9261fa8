"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``timestampdiff``, ``date_format`` and ``date_trunc`` convert these values through the session time
zone, which shifts them around daylight saving transitions. These helpers avoid those functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    make_dt_interval,
    replace,
    rpad,
    trunc,
    unix_date,
    unix_micros,
    when,
)

SECONDS_PER_DAY = 86_400
_EPOCH = date(1970, 1, 1)


def _column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def timestamp_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal for a datetime, or for a date at midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    return _column(timestamp).cast("date")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether ``column`` is in ``dates``. Uses SQL so a long list costs only one JVM call."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"{column} IN ({literals or 'NULL'})")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from ``start`` to ``end``, with microsecond precision."""
    return (_column(end) - _column(start)).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column | str) -> Column:
    return seconds_between(timestamp_literal(_EPOCH), timestamp)


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size, epoch-aligned bucket containing ``timestamp``."""
    return floor(floor(epoch_seconds(timestamp)) / int(bucket_size.total_seconds()))


def plus_days(timestamp: Column | str, days: Column) -> Column:
    """Add 24-hour days, returning null if the result falls outside the years 1 to 9999."""
    epoch_day = unix_date(day_of(timestamp)) + days.cast("bigint")
    in_range = epoch_day.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return when(in_range, _column(timestamp) + make_dt_interval(days))


def iso_text(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss``, with six fractional digits unless the fraction is zero."""
    text = replace(_column(timestamp).cast("string"), lit(" "), lit("T"))
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def to_utc_wall_clock(instant: Column | str) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return timestamp_literal(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        instant
    )
