"""Column expressions for calendar attributes and reporting periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_format,
    dayofmonth,
    dayofweek,
    inline,
    lit,
    month,
    quarter,
    rpad,
    struct,
    trunc,
    weekofyear,
    year,
)

# Downstream dashboards expect month and day names to be padded to the longest name.
NAME_WIDTH = 9


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def is_weekend(date_col: Column | str) -> Column:
    return day_of_week(date_col).isin(0, 6)


def day_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return calendar dimension columns. ``week`` is the ISO week, ``year`` the calendar year."""
    return {
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": rpad(date_format(date_col, "MMMM"), NAME_WIDTH, " "),
        "week": weekofyear(date_col),
        "day_of_month": dayofmonth(date_col),
        "day_of_week": day_of_week(date_col),
        "day_name": rpad(date_format(date_col, "EEEE"), NAME_WIDTH, " "),
        "is_weekend": is_weekend(date_col),
        "is_holiday": lit(False),
    }


def explode_periods(date_col: Column | str, grains: Sequence[str]) -> Column:
    """Explode a date into one ``(grain, period_start)`` row per grain. Weeks start on Monday."""
    periods = [
        struct(lit(grain).alias("grain"), trunc(date_col, grain).alias("period_start"))
        for grain in grains
    ]
    return inline(array(*periods))
