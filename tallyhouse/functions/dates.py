"""Business date and date key expressions. Timestamps are timezone-naive and are never converted between zones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# Matches 1678 to 2261, the full years that downstream nanosecond timestamps can represent.
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]{_TIME_PATTERN})?\z"
_MONTH_FIRST_PATTERN = rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN})( {_TIME_PATTERN})?\z"

_SATURDAY = 6


def parse_date(text: ColumnOrName) -> Column:
    """Parse 'yyyy-MM-dd' or 'M/d/yyyy', each with an optional 'HH:mm:ss', as a timestamp.

    Other formats and invalid dates or times return null. Each row is parsed independently.
    """
    text = F.trim(text)
    return (
        F.when(text.rlike(_YEAR_FIRST_PATTERN), text)
        .when(
            text.rlike(_MONTH_FIRST_PATTERN),
            F.regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2$4"),
        )
        .try_cast("timestamp_ntz")
    )


def timestamp_literal(moment: date | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a Python datetime in the system time zone."""
    return F.lit(moment.isoformat() if isinstance(moment, date) else moment).cast(
        "timestamp_ntz"
    )


def day_floor(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to a date."""
    return as_column(moment).cast("date")


def month_floor(moment: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(moment, "month")


def month_key(moment: ColumnOrName) -> Column:
    """Return the month as an integer yyyymm key."""
    return F.year(moment) * 100 + F.month(moment)


def date_to_key(moment: ColumnOrName) -> Column:
    """Return the date as an integer yyyymmdd key."""
    return month_key(moment) * 100 + F.dayofmonth(moment)


def date_key_to_month_key(date_id: ColumnOrName) -> Column:
    """Convert a yyyymmdd date key to a yyyymm month key."""
    return (as_column(date_id) / 100).cast("int")


def key_to_date(date_id: ColumnOrName) -> Column:
    """Convert a yyyymmdd key to a date, or null if the date is invalid."""
    date_id, zero = as_column(date_id), F.lit(0)
    year = (date_id / 10000).cast("int")
    month = date_key_to_month_key(date_id) % 100
    day = date_id % 100
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def day_of_week(day: ColumnOrName) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(day) + 1


def is_weekend(day: ColumnOrName) -> Column:
    return day_of_week(day) >= _SATURDAY


def calendar_attributes(day: ColumnOrName) -> list[Column]:
    """Return the attribute columns of the date dimension."""
    return [
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day_of_month"),
        day_of_week(day).alias("day_of_week"),
        is_weekend(day).alias("is_weekend"),
    ]


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded toward negative infinity."""
    interval = as_column(end) - as_column(start)
    truncated_days = F.extract(F.lit("DAY"), interval)
    return truncated_days.cast("long") - (
        interval < F.make_dt_interval(truncated_days)
    ).cast("long")


def elapsed_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
