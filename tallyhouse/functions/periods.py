"""Reporting periods, encoded as small integers for grouping and formatted as labels only for output."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# A period code is year * 100 + slot, where slot is 1-12 for a month, 21-24 for a quarter or 0 for the full year.
_QUARTER_SLOT_OFFSET = 20
_ALL_TIME_CODE = -1

MONTHS_BY_SLOT = {
    0: range(1, 13),
    **{month: range(month, month + 1) for month in range(1, 13)},
    **{
        _QUARTER_SLOT_OFFSET + quarter: range(3 * quarter - 2, 3 * quarter + 1)
        for quarter in range(1, 5)
    },
}


class Grain(Enum):
    """The granularity of a reporting period."""

    MONTH = "month"
    QUARTER = "quarter"
    YEAR = "year"
    ALL = "all"


def period_code(month_key: ColumnOrName, grain: Grain) -> Column:
    """Convert a yyyymm month key to its period code at the given grain."""
    month_key = as_column(month_key)
    month = month_key % 100
    match grain:
        case Grain.MONTH:
            return month_key
        case Grain.QUARTER:
            return (
                month_key - month + _QUARTER_SLOT_OFFSET + F.ceil(month / 3).cast("int")
            )
        case Grain.YEAR:
            return month_key - month
        case Grain.ALL:
            return F.lit(_ALL_TIME_CODE)


def period_label(code: ColumnOrName) -> Column:
    """Format a period code as a label such as '2023-02', '2023-Q1', '2023' or 'ALL'."""
    code = as_column(code)
    year, slot = F.floor(code / 100), code % 100
    return (
        F.when(code == _ALL_TIME_CODE, "ALL")
        .when(slot == 0, F.format_string("%04d", year))
        .when(
            slot > _QUARTER_SLOT_OFFSET,
            F.format_string("%04d-Q%d", year, slot - _QUARTER_SLOT_OFFSET),
        )
        .otherwise(F.format_string("%04d-%02d", year, slot))
    )
