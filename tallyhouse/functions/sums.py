"""Null-safe sums that default to 0, and deterministic sums that are independent of row order.

Floating-point addition is order-dependent, so two customers with equal spend could differ in the
last bit and fall on opposite sides of a threshold. Any sum that is ranked or compared is therefore represented as a
*decimal sum*: ``struct<exact, fine, rest>``. ``exact`` sums the values in integer units of 1e-9, ``fine`` sums the
remainders to 22 decimal places, and ``rest`` sums what a decimal cannot represent, such as infinities.
Decimal sums can be persisted and merged.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

_BILLION = 10**9

# Below this limit, scaling a double to units of 1e-9 is exact and costs a fifth as much as a decimal cast.
_MAX_SCALED_VALUE = 1e6

# A precision of 38 digits is enough to sum 10^14 values of this magnitude.
_MAX_DECIMAL_VALUE = 1e15

_HIGH_PRECISION_DECIMAL = "decimal(30, 22)"


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def decimal_sum(value: ColumnOrName) -> Column:
    """Aggregate doubles into a decimal sum."""
    value = as_column(value)
    magnitude = F.abs(value)
    scaled = F.rint(value * _BILLION)
    scales_exactly = (magnitude < _MAX_SCALED_VALUE) & (scaled / _BILLION == value)
    needs_decimal_cast = ~scales_exactly & (magnitude < _MAX_DECIMAL_VALUE)
    rounded = value.try_cast("decimal(24, 9)")
    precise = value.try_cast("decimal(37, 22)")
    billionths = F.when(scales_exactly, scaled.cast("long").cast("decimal(38, 0)"))
    return F.struct(
        F.sum(
            billionths.when(
                needs_decimal_cast, (rounded * _BILLION).cast("decimal(38, 0)")
            )
        ).alias("exact"),
        F.sum(F.when(needs_decimal_cast, precise - rounded))
        .cast(_HIGH_PRECISION_DECIMAL)
        .alias("fine"),
        F.sum(
            F.when(needs_decimal_cast, value - precise.cast("double")).when(
                ~scales_exactly, value
            )
        ).alias("rest"),
    )


def merge_decimal_sums(sums: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Merge decimal sums per group or over a window."""

    def sum_field(field: str) -> Column:
        field_sum = F.sum(as_column(sums)[field])
        return field_sum.over(over) if over else field_sum

    fields = {
        "exact": sum_field("exact"),
        "fine": sum_field("fine").cast(_HIGH_PRECISION_DECIMAL),
        "rest": sum_field("rest"),
    }
    return F.struct(*[value.alias(field) for field, value in fields.items()])


def decimal_sum_value(sums: ColumnOrName) -> Column:
    """Convert a decimal sum to a double, returning 0 for an empty sum."""
    sums = as_column(sums)
    half_billionth = F.lit(Decimal("5e-10"))
    # Carry multiples of 1e-9 from ``fine`` into ``exact`` first, so that equal sums have identical components.
    fine = (
        F.pmod(sums["fine"] + half_billionth, F.lit(Decimal("1e-9"))) - half_billionth
    )
    carry = ((sums["fine"] - fine).cast("decimal(18, 9)") * _BILLION).cast("long")
    parts = (
        (sums["exact"] + F.coalesce(carry, F.lit(0))).cast("double") / _BILLION,
        fine.cast("double"),
        sums["rest"],
    )
    return sum(F.coalesce(part, F.lit(0.0)) for part in parts)


def exact_total(value: ColumnOrName) -> Column:
    """Sum like :func:`total`, but return the same double for sums that are equal as decimals."""
    return decimal_sum_value(decimal_sum(value))
