"""Parsing of manually entered numbers with comma, dot or space separators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# Any Unicode whitespace, which is allowed around a number.
_WHITESPACE_PATTERN = r"[\s\p{Z}\x1c-\x1f\x85]"

# Fast path: most values are plain amounts such as '12' or '-3,50' and can skip the rules below.
_PLAIN_AMOUNT_PATTERN = r"\A-?\d++(?:[.,]\d\d?)?\z"

# Digit grouping separators: a dot before exactly three digits, or an underscore between digits.
_THOUSANDS_DOT_PATTERN = r"(?<=\d)\.(?=\d{3}\b)"
_DIGIT_UNDERSCORE_PATTERN = r"(?<=\d)_(?=\d)"

# Spark's cast validates numeric syntax but also accepts '7d', '0x1p3' and 'nan'. This character allowlist rejects them.
_NUMERIC_CHARS_PATTERN = rf"(?i)\A{_WHITESPACE_PATTERN}*+(?:[-+\d.,_e ]++|[-+infty ]++){_WHITESPACE_PATTERN}*+\z"

# A single separator before three digits, as in '2,375', can mean thousands or decimals depending on the source.
AMBIGUOUS_NUMBER_PATTERN = r"\A[+-]?\d{1,3}[.,]\d{3}\z"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since aggregates skip only nulls."""
    return F.nanvl(value, F.lit(None))


def parse_locale_number(text: ColumnOrName, decimal_mark: str | None = None) -> Column:
    """Parse a string such as '2.480,75', '2,480.75' or '2 480,75' as a double. Invalid input returns null.

    If both separators occur, the last one is the decimal separator. A separator between a digit and
    exactly three digits is always a thousands separator, so '0.375' is 375. Pass ``decimal_mark`` ('.' or ',')
    to disable inference when the source's convention is known.
    """
    if decimal_mark not in (None, ".", ","):
        raise ValueError(f"The decimal mark must be '.' or ',', not {decimal_mark!r}")
    text, comma, dot = as_column(text), F.lit(","), F.lit(".")

    def normalize(thousands_separator: Column, strip_pattern: str) -> Column:
        ungrouped = F.replace(F.replace(text, F.lit(" ")), thousands_separator)
        return F.regexp_replace(
            F.replace(ungrouped, comma, dot),
            f"{strip_pattern}|{_WHITESPACE_PATTERN}",
            "",
        )

    has_valid_chars = text.rlike(_NUMERIC_CHARS_PATTERN)
    if decimal_mark:
        return F.when(
            has_valid_chars,
            normalize(dot if decimal_mark == "," else comma, _DIGIT_UNDERSCORE_PATTERN),
        ).try_cast("double")
    comma_is_last = F.substring_index(text, ".", -1).contains(comma)
    normalized = normalize(
        F.when(comma_is_last, dot).otherwise(comma),
        f"{_THOUSANDS_DOT_PATTERN}|{_DIGIT_UNDERSCORE_PATTERN}",
    )
    return (
        F.when(text.rlike(_PLAIN_AMOUNT_PATTERN), F.replace(text, comma, dot))
        .when(has_valid_chars, normalized)
        .try_cast("double")
    )


def cell_value(cell: ColumnOrName, decimal_mark: str | None = None) -> Column:
    """Return the ``num`` field of a ``struct<num, text>`` cell unchanged, falling back to parsing ``text``."""
    cell = as_column(cell)
    return F.coalesce(
        nan_to_null(cell["num"]), parse_locale_number(cell["text"], decimal_mark)
    )


def cell_text(cell: ColumnOrName) -> Column:
    """Return the ``text`` field of a ``struct<num, text>`` cell if ``num`` is null or NaN, otherwise null."""
    cell = as_column(cell)
    return F.when(nan_to_null(cell["num"]).isNull(), cell["text"])
