"""Expressions for ids, warehouse keys and derived labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# Key and label of the unknown dimension member.
UNKNOWN_KEY = 0
UNKNOWN_LABEL = "UNKNOWN"

# Default labels for dimension members that have no name in any feed.
PRODUCT_CODE_FORMAT = "PRD_%04d"
STORE_NAME_PREFIX = "Store "


def number_to_id(number: ColumnOrName) -> Column:
    """Truncate a floating-point number toward zero to a bigint, or return null on overflow."""
    number = as_column(number)
    return F.when(number < 2.0**63, number).try_cast("long")


def text_to_id(text: ColumnOrName) -> Column:
    """Cast a string of ASCII digits to a bigint. Any other string returns null."""
    text = as_column(text)
    return F.when(text.rlike(r"\A\d+\z"), text).try_cast("long")


def foreign_key(natural_id: ColumnOrName) -> Column:
    """Convert a natural id to a fact table foreign key, defaulting to the unknown member if it is missing."""
    return F.coalesce(as_column(natural_id).try_cast("long"), F.lit(UNKNOWN_KEY))


def product_number(code: ColumnOrName) -> Column:
    """Extract the product id from a code's trailing digits ('PRD_0084' -> 84); null if absent or on overflow."""
    ends_in_digit = F.substring(code, -1, 1).between("0", "9")
    return F.when(ends_in_digit, F.regexp_extract(code, r"(?<!\d)\d++\z", 0)).try_cast(
        "long"
    )


def fill_product_code(code: ColumnOrName, product_id: ColumnOrName) -> Column:
    """Fill a null product code with one generated from the id, such as 'PRD_0007'."""
    default_code = F.when(
        as_column(product_id).isNotNull(),
        F.format_string(PRODUCT_CODE_FORMAT, product_id),
    )
    return F.coalesce(code, default_code)


def store_label(store_id: ColumnOrName) -> Column:
    """Return a store's display name, such as 'Store 7'."""
    return F.concat(F.lit(STORE_NAME_PREFIX), as_column(store_id).cast("string"))
