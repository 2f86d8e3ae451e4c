"""The two fact tables of the star schema. Each is a projection of a staging table, with no join or shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import INVENTORY, SALES, Feed
from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.dates import date_to_key, key_to_date
from tallyhouse.functions.keys import UNKNOWN_KEY, foreign_key, product_number


def fact_sales(sales: DataFrame, *extra: ColumnOrName) -> DataFrame:
    """Build the sales fact table with one row per staged sale, appending any ``extra`` columns.

    The sales feed has no employee ID, so ``employee_key`` is always ``UNKNOWN_KEY``.
    """
    return sales.select(
        "sale_id",
        date_to_key("sale_date").alias("date_id"),
        foreign_key("product_id").alias("product_key"),
        foreign_key("customer_id").alias("customer_key"),
        foreign_key("store_id").alias("store_key"),
        F.lit(UNKNOWN_KEY).cast("long").alias("employee_key"),
        *SALES.measures,
        *extra,
    )


def fact_inventory_snapshot(inventory: DataFrame, *extra: ColumnOrName) -> DataFrame:
    """Build the inventory fact table with one row per staged snapshot, appending any ``extra`` columns."""
    return inventory.select(
        "inventory_id",
        date_to_key("snapshot_date").alias("date_id"),
        foreign_key(product_number("product_code")).alias("product_key"),
        foreign_key("warehouse_id").alias("warehouse_key"),
        *INVENTORY.measures,
        *extra,
    )


def with_business_date(fact_df: DataFrame, feed: Feed) -> DataFrame:
    """Derive the feed's date column from ``date_id`` so that staging operators can also read the fact table."""
    return fact_df.withColumn(feed.date_column, key_to_date("date_id"))
