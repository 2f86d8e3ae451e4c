"""Star schema queries: the full build, individual tables, and their underlying transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import HR, INVENTORY, SALES
from tallyhouse.functions import dates, keys
from tallyhouse.operators import cleanse, dimensions, facts
from tallyhouse.plans import star
from tallyhouse.queries.locations import new_warehouse
from tallyhouse.runtime import local_frame
from tallyhouse.sources.dataset import Dataset


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven warehouse tables from the staged history and summarize the written tables."""
    warehouse = new_warehouse(spark)
    star.build_star(Dataset(spark, data_dir).history(), warehouse)
    return star.star_summary(warehouse)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven warehouse tables and return the row counts observed during the writes."""
    counts = star.build_star(Dataset(spark, data_dir).history(), new_warehouse(spark))
    return local_frame(spark, counts.items(), "table_name string, row_count bigint")


def _stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build and overwrite one star schema table, then read it back."""
    data = Dataset(spark, data_dir)
    table = next(table for table in star.STAR if table.name == name)
    return new_warehouse(spark).store(
        name, table.operator(*map(data.staged, table.feeds))
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per day from the first sale to the last."""
    return _stored(spark, data_dir, "dim_date")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: sold products with every matching code and category from inventory."""
    return _stored(spark, data_dir, "dim_product")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with recency, frequency and monetary (RFM) metrics, scores and segments."""
    return _stored(spark, data_dir, "dim_customer")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension from the stores that appear in sales."""
    return _stored(spark, data_dir, "dim_store")


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee dimension with each employee's first department, median salary and median bonus."""
    return _stored(spark, data_dir, "dim_employee")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: one row per staged sale, with a date key and foreign keys."""
    return _stored(spark, data_dir, "fact_sales")


def fact_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory fact table: one row per staged snapshot, keyed by date, product ID and warehouse."""
    return _stored(spark, data_dir, "fact_inventory_snapshot")


def dim_product_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold products with only their latest code and category, to avoid fan-out when joined to sales."""
    data = Dataset(spark, data_dir)
    return dimensions.dim_product_current(data.staged(SALES), data.staged(INVENTORY))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last sale dates, and the reference date used to compute recency."""
    bounds = dimensions.date_bounds(Dataset(spark, data_dir).staged(SALES), "sale_date")
    return bounds.withColumn("anchor_day", F.date_add("last_day", 1))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per day from the first inventory snapshot to the last."""
    return dimensions.date_spine(
        Dataset(spark, data_dir).staged(INVENTORY), "snapshot_date"
    )


def date_to_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sale date to a yyyymmdd date key."""
    sales = Dataset(spark, data_dir).staged(SALES)
    return sales.select(
        "sale_id", "sale_date", dates.date_to_key("sale_date").alias("date_id")
    )


def key_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the date key of each inventory fact row back to a date."""
    fact = facts.fact_inventory_snapshot(Dataset(spark, data_dir).staged(INVENTORY))
    return fact.select(
        "inventory_id", "date_id", dates.key_to_date("date_id").alias("date")
    )


def month_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each review date to the start of its month."""
    return (
        Dataset(spark, data_dir)
        .staged(HR)
        .select("row_no", dates.month_floor("review_date").alias("month"))
    )


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, quarter, month, day, weekday and weekend flag for each sale."""
    return (
        Dataset(spark, data_dir)
        .staged(SALES)
        .select("sale_id", *dates.calendar_attributes("sale_date"))
    )


def code_to_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric product ID from each inventory snapshot's product code."""
    inventory = Dataset(spark, data_dir).staged(INVENTORY)
    return inventory.select(
        "row_no",
        "product_code",
        keys.product_number("product_code").alias("product_id"),
    )


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product catalogue from inventory, dropping rows with a null product ID, code or category."""
    return dimensions.product_catalogue(Dataset(spark, data_dir).staged(INVENTORY))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct store and product pairs in sales."""
    return cleanse.distinct_keys(
        Dataset(spark, data_dir).staged(SALES), "store_id", "product_id"
    )


def join_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sold products to the product catalogue, leaving nulls where inventory has no match."""
    data = Dataset(spark, data_dir)
    sold_products = cleanse.distinct_keys(data.staged(SALES), "product_id")
    return sold_products.join(
        dimensions.product_catalogue(data.staged(INVENTORY)), "product_id", "left"
    )


def fill_product_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold products, generating missing codes from the product ID and flagging them with ``is_built``."""
    products = join_product_lookup(spark, data_dir)
    code = keys.fill_product_code("product_code", "product_id")
    return products.withColumns(
        {"product_code": code, "is_built": F.isnull("product_code")}
    )


def store_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name of every store with a sale."""
    stores = cleanse.distinct_keys(Dataset(spark, data_dir).staged(SALES), "store_id")
    return stores.withColumn("store_name", keys.store_label("store_id"))


def unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouses in inventory, plus the unknown member referenced by snapshots with no warehouse ID."""
    ids = cleanse.distinct_keys(
        Dataset(spark, data_dir).staged(INVENTORY), "warehouse_id"
    )
    known_warehouses = ids.select(
        F.col("warehouse_id").alias("warehouse_key"), F.lit(True).alias("is_known")
    )
    return dimensions.with_unknown_member(
        known_warehouses, "warehouse_key", is_known=False
    )


def employee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's first department in file order, median salary and median bonus."""
    return dimensions.employee_profile(Dataset(spark, data_dir).staged(HR))


def default_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys of every sale, defaulting null IDs to the unknown member."""
    fact = facts.fact_sales(Dataset(spark, data_dir).staged(SALES))
    return fact.select("sale_id", "product_key", "customer_key", "store_key")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project sales to the fact table's column order, with a constant employee key and ``note`` as ``remark``."""
    return facts.fact_sales(
        Dataset(spark, data_dir).staged(SALES), F.col("note").alias("remark")
    )
