"""Incremental load queries: each loads the staged history, merges the new deliveries, and returns the result."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, HR, INVENTORY, SALES, Feed
from tallyhouse.functions.dates import key_to_date, month_floor
from tallyhouse.functions.sums import total
from tallyhouse.operators.cleanse import union_all, find_new_rows
from tallyhouse.operators.deliveries import split_deliveries
from tallyhouse.plans.control import JobStopped, RunControl
from tallyhouse.plans.dimension_merge import (
    CustomerDimension,
    EmployeeHistory,
    ProductDimension,
)
from tallyhouse.plans.fact_merge import InventoryFact, MonthlySales, SalesFact
from tallyhouse.plans.releases import VersionedWarehouse
from tallyhouse.plans.retention import expire_versions
from tallyhouse.plans.staging_merge import union_in_file_order, merge_delivery
from tallyhouse.plans.star import STAR, build_star
from tallyhouse.queries.locations import new_staging, new_warehouse
from tallyhouse.runtime import run_concurrently, materialize, scratch_folder
from tallyhouse.sources.dataset import Dataset


def staging_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two delivery batches into sales staging and return each row with its ``origin``: 'staged' or 'new'."""
    data = Dataset(spark, data_dir)
    table = new_staging(spark).table(SALES, by_month=True)
    base_version = table.replace(data.staged(SALES)).number
    for delivery_name, df in split_deliveries(
        data.delivered(SALES), data.delivery_name(SALES)
    ).items():
        merge_delivery(table, df.drop("row_no"), delivery_name)
    staged = table.read(version=base_version)
    new = table.read_appended(base_version, table.version().number)
    return staged.withColumn("origin", F.lit("staged")).unionByName(
        new.withColumn("origin", F.lit("new"))
    )


def fact_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and new sales into the sales fact table and return each row with its ``change`` type."""
    data = Dataset(spark, data_dir)
    fact = SalesFact(new_warehouse(spark))
    fact.load_history(data.staged(SALES))
    fact.apply(data.delivered(SALES), data.delivery_name(SALES))
    return fact.read().drop("delivered_row_no")


def monthly_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly sales features after corrections and late-arriving sales, flagging recomputed months."""
    data = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    fact = SalesFact(warehouse)
    monthly_sales = MonthlySales(warehouse)
    fact.load_history(data.staged(SALES))
    monthly_sales.refresh()
    fact.apply(data.delivered(SALES), data.delivery_name(SALES))
    monthly_sales.refresh()
    return monthly_sales.table.read()


def fact_inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two delivery batches into the inventory fact, keeping one snapshot per day, product and warehouse."""
    data = Dataset(spark, data_dir)
    fact = InventoryFact(new_warehouse(spark))
    fact.load_history(data.staged(INVENTORY))
    for delivery_name, df in split_deliveries(
        data.delivered(INVENTORY), data.delivery_name(INVENTORY)
    ).items():
        fact.apply(df, delivery_name)
    return fact.table.read().drop("row_no")


def dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the product dimension and return the unchanged, added and removed rows."""
    data = Dataset(spark, data_dir)
    products = ProductDimension(new_warehouse(spark))
    products.load_history(data.staged(SALES), data.staged(INVENTORY))
    base_version = products.table.version().number
    products.apply(
        data.raw(SALES), data.raw(INVENTORY), data.delivery_name(SALES, INVENTORY)
    )
    return products.changes_since(base_version)


def dim_employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's department history (SCD Type 2) after merging late-arriving reviews."""
    data = Dataset(spark, data_dir)
    history = EmployeeHistory(new_warehouse(spark))
    history.load_history(data.staged(HR))
    history.apply(data.delivered(HR), data.delivery_name(HR))
    return history.table.read()


def dim_customer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the customer dimension from new sales and return it with each customer's previous segment."""
    data = Dataset(spark, data_dir)
    customers = CustomerDimension(new_warehouse(spark), data.staged(SALES))
    customers.load_history()
    customers.apply(data.delivered(SALES), data.delivery_name(SALES))
    return customers.table.read()


def _publish_first_release(
    spark: SparkSession, data: Dataset
) -> tuple[VersionedWarehouse, dict[str, DataFrame]]:
    """Publish version 1 from the history. Return the warehouse and each feed's history with new rows appended."""
    warehouse = VersionedWarehouse(spark, scratch_folder(spark, "releases"))
    history = data.all_staged()

    def add_new(feed: Feed) -> DataFrame:
        return union_in_file_order(
            history[feed.name],
            materialize(find_new_rows(data.delivered(feed), history[feed.name])),
        )

    _, *tables = run_concurrently(
        spark,
        [partial(warehouse.rebuild, history), *(partial(add_new, f) for f in FEEDS)],
    )
    return warehouse, {feed.name: df for feed, df in zip(FEEDS, tables)}


def warehouse_versioned_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema from history, then from history plus deliveries, and summarize both versions."""
    warehouse, merged_feeds = _publish_first_release(spark, Dataset(spark, data_dir))
    warehouse.rebuild(merged_feeds)
    return warehouse.summary()


def warehouse_retention(
    spark: SparkSession, data_dir: str, keep_versions: int = 1
) -> DataFrame:
    """Publish three versions, abort a fourth, restore the first, expire old versions, and summarize retention."""
    data = Dataset(spark, data_dir)
    warehouse, merged_feeds = _publish_first_release(spark, data)
    warehouse.rebuild(
        data.all_staged() | {SALES.name: merged_feeds[SALES.name]},
        unchanged=[INVENTORY, HR],
    )
    warehouse.rebuild(merged_feeds, unchanged=[SALES])
    with suppress(JobStopped):
        warehouse.rebuild(
            merged_feeds, RunControl(stop_before=lambda table: table.startswith("dim_"))
        )
    warehouse.restore(1)
    expire_versions(warehouse, keep_versions)
    retained = F.isnotnull("row_count").alias("retained")
    return warehouse.summary().select(
        "version", "table_name", retained, "is_current", "row_count", "control_total"
    )


def warehouse_plain_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and build twice, upsert the sales fact, and aggregate each table's plain Parquet copy by month."""
    data = Dataset(spark, data_dir)
    staging = new_staging(spark, plain_parquet=True)
    warehouse = new_warehouse(spark, plain_parquet=True)
    for _ in range(2):
        run_concurrently(
            spark, [partial(staging.write, feed, data.staged(feed)) for feed in FEEDS]
        )
        build_star(staging, warehouse)
    SalesFact(warehouse).apply(data.delivered(SALES), data.delivery_name(SALES))

    def summarize(
        folder: str, name: str, date_col: Column, control_column: str | None
    ) -> DataFrame:
        df = spark.read.parquet(f"{folder}/{name}/current")
        control_total = (
            total(control_column) if control_column else F.lit(None).cast("double")
        )
        by_month = df.groupBy(
            F.lit(name).alias("table_name"), month_floor(date_col).alias("month")
        )
        return by_month.agg(
            F.count("*").alias("row_count"), control_total.alias("control_total")
        )

    date_cols = {True: key_to_date("date_id"), False: F.lit(None).cast("date")}
    staged = [
        summarize(
            staging.folder, f"stg_{f.name}", F.col(f.date_column), f.control_measure
        )
        for f in FEEDS
    ]
    return union_all(
        [
            *staged,
            *(
                summarize(
                    warehouse.folder, t.name, date_cols[t.is_fact], t.control_column
                )
                for t in STAR
            ),
        ]
    )
