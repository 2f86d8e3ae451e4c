"""Read and write queries for Parquet and CSV staging, the warehouse and its SQL interface."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import HR, INVENTORY, SALES, Feed
from tallyhouse.operators import facts
from tallyhouse.queries.locations import new_staging, new_warehouse
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.warehouse import Warehouse

# Use a nonexistent codec to force every Parquet write to fail.
_INVALID_PARQUET_OPTIONS = {"compression": "not-installed"}

_DAILY_TOTALS = """
    SELECT fact_table, date_id,
           make_date(date_id div 10000, date_id div 100 % 100, date_id % 100) AS calendar_date,
           count(*) AS row_count, coalesce(sum(units), 0) AS units, coalesce(sum(amount), 0) AS amount
    FROM (SELECT 'fact_sales' AS fact_table, date_id, quantity AS units, sales_amount AS amount FROM fact_sales
          UNION ALL
          SELECT 'fact_inventory_snapshot', date_id, stock_qty, total_value FROM fact_inventory_snapshot)
    WHERE date_id IS NOT NULL
    GROUP BY fact_table, date_id
"""


def _round_trip_staging(
    spark: SparkSession, data_dir: str, feed: Feed, **options
) -> DataFrame:
    staging = new_staging(spark, **options)
    staging.write(feed, Dataset(spark, data_dir).staged(feed))
    return staging.read(feed)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales history to a Parquet staging table and read it back."""
    return _round_trip_staging(spark, data_dir, SALES)


def staging_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sales history with a forced Parquet write failure and read back the CSV fallback."""
    return _round_trip_staging(
        spark, data_dir, SALES, parquet_options=_INVALID_PARQUET_OPTIONS
    )


def sink_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the HR reviews with a forced Parquet write failure and read them back with their source row numbers."""
    return _round_trip_staging(
        spark, data_dir, HR, parquet_options=_INVALID_PARQUET_OPTIONS
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inventory history the same way the star schema build does."""
    return Dataset(spark, data_dir).history().read(INVENTORY)


def scan_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the inventory history as CSV only and read it back with its column types."""
    staging = new_staging(spark)
    staging.table(INVENTORY).replace(
        Dataset(spark, data_dir).staged(INVENTORY), file_format="csv"
    )
    return staging.read(INVENTORY)


def publish_facts(
    spark: SparkSession, data_dir: str, by_month: bool = False
) -> Warehouse:
    """Create a warehouse and load the sales and inventory fact tables from the staged history."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    fact_dfs = {
        "fact_sales": facts.fact_sales(dataset.staged(SALES)),
        "fact_inventory_snapshot": facts.fact_inventory_snapshot(
            dataset.staged(INVENTORY)
        ),
    }
    open_table = warehouse.monthly_fact if by_month else warehouse.table
    run_concurrently(
        spark, [partial(open_table(name).replace, df) for name, df in fact_dfs.items()]
    )
    return warehouse


def sink_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both fact tables and list the warehouse tables with their versions and stored row counts."""
    return publish_facts(spark, data_dir).catalogue()


def scan_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both fact tables and read back the sales measures with the date key converted to a date."""
    sales_df = facts.with_business_date(
        publish_facts(spark, data_dir).read("fact_sales"), SALES
    )
    return sales_df.select("sale_date", *SALES.measures)


def warehouse_sql_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both fact tables partitioned by month, reopen the warehouse and query daily totals with SQL."""
    return Warehouse(spark, publish_facts(spark, data_dir, by_month=True).folder).sql(
        _DAILY_TOTALS
    )
