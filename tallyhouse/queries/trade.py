"""Sales, inventory and workforce reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import HR, INVENTORY, SALES
from tallyhouse.models.demand import forecast_demand, forecast_quality
from tallyhouse.operators import dimensions, inventory, sales, sketches, workforce
from tallyhouse.queries.locations import new_report_folder, new_warehouse
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.reports import write_csv_report


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and exact customer counts by month, quarter, year and all time, per store and overall."""
    return sales.calendar_rollup(Dataset(spark, data_dir).staged(SALES))


def category_segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly revenue and profit by product category and customer segment."""
    dataset = Dataset(spark, data_dir)
    sales_df = dataset.staged(SALES)
    products_df = dimensions.dim_product_current(sales_df, dataset.staged(INVENTORY))
    return sales.category_segment_sales(
        sales_df, products_df, dimensions.dim_customer(sales_df)
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each store and year."""
    return sales.top_products_per_store(Dataset(spark, data_dir).staged(SALES))


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per store, with trailing 7-day and 28-day totals."""
    return sales.store_daily_trend(Dataset(spark, data_dir).staged(SALES))


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and period by merging stored monthly sketches."""
    monthly_sketches_df = sketches.customer_sketches(
        Dataset(spark, data_dir).staged(SALES)
    )
    return sketches.active_customers(
        new_warehouse(spark).store("customer_sketches", monthly_sketches_df)
    )


def monthly_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of the sales amount per month."""
    return sketches.monthly_amount_quantiles(Dataset(spark, data_dir).staged(SALES))


def product_demand_forecast(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Each product's units in the last three months, forecast from earlier ones. Writes ``forecast_quality.csv``."""
    forecast_df = new_warehouse(spark).store(
        "demand_forecast", forecast_demand(Dataset(spark, data_dir).staged(SALES))
    )
    output_dir = report_folder or new_report_folder(spark)
    write_csv_report(
        forecast_quality(forecast_df), f"{output_dir}/forecast_quality.csv", ["month"]
    )
    return forecast_df


def sales_cost_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross profit per product and month, using the unit cost as of each sale."""
    dataset = Dataset(spark, data_dir)
    return inventory.gross_profit_at_cost(
        dataset.staged(SALES), dataset.staged(INVENTORY)
    )


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose latest stock count in a warehouse is at or below the reorder level."""
    return inventory.get_reorder_list(Dataset(spark, data_dir).staged(INVENTORY))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and duration of each stockout per product and warehouse."""
    return inventory.find_stockout_episodes(Dataset(spark, data_dir).staged(INVENTORY))


def stock_cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per product from the sales rate over the last 90 days."""
    dataset = Dataset(spark, data_dir)
    return inventory.stock_cover_days(dataset.staged(SALES), dataset.staged(INVENTORY))


def fact_inventory_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return closing stock per product, warehouse and month, forward-filled between snapshots."""
    closing_stock_df = inventory.get_month_end_stock(
        Dataset(spark, data_dir).staged(INVENTORY)
    )
    return new_warehouse(spark).store("fact_inventory_month_end", closing_stock_df)


def department_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate workforce metrics per department and month, with total overtime as a share of total hours worked."""
    return workforce.department_monthly(Dataset(spark, data_dir).staged(HR))
