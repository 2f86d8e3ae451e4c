"""Stock positions, stockouts and cost of goods sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import INVENTORY
from tallyhouse.functions.dates import day_floor, elapsed_months, month_floor
from tallyhouse.functions.keys import product_number
from tallyhouse.functions.sums import exact_total, total
from tallyhouse.operators.cleanse import file_order, latest_per_key, union_all
from tallyhouse.operators.dimensions import date_bounds
from tallyhouse.runtime import materialize

LOCATION_KEYS = ("product_key", "warehouse_key")


def stock_counts(inventory: DataFrame) -> DataFrame:
    """Return snapshots with a non-null product, warehouse, date and quantity, along with their ``file_order``.

    Variants of a product code are normalized to the same key.
    """
    snapshots = inventory.select(
        product_number("product_code").alias("product_key"),
        F.col("warehouse_id").alias("warehouse_key"),
        "snapshot_date",
        *INVENTORY.measures,
        file_order(inventory, INVENTORY).alias("file_order"),
    )
    return snapshots.dropna(subset=[*LOCATION_KEYS, "snapshot_date", "stock_qty"])


def get_latest_stock_counts(snapshots: DataFrame) -> DataFrame:
    """Return the latest :func:`stock_counts` row per product and warehouse, breaking ties by highest ``file_order``."""
    return latest_per_key(snapshots, LOCATION_KEYS, ["snapshot_date", "file_order"])


def with_stock_status(snapshots: DataFrame) -> DataFrame:
    """Add a ``status`` column: 'stockout', 'reorder' or 'ok'."""
    stock_qty = F.col("stock_qty")
    status = (
        F.when(stock_qty <= 0, "stockout")
        .when(stock_qty <= F.col("reorder_level"), "reorder")
        .otherwise("ok")
    )
    return snapshots.withColumn("status", status)


def get_reorder_list(inventory: DataFrame) -> DataFrame:
    """Return products whose latest stock quantity in a warehouse is at or below the reorder level."""
    latest_snapshots = get_latest_stock_counts(
        stock_counts(inventory).drop("unit_cost", "total_value")
    )
    return (
        latest_snapshots.filter("stock_qty <= reorder_level")
        .withColumns(
            {
                "shortfall": F.expr("reorder_level - stock_qty"),
                "is_stockout": F.expr("stock_qty <= 0"),
            }
        )
        .drop("file_order")
    )


def get_month_end_stock(inventory: DataFrame) -> DataFrame:
    """Return monthly closing stock per product and warehouse, from its first snapshot to the dataset's last month.

    Snapshots are first reduced to the latest in each month, so a window partition holds one row per month.
    Each row is then exploded to forward-fill the months without a snapshot.
    """
    snapshots = stock_counts(inventory).drop("reorder_level", "unit_cost")
    snapshots = snapshots.withColumn("month", month_floor("snapshot_date"))
    closing_df = materialize(
        latest_per_key(
            snapshots, [*LOCATION_KEYS, "month"], ["snapshot_date", "file_order"]
        )
    )
    window = Window.partitionBy(*LOCATION_KEYS).orderBy("month")
    span_end = F.coalesce(
        F.lead("month").over(window),
        closing_df.agg(F.add_months(F.max("month"), 1)).scalar(),
    )
    spans_df = closing_df.withColumns(
        {"next_count": span_end, "previous": F.lag("stock_qty").over(window)}
    )
    filled_df = spans_df.withColumn(
        "age",
        F.explode(F.sequence(F.lit(0), elapsed_months("month", "next_count") - 1)),
    )
    month = F.add_months("month", "age")
    opening_stock = F.expr("if(age = 0, previous, stock_qty)")
    return filled_df.select(
        *LOCATION_KEYS,
        month.alias("month"),
        F.col("snapshot_date").alias("counted_at"),
        F.col("stock_qty").alias("closing_stock"),
        F.col("total_value").alias("closing_value"),
        F.datediff(F.last_day(month), "snapshot_date").alias("age_days"),
        (F.col("stock_qty") - opening_stock).alias("stock_change"),
    )


def find_stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive out-of-stock snapshots per product and warehouse, with start, end and length.

    An episode is the set of out-of-stock snapshots that share the same next in-stock snapshot. That snapshot
    is first looked up within each day, which spreads a hot location key across many tasks. Only each day's
    boundary runs, at most two rows, then enter the window partition covering the whole location.
    """
    snapshots = (
        stock_counts(inventory)
        .groupBy(*LOCATION_KEYS, "snapshot_date")
        .agg((F.max_by("stock_qty", "file_order") <= 0).alias("is_out"))
        .withColumn("day", day_floor("snapshot_date"))
    )
    rest_of_day_window = Window.partitionBy(*LOCATION_KEYS, "day").orderBy(
        F.desc("snapshot_date")
    )
    full_day_window = rest_of_day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_stock_at = F.when(~F.col("is_out"), F.col("snapshot_date"))
    runs = (
        snapshots.withColumn(
            "next_stocked", F.min(in_stock_at).over(rest_of_day_window)
        )
        .withColumn("first_stocked", F.min(in_stock_at).over(full_day_window))
        .filter("is_out OR snapshot_date = first_stocked")
        .groupBy(*LOCATION_KEYS, "day", "first_stocked", "next_stocked")
        .agg(
            F.min(F.when(F.col("is_out"), F.col("snapshot_date"))).alias("started_at"),
            F.count_if("is_out").alias("snapshots"),
        )
        # A run between two in-stock snapshots on the same day is complete, so it gets its own window partition.
        .withColumn(
            "complete_run",
            F.expr("if(next_stocked > first_stocked, next_stocked, NULL)"),
        )
    )
    latest_first = [F.desc("day"), F.desc_nulls_first("next_stocked")]
    later_runs_window = Window.partitionBy(*LOCATION_KEYS, "complete_run").orderBy(
        *latest_first
    )
    return (
        runs.withColumn("restocked_at", F.min("next_stocked").over(later_runs_window))
        .filter("snapshots > 0")
        .groupBy(*LOCATION_KEYS, "complete_run", "restocked_at")
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("snapshots").alias("snapshots"),
        )
        .withColumn("days_out", F.datediff("restocked_at", "started_at"))
        .select(*LOCATION_KEYS, "started_at", "restocked_at", "snapshots", "days_out")
    )


def stock_cover_days(
    sales: DataFrame, inventory: DataFrame, days: int = 90
) -> DataFrame:
    """Compute days of stock cover per product, using its sales rate over the last ``days`` days of the sales data."""
    # Use literal date bounds so that both filters are pushed down to the scans.
    end_date = F.date_add(
        F.lit(date_bounds(sales, "sale_date").first().last_day).cast("date"), 1
    )
    start, end = (
        day.cast("timestamp_ntz") for day in (F.date_sub(end_date, days), end_date)
    )
    snapshots = stock_counts(inventory).select(
        *LOCATION_KEYS, "snapshot_date", "file_order", "stock_qty"
    )
    stock = get_latest_stock_counts(
        snapshots.filter(F.col("snapshot_date") < end)
    ).select("product_key", "stock_qty")
    recent_sales = sales.filter(
        F.isnotnull("product_id") & (F.col("sale_date") >= start)
    )
    units_sold = recent_sales.select(
        F.col("product_id").alias("product_key"), "quantity"
    )
    cover_days = F.greatest(
        F.col("stock_on_hand") * days / F.col("units_sold"), F.lit(0.0)
    )
    return (
        union_all([stock, units_sold])
        .groupBy("product_key")
        .agg(
            F.sum("stock_qty").alias("stock_on_hand"),
            exact_total("quantity").alias("units_sold"),
        )
        .withColumn(
            "cover_days",
            F.when(F.expr("stock_on_hand IS NOT NULL AND units_sold > 0"), cover_days),
        )
    )


def gross_profit_at_cost(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute gross profit per product and month, using the latest unit cost recorded at or before each sale.

    This as-of join avoids pairing sales with snapshots. Both are unioned into a timeline with one row per
    product and timestamp, and costs are forward-filled within each day, so a hot product key is partitioned
    by day. Sales before the day's first snapshot use the most recent closing cost from an earlier day.
    """
    daily_costs = _aggregate_daily_costs(_build_sales_cost_timeline(sales, inventory))
    prior_days_window = (
        Window.partitionBy("product_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_costs.withColumn(
            "opening_cost",
            F.last("closing_cost", ignorenulls=True).over(prior_days_window),
        )
        .filter("sale_rows > 0")
        .groupBy("product_id", month_floor("day").alias("month"))
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.sum(F.expr("nvl2(opening_cost, costable_rows, counted_rows)")).alias(
                "costed_rows"
            ),
            total(F.expr("nvl2(opening_cost, revenue, counted_revenue)")).alias(
                "costed_revenue"
            ),
            (total("counted_cost") + total(F.expr("early_units * opening_cost"))).alias(
                "cost_of_goods"
            ),
        )
        .withColumn("gross_profit", F.expr("costed_revenue - cost_of_goods"))
    )


def _build_sales_cost_timeline(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the sale count, totals for costable sales and any recorded unit cost per product and ``moment``."""
    is_costable = F.expr("quantity IS NOT NULL AND sales_amount IS NOT NULL")
    sale_events = sales.select(
        "product_id",
        F.col("sale_date").alias("moment"),
        F.lit(1).alias("sale"),
        F.when(is_costable, F.col("quantity")).alias("units"),
        F.when(is_costable, F.col("sales_amount")).alias("revenue"),
    )
    cost_events = inventory.filter("unit_cost IS NOT NULL").select(
        product_number("product_code").alias("product_id"),
        F.col("snapshot_date").alias("moment"),
        "unit_cost",
        file_order(inventory, INVENTORY).alias("file_order"),
    )
    return (
        union_all([sale_events, cost_events])
        .dropna(subset=["product_id", "moment"])
        .groupBy("product_id", "moment")
        .agg(
            F.count("sale").alias("sale_rows"),
            F.count("units").alias("costable_rows"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.max_by("unit_cost", "file_order").alias("unit_cost"),
        )
    )


def _aggregate_daily_costs(timeline: DataFrame) -> DataFrame:
    """Aggregate sales and costs per product and ``day``.

    The ``counted_*`` columns cover sales costed from a same-day snapshot. ``early_units`` holds the units
    sold before any cost was recorded that day.
    """
    window = (
        Window.partitionBy("product_id", "day")
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn("day", day_floor("moment"))
        .withColumn("cost", F.last("unit_cost", ignorenulls=True).over(window))
        .groupBy("product_id", "day")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("sale_rows", "costable_rows", "revenue")
            ],
            F.expr("sum(nvl2(cost, costable_rows, 0))").alias("counted_rows"),
            F.expr("sum(nvl2(cost, revenue, NULL))").alias("counted_revenue"),
            F.expr("sum(units * cost)").alias("counted_cost"),
            F.expr("sum(nvl2(cost, NULL, units))").alias("early_units"),
            F.max_by("cost", "moment").alias("closing_cost"),
        )
    )
