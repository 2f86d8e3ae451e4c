"""Sales reports by period, store, product and customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    day_floor,
    elapsed_months,
    is_weekend,
    month_floor,
    month_key,
)
from tallyhouse.functions.keys import UNKNOWN_KEY, UNKNOWN_LABEL, foreign_key
from tallyhouse.functions.periods import (
    MONTHS_BY_SLOT,
    Grain,
    period_code,
    period_label,
)
from tallyhouse.functions.sums import exact_total, total
from tallyhouse.operators.cleanse import union_all
from tallyhouse.operators.dimensions import date_bounds
from tallyhouse.operators.joins import counted_hot_keys, join_lookup
from tallyhouse.operators.ranking import rank_globally, top_n_per_group

_DATED = "sale_date IS NOT NULL"


def explode_store_and_chain() -> Column:
    """Explode each row into two: one with its ``store_key`` and one with a null key for the chain-wide total."""
    return F.explode(F.array("store_key", F.lit(None)))


def calendar_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by month, quarter, year and all time, per store and chain-wide, with exact customer counts.

    A plain rollup with a distinct count would shuffle every sale eight times. Instead, additive measures are
    rolled up from monthly store totals, and each customer is shuffled once per store and year with a month bitmask.
    """
    dated_sales = sales.filter(_DATED).withColumns(
        {"store_key": foreign_key("store_id"), "month": month_key("sale_date")}
    )
    additive_measures = (
        dated_sales.groupBy("store_key", "month")
        .agg(
            F.count("*").alias("sale_rows"),
            F.sum("quantity").alias("units"),
            F.sum("sales_amount").alias("revenue"),
            F.sum(F.when(is_weekend("sale_date"), F.col("sales_amount"))).alias(
                "weekend_revenue"
            ),
        )
        .withColumn("store_key", explode_store_and_chain())
        .withColumn(
            "period",
            F.explode(F.array(*[period_code("month", grain) for grain in Grain])),
        )
    )
    return (
        union_all([additive_measures, _customer_periods(dated_sales)])
        .groupBy("period", "store_key")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.count("customer_id").alias("customers"),
            *[
                total(measure).alias(measure)
                for measure in ("units", "revenue", "weekend_revenue")
            ],
        )
        .withColumn("period", period_label("period"))
    )


def _customer_periods(dated_sales: DataFrame) -> DataFrame:
    """Return one row per customer and ``period`` with a purchase, per store and chain-wide."""
    customer_years = (
        dated_sales.filter("customer_id IS NOT NULL")
        .withColumn("store_key", explode_store_and_chain())
        .groupBy(
            "store_key", "customer_id", period_code("month", Grain.YEAR).alias("year")
        )
        .agg(F.expr("bit_or(shiftleft(1, month % 100))").alias("months"))
    )

    periods = [
        F.expr(
            f"if(months & {sum(1 << month for month in months)} != 0, year + {slot}, NULL)"
        )
        for slot, months in MONTHS_BY_SLOT.items()
    ]
    is_first_year = (
        F.row_number().over(
            Window.partitionBy("store_key", "customer_id").orderBy("year")
        )
        == 1
    )
    return (
        customer_years.withColumn(
            "periods",
            F.array(*periods, F.when(is_first_year, period_code("year", Grain.ALL))),
        )
        .select("store_key", "customer_id", F.explode("periods").alias("period"))
        .filter("period IS NOT NULL")
    )


def category_segment_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate quarterly revenue and profit by product category and customer segment.

    Args:
        products: A stored product dimension with one row per ``product_key``.
        customers: A stored customer dimension.
    """
    dated_sales = sales.filter(_DATED).select(
        F.year("sale_date").alias("year"),
        F.quarter("sale_date").alias("quarter"),
        foreign_key("product_id").alias("product_key"),
        foreign_key("customer_id").alias("customer_key"),
        "sales_amount",
        F.expr("sales_amount * profit_margin / 100").alias("profit"),
    )
    segment_lookup = customers.select("customer_key", "segment_label").fillna(
        UNKNOWN_LABEL
    )

    def get_hot_customer_keys() -> list[int]:
        return [UNKNOWN_KEY, *counted_hot_keys(customers, "customer_key", "frequency")]

    product_totals = (
        join_lookup(
            dated_sales, segment_lookup, "customer_key", "left", get_hot_customer_keys
        )
        .groupBy("year", "quarter", "product_key", "segment_label")
        .agg(
            F.count("*").alias("sale_rows"),
            F.sum("sales_amount").alias("revenue"),
            F.sum("profit").alias("profit"),
        )
    )
    # After aggregation each product has one row per quarter and segment, so this join is not skewed.
    return (
        product_totals.join(
            products.select("product_key", "category_id"), "product_key", "left"
        )
        .groupBy("year", "quarter", "category_id", "segment_label")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            total("revenue").alias("revenue"),
            total("profit").alias("profit"),
        )
    )


def top_products_per_store(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue per store and year, breaking ties by ascending product id."""
    product_totals = (
        sales.filter(f"{_DATED} AND store_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("store_id", F.year("sale_date").alias("year"), "product_id")
        .agg(
            exact_total("sales_amount").alias("revenue"),
            total("quantity").alias("units"),
        )
    )
    order_by = [F.desc("revenue"), F.asc("product_id")]
    top_products = top_n_per_group(
        product_totals, ["store_id", "year"], order_by, count, "sales_rank"
    )
    return top_products.select(
        "store_id", "year", "sales_rank", "product_id", "revenue", "units"
    )


def store_daily_trend(
    sales: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return daily store revenue over the full sales date range, with a rolling total for each of ``window_days``.

    Date gaps are filled by exploding a sequence from each trading day, which avoids a calendar join.
    Window partitions hold one row per day, regardless of a store's sales volume.
    """
    daily = (
        sales.filter(_DATED)
        .groupBy(
            foreign_key("store_id").alias("store_key"),
            day_floor("sale_date").alias("trading_day"),
        )
        .agg(F.count("*").alias("sale_rows"), total("sales_amount").alias("revenue"))
        .withColumn(
            "calendar", date_bounds(sales, "sale_date").select(F.struct("*")).scalar()
        )
    )
    store_window = Window.partitionBy("store_key").orderBy("trading_day")
    start = F.when(
        F.row_number().over(store_window) == 1, F.col("calendar.first_day")
    ).otherwise(F.col("trading_day"))
    end = F.coalesce(
        F.date_sub(F.lead("trading_day").over(store_window), 1),
        F.col("calendar.last_day"),
    )
    is_trading_day = F.col("offset") == 0
    gap_filled = (
        daily.withColumn(
            "offsets",
            F.sequence(
                F.datediff(start, "trading_day"), F.datediff(end, "trading_day")
            ),
        )
        .withColumn("offset", F.explode("offsets"))
        .select(
            "store_key",
            F.date_add("trading_day", "offset").alias("sale_day"),
            F.when(is_trading_day, F.col("sale_rows")).otherwise(0).alias("sale_rows"),
            F.when(is_trading_day, F.col("revenue")).otherwise(0.0).alias("revenue"),
        )
    )
    calendar_window = Window.partitionBy("store_key").orderBy("sale_day")
    rolling_sums = {
        f"revenue_{n}d": F.sum("revenue").over(calendar_window.rowsBetween(1 - n, 0))
        for n in window_days
    }
    return gap_filled.withColumns(rolling_sums)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-purchase month and months since first purchase."""
    customer_months = (
        sales.filter(f"{_DATED} AND customer_id IS NOT NULL")
        .groupBy("customer_id", month_floor("sale_date").alias("month"))
        .agg(F.sum("sales_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    activity = customer_months.groupBy(
        "cohort_month", elapsed_months("cohort_month", "month").alias("months_since")
    ).agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        F.expr("active_customers / cohort_size").alias("retention"),
        "revenue",
    )


def revenue_pareto(sales: DataFrame) -> DataFrame:
    """Rank customers with positive revenue from highest to lowest, with their cumulative share of that revenue."""
    customers = (
        sales.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(exact_total("sales_amount").alias("monetary"))
        .filter("monetary > 0")
    )
    return rank_globally(
        customers,
        [F.desc("monetary"), F.asc("customer_id")],
        "revenue_rank",
        share_of="monetary",
    )
