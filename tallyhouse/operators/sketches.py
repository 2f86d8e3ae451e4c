"""Approximate sales metrics computed from bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_floor, month_key
from tallyhouse.functions.keys import foreign_key
from tallyhouse.functions.periods import Grain, period_code, period_label
from tallyhouse.operators.sales import explode_store_and_chain

# A theta sketch keeps the 2^13 smallest hashes (64 KB). It is exact up to that many customers and has about
# 1.1% standard error beyond that. Unlike HyperLogLog, its estimate does not depend on row order.
_SKETCH_BITS = 13


def customer_sketches(sales: DataFrame) -> DataFrame:
    """Count sales to known customers and build a customer id theta sketch per ``store_key`` and ``month`` (yyyymm)."""
    return (
        sales.filter("sale_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy(
            foreign_key("store_id").alias("store_key"),
            month_key("sale_date").alias("month"),
        )
        .agg(
            F.count("*").alias("sale_rows"),
            F.theta_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
        )
    )


def active_customers(
    sketches: DataFrame, grains: Sequence[Grain] = (Grain.MONTH, Grain.YEAR, Grain.ALL)
) -> DataFrame:
    """Estimate distinct customers by period, per store and chain-wide, using only :func:`customer_sketches` output."""
    estimate = F.theta_sketch_estimate(F.theta_union_agg("customers", _SKETCH_BITS))
    return (
        sketches.withColumn("store_key", explode_store_and_chain())
        .withColumn(
            "period",
            F.explode(F.array(*[period_code("month", grain) for grain in grains])),
        )
        .groupBy("period", "store_key")
        .agg(
            F.sum("sale_rows").alias("sale_rows"), estimate.alias("customers_estimate")
        )
        .withColumn("period", period_label("period"))
    )


def monthly_amount_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate sale amount percentiles per month, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        "sales_amount", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    return (
        sales.dropna(subset=["sale_date", "sales_amount"])
        .groupBy(month_floor("sale_date").alias("month"))
        .agg(F.count("*").alias("amounts"), estimates.alias("estimates"))
        .select(
            "month",
            "amounts",
            *[
                F.col("estimates")[index].alias(f"p{p}")
                for index, p in enumerate(percentiles)
            ],
        )
    )
