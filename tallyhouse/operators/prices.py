"""Compute each product's normal price range by iterative outlier removal (sigma clipping).

Sales are first aggregated to counts per product and price. Nearly every product then has few enough distinct
prices to be clipped to convergence in memory within one task. The rest use iterative Spark aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleanse import union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.quantiles import IN_TASK_VALUES
from tallyhouse.runtime import broadcast_if_local, materialize, settle

# Added to the clipping threshold so that rounding error never drops a price exactly on the boundary.
_TOLERANCE = 1e-6

_RANGE_SCHEMA = """
    product_id bigint, kept_rows bigint, dropped_rows bigint, rounds int,
    price_mean double, price_min double, price_max double
"""


def _filter_valid_prices(sales: DataFrame) -> DataFrame:
    return sales.filter("product_id IS NOT NULL AND abs(unit_price) < double('inf')")


def normal_price_ranges(
    sales: DataFrame, num_stddevs: float = 3.0, in_task_values: int = IN_TASK_VALUES
) -> DataFrame:
    """Return each product's price range after clipping until all prices are within ``num_stddevs`` sigma of the mean.

    ``rounds`` counts the iterations that dropped a price.
    """
    if num_stddevs < 1:
        raise ValueError(
            "Clipping at less than one standard deviation could drop every price"
        )
    prices = (
        _filter_valid_prices(sales)
        .groupBy("product_id", F.col("unit_price").alias("price"))
        .agg(F.count("*").alias("rows"))
    )
    prices = materialize(prices)
    large_group_keys = settle(
        prices.groupBy("product_id")
        .count()
        .filter(F.col("count") > in_task_values)
        .drop("count")
    )
    if large_group_keys.isEmpty():
        return _clip_with_numpy(prices, num_stddevs)
    small_groups, large_groups = (
        prices.join(broadcast_if_local(large_group_keys), "product_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _clip_with_numpy(small_groups, num_stddevs).unionByName(
        _clip_distributed(materialize(large_groups), num_stddevs)
    )


def find_price_outliers(sales: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return sales priced outside the stored :func:`normal_price_ranges`, along with the range bounds."""
    joined_df = join_lookup(
        _filter_valid_prices(sales),
        ranges.select("product_id", "price_min", "price_max"),
        "product_id",
    )
    return joined_df.filter("unit_price NOT BETWEEN price_min AND price_max")


def _clip_with_numpy(prices: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip products in vectorized NumPy batches. The caller must check that each has few distinct prices."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            price, counts = (
                field.to_numpy() for field in batch["prices"].flatten().flatten()
            )
            group_sizes = batch["prices"].value_lengths().to_numpy()
            offsets = np.cumsum(group_sizes) - group_sizes
            total_rows = np.add.reduceat(counts, offsets)
            iterations = np.zeros(len(group_sizes), np.int32)
            while True:
                kept_rows = np.add.reduceat(counts, offsets)
                mean = np.add.reduceat(price * counts, offsets) / kept_rows
                abs_deviation = np.abs(price - mean.repeat(group_sizes))
                stddev = np.sqrt(
                    np.add.reduceat(abs_deviation**2 * counts, offsets) / kept_rows
                )
                is_outlier = abs_deviation > (num_stddevs * stddev + _TOLERANCE).repeat(
                    group_sizes
                )
                if not is_outlier.any():
                    break
                num_outliers = np.add.reduceat(is_outlier.astype(np.int64), offsets)
                iterations += num_outliers > 0
                price = price[~is_outlier]
                counts = counts[~is_outlier]
                group_sizes = group_sizes - num_outliers
                offsets = np.cumsum(group_sizes) - group_sizes
            yield pa.record_batch(
                {
                    "product_id": batch["product_id"],
                    "kept_rows": kept_rows,
                    "dropped_rows": total_rows - kept_rows,
                    "rounds": iterations,
                    "price_mean": mean,
                    "price_min": np.minimum.reduceat(price, offsets),
                    "price_max": np.maximum.reduceat(price, offsets),
                }
            )

    price_lists = F.sort_array(F.collect_list(F.struct("price", "rows"))).alias(
        "prices"
    )
    return (
        prices.groupBy("product_id")
        .agg(price_lists)
        .mapInArrow(clip_batches, _RANGE_SCHEMA)
    )


def _clip_distributed(prices: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip products with any number of distinct prices using Spark aggregations.

    The inliers form an interval, so the iteration state is one row per product.
    """
    agg_exprs = [
        F.sum("rows").alias("kept_rows"),
        F.expr("sum(price * rows) / sum(rows)").alias("price_mean"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
    ]

    def filter_prices_in_range(state_df: DataFrame) -> DataFrame:
        return prices.join(state_df, "product_id").filter(
            "price BETWEEN price_min AND price_max"
        )

    converged_dfs = []
    state_df = settle(
        prices.groupBy("product_id").agg(F.sum("rows").alias("all_rows"), *agg_exprs)
    )
    while not state_df.isEmpty():
        stddev = F.expr("sqrt(sum(pow(price - price_mean, 2) * rows) / sum(rows))")
        threshold = (stddev * num_stddevs + _TOLERANCE).alias("reach")
        stats_df = settle(
            filter_prices_in_range(broadcast_if_local(state_df))
            .groupBy(*state_df.columns)
            .agg(threshold)
        )
        has_outliers = F.expr(
            "greatest(price_mean - price_min, price_max - price_mean) > reach"
        )
        converged_dfs.append(
            stats_df.filter(~has_outliers).withColumn(
                "rounds", F.lit(len(converged_dfs))
            )
        )
        unconverged_df = filter_prices_in_range(
            broadcast_if_local(stats_df).filter(has_outliers)
        )
        inliers_df = unconverged_df.filter("abs(price - price_mean) <= reach")
        state_df = settle(inliers_df.groupBy("product_id", "all_rows").agg(*agg_exprs))
    return (
        union_all(converged_dfs)
        .withColumn("dropped_rows", F.expr("all_rows - kept_rows"))
        .drop("all_rows", "reach")
    )
