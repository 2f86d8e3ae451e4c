"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead
summarises large groups as bounded-size histograms. The first pass buckets values by magnitude and finds
the bucket containing the target rank. Each later pass splits that bucket into equal-width buckets until
the values on both sides of the rank are known. Two or three passes are typical and six always suffice,
since a double has 52 bits of precision and each pass resolves 12 of them. Only histograms are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators.joins import join_groups
from tallyhouse.runtime import broadcast_if_local, materialize, settle

IN_TASK_VALUES = 100_000
"""Maximum number of values per group that a single task may sort or hold in memory."""

_BUCKETS_PER_DOUBLING = 256
_BUCKETS_PER_SPLIT = 4096
_SMALLEST_EXPONENT = -1074


class Quantile(NamedTuple):
    """An interpolated quantile (``value``) and the largest data value at or below it (``lower``).

    A data value exceeds ``value`` if and only if it exceeds ``lower``, which has no rounding error.
    """

    value: float | None = None
    lower: float | None = None


def stack_columns(
    rows: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keys``, ``position`` (the index in ``columns``) and a double ``value``."""
    cast_exprs = ", ".join(f"double({quoted(column)})" for column in columns)
    return rows.select(
        *keys, F.posexplode(F.expr(f"array({cast_exprs})")).alias("position", "value")
    )


def _magnitude_bucket() -> Column:
    """Return a log-scale bucket id that is non-decreasing in ``value``. About a million buckets cover all doubles."""
    magnitude = F.rint(
        (F.log2(F.abs("value")) + (1 - _SMALLEST_EXPONENT)) * _BUCKETS_PER_DOUBLING
    )
    return F.coalesce(F.signum("value") * magnitude, F.lit(0.0))


def _histogram(values: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Compute each bucket's ``size`` and range, the count of values ``before`` it, and the next bucket's minimum."""
    bucket_window = Window.partitionBy(*keys).orderBy("low")
    return (
        values.groupBy(*keys, bucket.alias("bucket"))
        .agg(
            F.sum("weight").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "before": F.sum("size").over(
                    bucket_window.rowsBetween(Window.unboundedPreceding, 0)
                )
                - F.col("size"),
                "next_low": F.lead("low").over(bucket_window),
            }
        )
    )


def _select_rank_bucket(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing ``rank``. ``lower`` and ``upper`` are null if its bounds do not determine them."""
    return (
        histogram.withColumn("rank", F.expr("rank - before"))
        .filter("rank >= 0 AND rank < size")
        .selectExpr(
            *map(quoted, keys),
            "percent",
            "fraction",
            "rank",
            "low",
            "high",
            "CASE WHEN rank = 0 OR low = high THEN low WHEN rank = size - 1 THEN high END AS lower",
            "CASE WHEN rank = size - 1 THEN next_low WHEN rank = size - 2 OR low = high THEN high END AS upper",
        )
        .withColumn(
            "found", F.expr("lower IS NOT NULL AND (upper IS NOT NULL OR fraction = 0)")
        )
    )


def _with_ranks(
    groups: DataFrame, size: Column, percentiles: Sequence[int]
) -> DataFrame:
    """Explode each row by ``percent``, adding its position in the group as a zero-based ``rank`` and ``fraction``."""
    return (
        groups.withColumn("last_rank", size.cast("long") - 1)
        .withColumn("percent", F.explode(F.lit(sorted(set(map(int, percentiles))))))
        .selectExpr(
            "*",
            "last_rank * percent div 100 AS rank",
            "last_rank * percent % 100 / 100 AS fraction",
        )
    )


def _neighbours_by_narrowing(
    values: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Find each quantile's ``lower`` and ``upper`` neighbours by histogram refinement, for groups of any size."""
    if "weight" not in values.columns:
        values = values.withColumn("weight", F.lit(1))
    group_size = F.sum("size").over(Window.partitionBy(*keys))
    bounds = settle(
        _select_rank_bucket(
            _with_ranks(
                _histogram(values, keys, _magnitude_bucket()), group_size, percentiles
            ),
            keys,
        )
    )
    materialize_bounds = settle if bounds.isLocal() else materialize

    while not bounds.filter("NOT found").isEmpty():
        pending = broadcast_if_local(bounds).filter("NOT found")
        values_in_range = join_groups(values, pending, keys).filter(
            "value BETWEEN low AND high"
        )
        equal_width_bucket = F.expr(
            f"floor((value - low) / (high - low) * {_BUCKETS_PER_SPLIT})"
        )
        refined_histogram = _histogram(
            values_in_range, [*keys, "percent", "fraction", "rank"], equal_width_bucket
        )
        bounds = materialize_bounds(
            bounds.filter("found").unionByName(
                _select_rank_bucket(refined_histogram, keys)
            )
        )
    return bounds


def _neighbours_by_sorting(
    values: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Find each quantile's neighbours in one pass by sorting. Requires at most :data:`IN_TASK_VALUES` per group."""
    groups = values.groupBy(*keys).agg(
        F.sort_array(F.collect_list("value")).alias("sorted")
    )
    neighbours = {
        "lower": F.expr("get(sorted, int(rank))"),
        "upper": F.expr("get(sorted, int(rank) + 1)"),
    }
    return _with_ranks(groups, F.size("sorted"), percentiles).withColumns(neighbours)


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Compute the ``value`` and ``lower`` of a :class:`Quantile` for each group and ``percent``.

    Args:
        values: Rows with the ``keys``, a double ``value`` and an optional ``weight`` (the value's frequency).
            Null and NaN are ignored, and groups with no other values are omitted from the result.
            Every pass rescans this input, so it should come directly from stored or materialized data.
        percentiles: Integers from 0 to 100, so that rank positions are exact.
        max_group_rows: A guaranteed upper bound on rows per group. If it is small, each group is sorted directly.
    """
    if not all(p in range(101) for p in percentiles):
        raise ValueError(
            f"Percents must be whole numbers from 0 to 100, not {list(percentiles)}"
        )
    can_sort = (
        max_group_rows is not None
        and max_group_rows <= IN_TASK_VALUES
        and "weight" not in values.columns
    )
    find_neighbours = _neighbours_by_sorting if can_sort else _neighbours_by_narrowing
    neighbours = find_neighbours(
        values.filter("value IS NOT NULL AND NOT isnan(value)"), keys, percentiles
    )
    interpolated = "if(fraction = 0 OR lower = upper, lower, lower * (1 - fraction) + upper * fraction)"
    return neighbours.select(
        *keys, "percent", F.expr(interpolated).alias("value"), "lower"
    )


def column_quantiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> dict[str, list[Quantile]]:
    """Compute exact quantiles for each column, sharing the same passes across all columns."""
    result = exact_quantiles(
        stack_columns(rows, columns), ["position"], percentiles, rows.count()
    )
    quantiles = {
        (row.position, row.percent): Quantile(row.value, row.lower)
        for row in result.collect()
    }
    return {
        column: [quantiles.get((position, p), Quantile()) for p in percentiles]
        for position, column in enumerate(columns)
    }


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, or None for a column with no values."""
    return {
        column: median.value
        for column, (median,) in column_quantiles(rows, columns, [50]).items()
    }


def aggregate_with_medians(
    rows: DataFrame,
    keys: Sequence[str],
    medians: dict[str, str],
    *aggs: Column,
    in_task_values: int = IN_TASK_VALUES,
) -> DataFrame:
    """Run ``groupBy(keys).agg(*aggs)`` and add exact ``medians``, given as output name -> input column.

    Group sizes are computed first. Groups of up to ``in_task_values`` rows use Spark's ``median``.
    Larger groups are masked out of that aggregate and use :func:`exact_quantiles` instead.
    """
    large_groups = settle(
        rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > in_task_values)
        .select(*keys)
    )
    if large_groups.isEmpty():
        median_aggs = [
            F.median(nan_to_null(column)).alias(name)
            for name, column in medians.items()
        ]
        return rows.groupBy(*keys).agg(*aggs, *median_aggs)

    large_group_rows = join_groups(
        rows, broadcast_if_local(large_groups), keys, "left_semi"
    )
    quantiles = exact_quantiles(
        stack_columns(large_group_rows, list(medians.values()), keys),
        [*keys, "position"],
        [50],
    )
    flagged = join_groups(
        rows,
        broadcast_if_local(large_groups).withColumn("_crowded", F.lit(True)),
        keys,
        "left",
    )
    small_aggs = [
        F.median(F.when(F.isnull("_crowded"), nan_to_null(column))).alias(name)
        for name, column in medians.items()
    ]
    large_aggs = [
        F.max(F.when(F.col("position") == position, F.col("value"))).alias(f"_{name}")
        for position, name in enumerate(medians)
    ]
    joined = join_groups(
        flagged.groupBy(*keys).agg(*aggs, *small_aggs),
        quantiles.groupBy(*keys).agg(*large_aggs),
        keys,
        "left",
    )
    merged = joined.withColumns(
        {name: F.coalesce(name, f"_{name}") for name in medians}
    )
    return merged.drop(*[f"_{name}" for name in medians])
