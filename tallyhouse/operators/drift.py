"""Distribution drift between each month's deliveries and the staged history, per measure."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed
from tallyhouse.functions.dates import month_floor
from tallyhouse.operators.cleanse import RECEIVED_AT, union_all
from tallyhouse.runtime import materialize

_MEASURE_KEYS = ["feed", "column_name"]
_MONTH_COLUMN = "received_month"


def _unpivot_measures(df: DataFrame, feed: Feed, month: Column) -> DataFrame:
    unpivoted = df.withColumn(_MONTH_COLUMN, month).unpivot(
        _MONTH_COLUMN, feed.measures, "column_name", "value"
    )
    finite_value = F.when(F.abs("value") < float("inf"), F.col("value"))
    return unpivoted.withColumns({"feed": F.lit(feed.name), "value": finite_value})


def _with_running_counts(
    counts: DataFrame, partition_by: list[str], order_by: str
) -> DataFrame:
    """Add cumulative counts by ``order_by``: exclusive and inclusive for the history, exclusive for the row's month."""
    history_count = F.sum(F.when(F.isnull(_MONTH_COLUMN), F.col("rows")).otherwise(0))
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    return counts.withColumns(
        {
            "history_before": history_count.over(window)
            - history_count.over(window.rangeBetween(0, 0)),
            "history_up_to": history_count.over(window),
            "new_before": F.sum("rows").over(
                Window.partitionBy(*partition_by, _MONTH_COLUMN).orderBy(order_by)
            )
            - F.col("rows"),
        }
    )


def measure_drift(tables: Iterable[tuple[Feed, DataFrame, DataFrame]]) -> DataFrame:
    """Compute drift from the history per measure and arrival month, given (feed, staged rows, incoming rows) tuples.

    ``distance`` is the exact Kolmogorov-Smirnov statistic over the finite values, and ``missing_shift`` is the change in
    the fraction of null or non-finite values. Distinct values are range-partitioned, and each partition's cumulative
    counts are offset by the totals of the preceding partitions, so no task has to hold an entire measure.
    """
    null_month = F.lit(None).cast("date")
    unpivoted = union_all(
        _unpivot_measures(df, feed, month)
        for feed, history, incoming in tables
        for df, month in ((history, null_month), (incoming, month_floor(RECEIVED_AT)))
    )
    counts = unpivoted.groupBy(*_MEASURE_KEYS, _MONTH_COLUMN, "value").agg(
        F.count("*").alias("rows")
    )
    counts = materialize(
        counts.repartitionByRange(*_MEASURE_KEYS, "value").withColumn(
            "range", F.spark_partition_id()
        )
    )
    finite_counts = counts.dropna(subset="value")

    non_null_count = F.sum(F.when(F.isnull("value"), 0).otherwise(F.col("rows")))
    stats = counts.groupBy(*_MEASURE_KEYS, _MONTH_COLUMN).agg(
        non_null_count.alias("values"),
        (1 - non_null_count / F.sum("rows")).alias("missing"),
    )
    history = (
        stats.filter(F.isnull(_MONTH_COLUMN))
        .drop(_MONTH_COLUMN)
        .toDF(*_MEASURE_KEYS, "history_values", "history_missing")
    )
    monthly_stats = (
        stats.dropna(subset=_MONTH_COLUMN)
        .withColumnRenamed("values", "new_values")
        .join(history, _MEASURE_KEYS, "left")
    )
    monthly_stats = materialize(monthly_stats)

    partition_counts = finite_counts.groupBy(
        *_MEASURE_KEYS, _MONTH_COLUMN, "range"
    ).agg(F.sum("rows").alias("rows"))
    offsets = _with_running_counts(partition_counts, _MEASURE_KEYS, "range").join(
        monthly_stats, [*_MEASURE_KEYS, _MONTH_COLUMN]
    )
    offsets = offsets.withColumnsRenamed(
        {"history_before": "history_offset", "new_before": "new_offset"}
    )

    def cdf_difference(new_count_sql: str, history_count_sql: str) -> Column:
        difference_sql = f"try_divide(new_offset + {new_count_sql}, new_values) - try_divide(history_offset + {history_count_sql}, history_values)"
        return F.abs(F.expr(difference_sql))

    # The maximum CDF difference occurs at, or just below, one of the month's own values.
    ks_statistic = F.max(
        F.greatest(
            cdf_difference("new_before", "history_before"),
            cdf_difference("new_before + rows", "history_up_to"),
        )
    )
    distances = (
        _with_running_counts(finite_counts, [*_MEASURE_KEYS, "range"], "value")
        .join(
            offsets.drop("rows", "history_up_to"),
            [*_MEASURE_KEYS, _MONTH_COLUMN, "range"],
        )
        .groupBy(*_MEASURE_KEYS, _MONTH_COLUMN)
        .agg(ks_statistic.alias("distance"))
    )
    missing_shift = (F.col("missing") - F.col("history_missing")).alias("missing_shift")
    drift = monthly_stats.join(distances, [*_MEASURE_KEYS, _MONTH_COLUMN], "left")
    return drift.select(
        *_MEASURE_KEYS,
        _MONTH_COLUMN,
        "new_values",
        "history_values",
        missing_shift,
        "distance",
    )
