"""Global and per-group ranking without shuffling all rows to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sums import total
from tallyhouse.runtime import local_frame, materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies rank limits of up to 1,000 within each task, so large groups are pruned before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def rank_globally(
    df: DataFrame,
    order_by: Sequence[Column],
    rank_col: str,
    share_of: str | None = None,
) -> DataFrame:
    """Number all rows from 1 in ``rank_col``. ``order_by`` must define a total ordering.

    Rows are split into range partitions of similar size. Each partition is ranked independently and offset
    by the totals of the preceding partitions. If ``share_of`` is set, also add ``cumulative_share``: that
    column's running sum divided by its grand total.
    """
    # Range boundaries are sampled, so materialize to give both downstream plans the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    weight = F.col(share_of).cast("double") if share_of else F.lit(1.0)

    # Safe to collect: one row per shuffle partition, regardless of data size.
    partition_totals = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), total(weight)).collect()
    )
    row_offsets = accumulate((count for _, count, _ in partition_totals), initial=0)
    *weight_offsets, grand_total = accumulate(
        (amount for _, _, amount in partition_totals), initial=0.0
    )
    offsets = local_frame(
        df.sparkSession,
        zip(
            (partition_id for partition_id, _, _ in partition_totals),
            row_offsets,
            weight_offsets,
        ),
        "_range int, _rows_before bigint, _weight_before double",
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_cols = [
        (F.col("_rows_before") + F.row_number().over(running_window)).alias(rank_col)
    ]
    if share_of:
        running_total = F.col("_weight_before") + F.sum(weight).over(running_window)
        new_cols.append(
            F.try_divide(running_total, F.lit(grand_total)).alias("cumulative_share")
        )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, *new_cols
    )
