"""Incrementally merge deliveries into staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleanse import (
    deduplicate_rows,
    position_columns,
    sort_key,
    union_all,
    find_new_rows,
)
from tallyhouse.sources.tables import Table


def merge_delivery(
    table: Table, delivery_df: DataFrame, delivery_id: str, batch_id: int = 0
) -> int:
    """Append the delivered rows that are not already in the table and return the number of rows written.

    Duplicate rows share a date, so only the delivery's month partitions are read. The rows and the delivery
    record are committed atomically, so a rerun is idempotent whether or not the previous run finished.

    Args:
        table: A staging table partitioned by month. It is created on the first delivery.
        delivery_df: Parsed rows. Their dates and ids are scanned before the merge.
        delivery_id: The name recorded for the delivery, or for the stream that ``batch_id`` belongs to.
    """
    if table.has_applied(delivery_id, batch_id):
        return 0
    if table.exists():
        new_df = find_new_rows(
            delivery_df, table.read(table.partitions_of(delivery_df))
        )
    else:
        new_df = deduplicate_rows(delivery_df)
    return table.append(new_df, applied={delivery_id: batch_id}).rows_written


def merge_in_file_order(
    table: Table, delivery_df: DataFrame, delivery_id: str, batch_id: int = 0
) -> None:
    """Like :func:`merge_delivery`, but keep the first duplicate in file order, regardless of arrival order.

    Rows that sort after all existing rows are appended. Otherwise the delivery's month partitions are rewritten.
    """
    if table.exists() and not table.has_applied(delivery_id, batch_id):
        partitions = table.partitions_of(delivery_df)
        position_cols = position_columns(delivery_df)
        existing_df = table.read(partitions)
        min_position = delivery_df.agg(F.min(sort_key(position_cols))).scalar()
        if (
            position_columns(existing_df) == position_cols
            and not existing_df.filter(sort_key(position_cols) > min_position).isEmpty()
        ):
            table.rewrite(
                deduplicate_rows(union_all([existing_df, delivery_df])),
                partitions=partitions,
                applied={delivery_id: batch_id},
            )
    merge_delivery(table, delivery_df, delivery_id, batch_id)


def union_in_file_order(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union staged and new rows so that every new row sorts after the history in file order."""
    dfs = [history_df, new_df]
    if not all("row_no" in df.columns for df in dfs):
        return union_all(df.drop("row_no") for df in dfs)
    # Both inputs may span the full bigint range, so cast to decimal to offset the new rows past it.
    offset_row_no = F.col("row_no").cast("decimal(20, 0)") + F.lit(str(2**64)).cast(
        "decimal(20, 0)"
    )
    return union_all([history_df, new_df.withColumn("row_no", offset_row_no)])
