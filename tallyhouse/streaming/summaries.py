"""Streaming jobs that maintain summary tables by aggregating each batch and merging in the result."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.feeds import FEEDS, INVENTORY, SALES
from tallyhouse.functions.dates import day_floor, month_key
from tallyhouse.functions.keys import foreign_key
from tallyhouse.functions.sums import total
from tallyhouse.operators.cleanse import RECEIVED_AT, union_all
from tallyhouse.operators.features import (
    feature_totals,
    features_from_totals,
    merge_feature_totals,
)
from tallyhouse.operators.inventory import (
    get_latest_stock_counts,
    stock_counts,
    with_stock_status,
)
from tallyhouse.operators.rfm import Segmentation, customer_totals, merge_totals
from tallyhouse.runtime import materialize, materialized
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.core import MicroBatch, with_deduplication, start
from tallyhouse.streaming.landing import ParquetLandingZone

DAYS_UNTIL_CLOSE = 7
_LIVE_TOTALS_TABLE = "live_customer_totals"

# Stock is counted per warehouse, so positions are bucketed by warehouse and by wide product key ranges.
_POSITION_BUCKET_EXPR = (
    "pmod(xxhash64(warehouse_key, shiftright(product_key, 20)), 256)"
)


def _merge_into(
    table: Table,
    batch: MicroBatch,
    updates_df: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``updates_df`` into the affected partitions of ``table``, unless the batch was already applied."""
    if batch.is_in(table):
        return
    affected_partitions = None
    if table.partition is not None:
        updates_df = materialize(merge(updates_df))
        affected_partitions = table.partitions_of(updates_df)
    merged_df = merge(
        union_all([table.read(affected_partitions), updates_df])
        if table.exists()
        else updates_df
    )
    table.rewrite(merged_df, partitions=affected_partitions, applied=batch.mark)


def start_features_monthly(
    landing_zones: Mapping[str, ParquetLandingZone],
    warehouse: Warehouse,
    checkpoint: str,
    **options,
) -> StreamingQuery:
    """Maintain ``features_monthly`` from the three feeds, given a mapping of feed name to landing zone.

    A late-arriving row updates the month of its business date, regardless of age.
    """
    totals_table = warehouse.table("feature_totals")
    features_table = warehouse.table("features_monthly")

    def write_batch(batch: MicroBatch) -> None:
        _merge_into(
            totals_table, batch, feature_totals(batch.rows), merge_feature_totals
        )
        features_table.replace(features_from_totals(totals_table.read()))

    stream = union_all(
        landing_zones[feed.name].delivered(feed).withColumn("feed", F.lit(feed.name))
        for feed in FEEDS
    )
    write_deduplicated = with_deduplication(
        write_batch,
        warehouse,
        features_table.name,
        F.coalesce(*[feed.date_column for feed in FEEDS]),
    )
    return start(stream, checkpoint, write_deduplicated, **options)


def start_customer_totals(
    landing: ParquetLandingZone, warehouse: Warehouse, checkpoint: str, **options
) -> StreamingQuery:
    """Maintain each customer's last sale, frequency and spend. Read them with :func:`read_live_totals`.

    Each batch appends totals only for the customers it contains, and these deltas are compacted periodically.
    """
    totals_table = warehouse.table(_LIVE_TOTALS_TABLE)

    def write_batch(batch: MicroBatch) -> None:
        batch.add_to(totals_table, customer_totals(batch.rows), compact=merge_totals)

    write_deduplicated = with_deduplication(
        write_batch, warehouse, totals_table.name, F.col("sale_date")
    )
    return start(landing.delivered(SALES), checkpoint, write_deduplicated, **options)


def read_live_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row per customer with the totals as of the stream's latest batch."""
    return merge_totals(warehouse.read(_LIVE_TOTALS_TABLE))


def publish_segments(warehouse: Warehouse) -> DataFrame:
    """Score the live totals using exact cut points, then write and return ``customer_segments``.

    Any sale can shift the cut points and affect every customer's score, so this runs on its own schedule rather
    than per batch. It reads a single snapshot of the totals, so the stream can run concurrently.
    """
    with materialized(read_live_totals(warehouse)) as totals:
        return warehouse.store("customer_segments", Segmentation(totals).segments())


def start_inventory_position(
    landing: ParquetLandingZone, warehouse: Warehouse, checkpoint: str, **options
) -> StreamingQuery:
    """Upsert the latest stock count and ``status`` per product and warehouse into ``inventory_position``.

    Duplicates do not change the latest count, so this stream needs no deduplication state.
    Each batch rewrites only the affected buckets.
    """
    table = warehouse.table("inventory_position", bucket=F.expr(_POSITION_BUCKET_EXPR))

    def write_batch(batch: MicroBatch) -> None:
        _merge_into(
            table,
            batch,
            stock_counts(batch.rows),
            lambda counts: with_stock_status(get_latest_stock_counts(counts)),
        )

    return start(landing.delivered(INVENTORY), checkpoint, write_batch, **options)


def start_daily_sales(
    landing: ParquetLandingZone,
    warehouse: Warehouse,
    checkpoint: str,
    days_until_close: int = DAYS_UNTIL_CLOSE,
    **options,
) -> StreamingQuery:
    """Maintain ``daily_sales`` per store, with separate totals for rows more than ``days_until_close`` days late.

    Lateness depends only on a row's sale and received dates, so no late rows are dropped and results are independent
    of batch boundaries. Each batch rewrites only the affected month partitions.
    """
    table = warehouse.table("daily_sales", month=month_key("sale_day"))
    is_late = F.datediff(RECEIVED_AT, "sale_date") > days_until_close

    def merge_daily_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("sale_day", "store_key").agg(
            F.sum("on_time_rows").alias("on_time_rows"),
            total("on_time_revenue").alias("on_time_revenue"),
            F.sum("late_rows").alias("late_rows"),
            total("late_revenue").alias("late_revenue"),
        )

    def write_batch(batch: MicroBatch) -> None:
        updates_df = batch.rows.filter("sale_date IS NOT NULL").select(
            day_floor("sale_date").alias("sale_day"),
            foreign_key("store_id").alias("store_key"),
            (~is_late).cast("long").alias("on_time_rows"),
            F.when(~is_late, F.col("sales_amount")).alias("on_time_revenue"),
            is_late.cast("long").alias("late_rows"),
            F.when(is_late, F.col("sales_amount")).alias("late_revenue"),
        )
        _merge_into(table, batch, updates_df, merge_daily_totals)

    write_deduplicated = with_deduplication(
        write_batch, warehouse, table.name, F.col("sale_date")
    )
    return start(landing.delivered(SALES), checkpoint, write_deduplicated, **options)
