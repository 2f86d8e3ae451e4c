"""Queries that run the streaming jobs over the backlog of raw data.

Each query splits the backlog into three deliveries. It stops the job after the second, resumes it from its
checkpoint for the third, and returns the output table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.feeds import FEEDS, INVENTORY, SALES, Feed
from tallyhouse.queries.locations import new_staging, new_warehouse
from tallyhouse.runtime import scratch_folder
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import loads, summaries
from tallyhouse.streaming.backfill import Backfill

_RUNS = ((0, 1), (2,))

Job = Callable[..., StreamingQuery]


def _backfill(
    job: Job, backlogs: Mapping[str, DataFrame], target: Staging | Warehouse
) -> None:
    """Run a job over the backlogs with one restart. Multiple inputs are passed as a mapping keyed by name."""
    scratch_dir = scratch_folder(target.spark, "stream")
    backfill = Backfill(backlogs, scratch_dir, deliveries=sum(map(len, _RUNS)))
    job_input = (
        backfill.landings
        if len(backlogs) > 1
        else next(iter(backfill.landings.values()))
    )
    start_query = partial(job, job_input, target, f"{scratch_dir}/checkpoint")
    for deliveries in _RUNS:
        backfill.run(start_query, deliveries)


def _backfill_feed(
    spark: SparkSession, data_dir: str, feed: Feed, job: Job
) -> Warehouse:
    warehouse = new_warehouse(spark)
    _backfill(job, {feed.name: Dataset(spark, data_dir).raw(feed)}, warehouse)
    return warehouse


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all three feeds from workbooks as they arrive and return the staged sales."""
    staging = new_staging(spark)
    _backfill(
        loads.start_workbook_ingest,
        {"workbooks": Dataset(spark, data_dir).workbooks()},
        staging,
    )
    return staging.table(SALES).read().select(*SALES.columns)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales into the fact table, loading each distinct row exactly once."""
    return _backfill_feed(spark, data_dir, SALES, loads.start_fact_sales).read(
        "fact_sales"
    )


def stream_features_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the 14 monthly features from the three streaming feeds."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    _backfill(
        summaries.start_features_monthly,
        {feed.name: dataset.raw(feed) for feed in FEEDS},
        warehouse,
    )
    return warehouse.read("features_monthly")


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customer RFM metrics from the sales stream and publish the segments."""
    return summaries.publish_segments(
        _backfill_feed(spark, data_dir, SALES, summaries.start_customer_totals)
    )


def stream_inventory_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest stock level and status per product and warehouse from out-of-order snapshots."""
    warehouse = _backfill_feed(
        spark, data_dir, INVENTORY, summaries.start_inventory_position
    )
    return warehouse.read("inventory_position").drop("file_order")


def stream_daily_sales_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue per store, with separate totals for rows arriving more than seven days late."""
    return _backfill_feed(spark, data_dir, SALES, summaries.start_daily_sales).read(
        "daily_sales"
    )
