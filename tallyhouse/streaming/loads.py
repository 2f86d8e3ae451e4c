"""Streaming jobs that append workbook rows to staging and sales to the fact table."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.feeds import SALES, Feed, HeaderMap, resolve_feeds
from tallyhouse.operators.facts import fact_sales
from tallyhouse.plans.staging_merge import merge_in_file_order
from tallyhouse.runtime import run_concurrently, materialized
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import (
    parse_sheets,
    sheets_to_staging_rows,
    get_unreadable_workbooks,
)
from tallyhouse.streaming.core import MicroBatch, with_deduplication, start
from tallyhouse.streaming.landing import ParquetLandingZone


def start_workbook_ingest(
    landing: ParquetLandingZone,
    staging: Staging,
    checkpoint: str,
    header_map: HeaderMap | None = None,
    only: Collection[str] | None = None,
    then: Callable[[], object] | None = None,
    **options,
) -> StreamingQuery:
    """Load incoming workbooks into staging, skipping rows already staged and quarantining unreadable files.

    Rows are deduplicated against staging itself, so the stream can take over tables loaded by batch jobs.

    Args:
        only: Names of the feeds to stage. Defaults to all three.
        then: Callback invoked after each batch has been staged.
    """
    feeds = [
        feed for feed in resolve_feeds(header_map) if only is None or feed.name in only
    ]
    quarantine = staging.quarantine("workbooks")

    def stage_feed(batch: MicroBatch, sheets: DataFrame, feed: Feed) -> None:
        merge_in_file_order(
            staging.table(feed, by_month=True),
            sheets_to_staging_rows(sheets, feed),
            batch.stream,
            batch.number,
        )

    def write_batch(batch: MicroBatch) -> None:
        with materialized(parse_sheets(batch.rows)) as sheets:
            tasks = [partial(stage_feed, batch, sheets, feed) for feed in feeds]
            run_concurrently(
                staging.spark,
                [
                    *tasks,
                    partial(batch.add_to, quarantine, get_unreadable_workbooks(sheets)),
                ],
            )
        if then:
            then()

    workbooks = landing.workbooks().filter(
        F.col("feed").isin([feed.name for feed in feeds])
    )
    return start(workbooks, checkpoint, write_batch, **options)


def start_fact_sales(
    landing: ParquetLandingZone, warehouse: Warehouse, checkpoint: str, **options
) -> StreamingQuery:
    """Deduplicate incoming sales and append them to ``fact_sales`` exactly once."""
    table = warehouse.table("fact_sales")

    def write_batch(batch: MicroBatch) -> None:
        batch.add_to(table, fact_sales(batch.rows))

    write_deduplicated = with_deduplication(
        write_batch, warehouse, table.name, F.col("sale_date")
    )
    return start(landing.delivered(SALES), checkpoint, write_deduplicated, **options)
