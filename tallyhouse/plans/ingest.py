"""Ingest jobs that load workbooks or extracts into staging tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed, HeaderMap, resolve_feeds
from tallyhouse.operators.cleanse import deduplicate_rows, normalize_feed
from tallyhouse.plans.control import RunControl
from tallyhouse.runtime import run_concurrently, materialize, materialized
from tallyhouse.sources.extracts import (
    fingerprint,
    read_extract,
    require_extract_exists,
)
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.workbooks import (
    parse_sheets,
    read_workbook_files,
    explode_sheet_cells,
    sheets_to_staging_rows,
    get_unreadable_workbooks,
)


@dataclass(frozen=True)
class IngestSummary:
    """Data row counts per feed before and after deduplication, and the number of unreadable workbooks."""

    rows_read: dict[str, int]
    rows_staged: dict[str, int]
    unreadable_workbooks: int


def scan_workbooks(workbooks: DataFrame | str, staging: Staging) -> DataFrame:
    """Return the workbooks' typed cells without staging them. Unreadable files are listed in the quarantine table.

    Args:
        workbooks: A DataFrame of workbooks, or a folder path or glob pattern.
    """
    if isinstance(workbooks, str):
        workbooks = read_workbook_files(staging.spark, {"unassigned": workbooks})
    sheets = materialize(parse_sheets(workbooks))
    _quarantine_unreadable(sheets, staging)
    return explode_sheet_cells(sheets)


def ingest_workbooks(
    workbooks: DataFrame, staging: Staging, header_map: HeaderMap | None = None
) -> IngestSummary:
    """Overwrite the three staging tables from the workbooks, and list unreadable files in the quarantine table.

    Each workbook is parsed once. The tables preserve file order and unmapped cells.

    Raises:
        FileNotFoundError: A feed has no workbook. Raised before anything is written.
    """
    feeds = resolve_feeds(header_map)
    feed_names = [feed.name for feed in feeds]
    workbooks = workbooks.filter(F.col("feed").isin(feed_names))
    delivered_feeds = {
        row.feed for row in workbooks.select("feed").distinct().collect()
    }
    if missing_feeds := [name for name in feed_names if name not in delivered_feeds]:
        raise FileNotFoundError(
            f"No workbook for feed {', '.join(map(repr, missing_feeds))}"
        )

    def stage_feed(sheets: DataFrame, feed: Feed) -> int:
        return staging.write(
            feed, deduplicate_rows(sheets_to_staging_rows(sheets, feed))
        ).rows_written

    with materialized(parse_sheets(workbooks)) as sheets:
        jobs = [
            partial(_count_data_rows, sheets),
            partial(_quarantine_unreadable, sheets, staging),
        ]
        jobs += [partial(stage_feed, sheets, feed) for feed in feeds]
        read_counts, unreadable_count, *staged_counts = run_concurrently(
            staging.spark, jobs
        )
    return IngestSummary(
        {name: read_counts[name] for name in feed_names},
        dict(zip(feed_names, staged_counts)),
        unreadable_count,
    )


def _quarantine_unreadable(sheets: DataFrame, staging: Staging) -> int:
    return (
        staging.quarantine("workbooks")
        .replace(get_unreadable_workbooks(sheets))
        .rows_written
    )


def _count_data_rows(sheets: DataFrame) -> dict[str, int]:
    return dict(
        sheets.filter("part = 0")
        .groupBy("feed")
        .agg(F.zeroifnull(F.sum("data_rows")))
        .collect()
    )


def ingest_extract(
    path: str, feed: Feed, staging: Staging, control: RunControl = RunControl()
) -> int:
    """Overwrite a feed's staging table with a cleansed Parquet or CSV extract and return the staged row count.

    Raises:
        FileNotFoundError: There is no extract at ``path``.
    """
    spark, table = staging.spark, staging.table(feed)
    require_extract_exists(spark, path, feed)
    parsing_rules = (
        f"headers {sorted(feed.headers.items())}, decimal mark {feed.decimal_mark}"
    )
    input_fingerprint = (
        f"{fingerprint(spark, path)}, {parsing_rules}" if control.resume else None
    )
    if control.should_build(table, input_fingerprint):
        raw = read_extract(spark, path, feed, staging.single_line_csv)
        staging.write(
            feed,
            deduplicate_rows(normalize_feed(raw, feed)),
            built_from=input_fingerprint,
        )
    return table.version().rows_written


def ingest_extracts(
    extracts: Mapping[str, str],
    staging: Staging,
    header_map: HeaderMap | None = None,
    control: RunControl = RunControl(),
) -> dict[str, int]:
    """Stage the extracts of all three feeds, given as feed name -> path. Nothing is written if one is missing."""
    spark = staging.spark
    feeds = resolve_feeds(header_map)
    for feed in feeds:
        require_extract_exists(spark, extracts.get(feed.name), feed)
    jobs = [
        partial(ingest_extract, extracts[feed.name], feed, staging, control)
        for feed in feeds
    ]
    return {
        feed.name: count for feed, count in zip(feeds, run_concurrently(spark, jobs))
    }
