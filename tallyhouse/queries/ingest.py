"""Ingestion queries: read workbooks and extracts, map their headers, and parse numbers and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import FEEDS, HR, INVENTORY, SALES, Feed
from tallyhouse.functions.dates import date_to_key, month_floor
from tallyhouse.models.headers import map_headers_by_history, suggest_header_mappings
from tallyhouse.operators import cleanse, quality
from tallyhouse.plans import ingest as jobs
from tallyhouse.queries.locations import new_staging
from tallyhouse.runtime import local_frame, materialize
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.workbooks import (
    audit_headers,
    parse_sheets,
    sheets_to_staging_rows,
)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all workbooks and profile every mapped column of the three staging tables."""
    staging = new_staging(spark)
    summary = jobs.ingest_workbooks(Dataset(spark, data_dir).workbooks(), staging)
    return cleanse.union_all(
        quality.column_totals(staging.table(feed).read(), feed).select(
            "feed",
            "column_name",
            F.lit(summary.rows_read[feed.name]).cast("long").alias("rows_read"),
            F.col("row_count").alias("rows_staged"),
            "filled_rows",
            "total",
        )
        for feed in FEEDS
    )


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all workbooks and return the job summary: rows read and rows staged per feed."""
    summary = jobs.ingest_workbooks(
        Dataset(spark, data_dir).workbooks(), new_staging(spark)
    )
    rows = [
        (feed, summary.rows_read[feed], staged_count)
        for feed, staged_count in summary.rows_staged.items()
    ]
    return local_frame(spark, rows, "feed string, rows_read bigint, rows_staged bigint")


def _ingest_extract(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    staging = new_staging(spark)
    jobs.ingest_extract(Dataset(spark, data_dir).extract_path(feed), feed, staging)
    return staging.table(feed).read()


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numbers and dates in the sales extract, deduplicate and stage it, and return the staged rows."""
    return _ingest_extract(spark, data_dir, SALES)


def ingest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numbers and dates in the inventory extract, deduplicate and stage it, and return the staged rows."""
    return _ingest_extract(spark, data_dir, INVENTORY)


def ingest_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numbers and dates in the HR extract, deduplicate and stage it, and return the staged rows."""
    return _ingest_extract(spark, data_dir, HR)


def scan_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of each workbook's first sheet with their types. Quarantine unreadable workbooks."""
    return jobs.scan_workbooks(Dataset(spark, data_dir).workbooks(), new_staging(spark))


def workbook_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each workbook is readable, along with its missing columns and unmapped headers."""
    return audit_headers(parse_sheets(Dataset(spark, data_dir).workbooks()), FEEDS)


def header_mapping_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely staging column for each unmapped workbook header."""
    return suggest_header_mappings(
        materialize(parse_sheets(Dataset(spark, data_dir).workbooks()))
    )


def renamed_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map sender-specific headers to staging columns by comparing their values with the staged history."""
    data = Dataset(spark, data_dir)
    return map_headers_by_history(
        materialize(parse_sheets(data.workbooks("renamed_workbooks"))),
        data.all_staged(),
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all workbook rows to their feed's column names, filling missing columns with null and keeping extras."""
    sheets = materialize(parse_sheets(Dataset(spark, data_dir).workbooks()))
    return cleanse.union_all(
        sheets_to_staging_rows(sheets, feed).select(F.lit(feed.name).alias("feed"), "*")
        for feed in FEEDS
    )


def parse_locale_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct string in the extracts' measure columns with its parsed numeric value."""
    data = Dataset(spark, data_dir)
    return quality.profile_numeric_strings((feed, data.raw(feed)) for feed in FEEDS)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five measures of every delivered sale from both numeric and text cells."""
    return cleanse.coerce_numeric(
        Dataset(spark, data_dir).raw(SALES), SALES.measures
    ).select("row_no", *SALES.measures)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed business date of every delivered row, with its date key and month."""
    data = Dataset(spark, data_dir)
    dates = cleanse.union_all(
        data.delivered(feed).select(
            F.lit(feed.name).alias("feed"),
            "row_no",
            F.col(feed.date_column).alias("parsed"),
        )
        for feed in FEEDS
    )
    return dates.withColumns(
        {"date_id": date_to_key("parsed"), "month": month_floor("parsed")}
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged reviews, keeping the first occurrence of each row."""
    return cleanse.deduplicate_rows(Dataset(spark, data_dir).staged(HR))
