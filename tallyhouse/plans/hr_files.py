"""Load HR files into the employee dimension. All loaders order rows by file path, then by position in the file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.feeds import HR
from tallyhouse.operators.cleanse import deduplicate_rows
from tallyhouse.operators.dimensions import dim_employee
from tallyhouse.runtime import materialized, scratch_scope
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sources.workbooks import (
    parse_sheets,
    read_workbook_files,
    sheets_to_staging_rows,
    get_unreadable_workbooks,
)
from tallyhouse.streaming.landing import XlsxLandingZone
from tallyhouse.streaming.loads import start_workbook_ingest


def rebuild_employees(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Rebuild ``dim_employee`` from the staged reviews and return the stored table."""
    with scratch_scope():
        return warehouse.store("dim_employee", dim_employee(staging.read(HR)))


def load_export(export: Staging, staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Load cleansed reviews exported by another tool, such as CSV files in ``stg_hr.csv``, without deduplicating."""
    staging.write(HR, export.read(HR))
    return rebuild_employees(staging, warehouse)


def load_workbooks(path: str, staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Batch load HR workbooks from a folder or glob pattern, keeping the first occurrence of duplicate rows."""
    with materialized(
        parse_sheets(read_workbook_files(staging.spark, {HR.name: path}))
    ) as sheets:
        staging.quarantine("workbooks").replace(get_unreadable_workbooks(sheets))
        staging.write(HR, deduplicate_rows(sheets_to_staging_rows(sheets, HR)))
    return rebuild_employees(staging, warehouse)


def start_workbook_stream(
    landing: XlsxLandingZone,
    staging: Staging,
    warehouse: Warehouse,
    checkpoint: str,
    **trigger,
) -> StreamingQuery:
    """Stream HR workbooks from the landing zone. The result matches :func:`load_workbooks` for any arrival order."""
    return start_workbook_ingest(
        landing,
        staging,
        checkpoint,
        only=[HR.name],
        then=lambda: rebuild_employees(staging, warehouse),
        **trigger,
    )
