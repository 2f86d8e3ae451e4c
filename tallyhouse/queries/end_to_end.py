"""Run the end-to-end pipeline: load deliveries into staging, build the star schema and write the reports."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import FEEDS
from tallyhouse.plans.control import JobStopped, RunControl
from tallyhouse.plans.end_to_end import run_from_extracts, run_from_workbooks
from tallyhouse.queries.locations import new_report_folder, new_staging, new_warehouse
from tallyhouse.sources.dataset import Dataset

_INTERRUPTED_TABLES = ("dim_customer", "fact_inventory_snapshot")


def run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from workbooks and return each table's row count and each component's explained variance ratio."""
    workbooks = Dataset(spark, data_dir).workbooks()
    summary = run_from_workbooks(
        workbooks, new_staging(spark), new_warehouse(spark), new_report_folder(spark)
    )
    return summary.to_frame(spark)


def run_all_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery on the extracts: stop with two warehouse tables missing, resume, and return the summary."""
    extract_paths = {
        feed.name: Dataset(spark, data_dir).extract_path(feed) for feed in FEEDS
    }
    locations = new_staging(spark), new_warehouse(spark), new_report_folder(spark)
    interrupt_control = RunControl(
        resume=True, stop_before=lambda table: table in _INTERRUPTED_TABLES
    )
    with suppress(JobStopped):
        run_from_extracts(extract_paths, *locations, control=interrupt_control)
    return run_from_extracts(extract_paths, *locations).to_frame(spark)
