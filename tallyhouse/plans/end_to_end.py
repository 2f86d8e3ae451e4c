"""End-to-end pipeline: ingest, star schema and analytics. Each stage reads the previous stage's stored output."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import FEEDS, HeaderMap
from tallyhouse.models.components import DEFAULT_COMPONENTS
from tallyhouse.plans.analytics import AnalyticsSummary, run_pca
from tallyhouse.plans.control import RunControl
from tallyhouse.plans.ingest import ingest_extracts, ingest_workbooks
from tallyhouse.plans.star import build_star
from tallyhouse.runtime import local_frame
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunSummary:
    """The row count of every stored table, and the result of the analytics stage."""

    row_counts: dict[str, int]
    analytics: AnalyticsSummary

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per table with its row count, and one per component with its explained variance ratio."""
        model = self.analytics.model
        tables = [(name, count, None) for name, count in self.row_counts.items()]
        components = [
            (name, None, ratio) for name, ratio in zip(model.names, model.ratios)
        ]
        return local_frame(
            spark,
            tables + components,
            "item string, row_count bigint, explained_variance_ratio double",
        )


def run_from_workbooks(
    workbooks: DataFrame,
    staging: Staging,
    warehouse: Warehouse,
    report_folder: str,
    header_map: HeaderMap | None = None,
    n_components: int = DEFAULT_COMPONENTS,
) -> RunSummary:
    """Rebuild staging, the warehouse and the reports from workbooks. If a stage fails, downstream stages do not run."""
    staged_counts = ingest_workbooks(workbooks, staging, header_map).rows_staged
    return _run_star_and_analytics(
        staged_counts, staging, warehouse, report_folder, n_components, RunControl()
    )


def run_from_extracts(
    extracts: Mapping[str, str],
    staging: Staging,
    warehouse: Warehouse,
    report_folder: str,
    header_map: HeaderMap | None = None,
    n_components: int = DEFAULT_COMPONENTS,
    control: RunControl = RunControl(resume=True),
) -> RunSummary:
    """Refresh staging, the warehouse and the reports from bulk extracts, given as feed name -> path.

    By default the run resumes, skipping outputs that are complete and whose inputs have not changed.
    Rerunning after a stop or a crash finishes the remaining work, and rerunning with a new HR extract rebuilds
    only the outputs that depend on HR.
    """
    staged_counts = ingest_extracts(extracts, staging, header_map, control)
    return _run_star_and_analytics(
        staged_counts, staging, warehouse, report_folder, n_components, control
    )


def _run_star_and_analytics(
    staged_counts: Mapping[str, int],
    staging: Staging,
    warehouse: Warehouse,
    report_folder: str,
    n_components: int,
    control: RunControl,
) -> RunSummary:
    row_counts = {staging.table(feed).name: staged_counts[feed.name] for feed in FEEDS}
    row_counts |= build_star(staging, warehouse, control)
    analytics = run_pca(warehouse, staging, report_folder, n_components, control)
    return RunSummary(
        row_counts | {"features_monthly": analytics.model.n_rows}, analytics
    )
