"""Analytics job: build monthly features from all three feeds, run PCA and write the reports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import HR, INVENTORY, SALES
from tallyhouse.models.components import DEFAULT_COMPONENTS, PrincipalComponentsModel
from tallyhouse.operators.facts import with_business_date
from tallyhouse.operators.features import FEATURES, FeatureSet, features_monthly
from tallyhouse.operators.matrix import fill_missing, numeric_columns
from tallyhouse.plans.control import RunControl, compute_fingerprint
from tallyhouse.runtime import run_concurrently, settle
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.reports import format_markdown_table, write_csv_report
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

# File names within the report folder.
FEATURES_REPORT = "features_monthly.csv"
VARIANCE_REPORT = "pca_explained_variance.csv"
LOADINGS_REPORT = "pca_loadings.csv"
TOP_LOADINGS_REPORT = "pca_top_loadings.csv"
SUMMARY_REPORT = "pca_summary.md"
REPORTS = (
    FEATURES_REPORT,
    VARIANCE_REPORT,
    LOADINGS_REPORT,
    TOP_LOADINGS_REPORT,
    SUMMARY_REPORT,
)


@dataclass(frozen=True)
class AnalyticsSummary:
    """The fitted model and the paths of its reports."""

    model: PrincipalComponentsModel
    report_paths: list[str]


def build_monthly_features(
    warehouse: Warehouse, staging: Staging, feature_set: FeatureSet = FEATURES
) -> DataFrame:
    """Build monthly features from both fact tables and from staged HR data, which has no fact table.

    A missing inventory fact or HR table is treated as an unavailable feed. Any other error propagates.
    """
    sales = with_business_date(warehouse.read("fact_sales"), SALES)
    snapshots = warehouse.read_if_present("fact_inventory_snapshot")
    inventory = None if snapshots is None else with_business_date(snapshots, INVENTORY)
    return features_monthly(sales, staging.read_if_present(HR), inventory, feature_set)


def fit_monthly_components(
    features: DataFrame, n_components: int = DEFAULT_COMPONENTS
) -> PrincipalComponentsModel:
    """Fit PCA on all numeric columns of a materialized monthly table and normalize the component signs."""
    month_count = features.count()
    if not month_count:
        raise ValueError("There are no monthly features: the warehouse holds no sales")
    feature_cols = numeric_columns(features)
    min_months = max(min(n_components, len(feature_cols)), 2)
    if month_count < min_months:
        raise ValueError(
            f"The component analysis needs at least {min_months} months, but there are {month_count}"
        )
    return PrincipalComponentsModel.fit(
        features, feature_cols, n_components, ignore_rounding=True
    ).signed(features, ["month"])


def run_pca(
    warehouse: Warehouse,
    staging: Staging,
    report_folder: str,
    n_components: int = DEFAULT_COMPONENTS,
    control: RunControl = RunControl(),
    feature_set: FeatureSet = FEATURES,
) -> AnalyticsSummary:
    """Build the monthly features, fit the PCA model and overwrite the reports.

    The features before imputation and the fitted model are saved as tables alongside the reports. The model
    is published last, so it also marks the reports as complete.

    Args:
        n_components: Number of components to keep, capped at the number of features.
        feature_set: The features to build. They can use the measures of each feed.
    """
    spark = warehouse.spark
    features_table, model_table = (
        Table(spark, f"{report_folder}/tables/{name}") for name in ("features", "model")
    )
    facts = warehouse.table("fact_sales"), warehouse.table("fact_inventory_snapshot")
    source_fingerprint = compute_fingerprint(*facts, staging.table(HR))
    input_fingerprint = (
        source_fingerprint
        and f"{source_fingerprint} {n_components} components of {dict(feature_set)}"
    )
    paths = [f"{report_folder}/{name}" for name in REPORTS]
    if control.should_build(model_table, input_fingerprint) or not all(
        map(HadoopFileSystem(spark).exists, paths)
    ):
        features_table.replace(build_monthly_features(warehouse, staging, feature_set))
        features = settle(features_table.read())
        model = fit_monthly_components(features, n_components)
        write_reports(features, model, report_folder)
        model_table.replace(model.to_frame(spark), built_from=input_fingerprint)
    else:
        model = PrincipalComponentsModel.from_frame(model_table.read())
    return AnalyticsSummary(model, paths)


def write_reports(
    features: DataFrame, model: PrincipalComponentsModel, folder: str
) -> None:
    """Write the imputed but unscaled features, the variance table, the loadings, the top loadings and a summary."""
    spark = features.sparkSession
    component_number = F.substr("component", F.lit(3)).cast("int")
    reports = {
        FEATURES_REPORT: (fill_missing(features, model.scaler.medians), ["month"]),
        VARIANCE_REPORT: (model.variance_table(spark), [component_number]),
        TOP_LOADINGS_REPORT: (
            model.top_loadings(spark),
            [component_number, "loading_rank"],
        ),
    }
    writers = [
        partial(write_csv_report, df, f"{folder}/{name}", order_by)
        for name, (df, order_by) in reports.items()
    ]
    writers += [
        partial(write, spark, model, folder)
        for write in (write_loadings, _write_summary)
    ]
    run_concurrently(spark, writers)


def write_loadings(
    spark: SparkSession, model: PrincipalComponentsModel, folder: str
) -> str:
    """Write the loadings in the model's feature order and return the file path."""
    feature_order = F.array_position(F.lit(model.scaler.features), F.col("feature"))
    return write_csv_report(
        model.loadings_table(spark), f"{folder}/{LOADINGS_REPORT}", [feature_order]
    )


def _write_summary(
    spark: SparkSession, model: PrincipalComponentsModel, folder: str
) -> None:
    variance = model.variance_table(spark)
    top_loadings = sorted(model.top_loadings(spark).collect())
    sections = [
        "# Principal components of the monthly features",
        f"{model.n_rows} months, {len(model.scaler.features)} features.",
        "## Explained variance",
        format_markdown_table(variance.columns, variance.collect()),
        "## Largest absolute loadings",
    ]
    for name in model.names:
        loading_rows = [
            (row.feature, row.abs_loading)
            for row in top_loadings
            if row.component == name
        ]
        sections += [
            f"### {name}",
            format_markdown_table(["feature", "abs_loading"], loading_rows),
        ]
    HadoopFileSystem(spark).write_text(
        f"{folder}/{SUMMARY_REPORT}", "\n\n".join(sections) + "\n"
    )
