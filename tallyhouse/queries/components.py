"""Principal component analysis (PCA) of monthly features, product-month features, reviews and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import HR, INVENTORY, SALES
from tallyhouse.models.bootstrap import bootstrap_stability
from tallyhouse.models.components import PrincipalComponentsModel, vector_features
from tallyhouse.models.low_rank import impute_low_rank
from tallyhouse.operators.features import get_feature_names
from tallyhouse.plans import analytics
from tallyhouse.queries.features import monthly_matrix, product_month_features
from tallyhouse.queries.locations import new_report_folder, new_warehouse
from tallyhouse.queries.storage import publish_facts
from tallyhouse.runtime import materialize
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.reports import read_csv_report

_PRODUCT_FEATURES = get_feature_names(SALES, INVENTORY)
_PRODUCT_MONTH_ORDER = ("month", "product_key")


def _fit_monthly_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, PrincipalComponentsModel]:
    monthly_df = monthly_matrix(spark, data_dir)
    return monthly_df, analytics.fit_monthly_components(monthly_df)


def _run_analytics(
    spark: SparkSession, data_dir: str, report_folder: str
) -> PrincipalComponentsModel:
    return analytics.run_pca(
        publish_facts(spark, data_dir),
        Dataset(spark, data_dir).history(),
        report_folder,
    ).model


def run_pca(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Write both fact tables, run the analytics job on them, and return the explained variance of five components."""
    model = _run_analytics(spark, data_dir, report_folder or new_report_folder(spark))
    shape_exprs = (
        f"bigint({model.n_rows}) AS n_rows",
        f"{len(model.scaler.features)} AS n_features",
    )
    return model.variance_table(spark).selectExpr("*", *shape_exprs)


def sink_result_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics job and read back its CSV export of imputed features."""
    folder = new_report_folder(spark)
    feature_schema = ", ".join(
        f"{name} double"
        for name in _run_analytics(spark, data_dir, folder).scaler.features
    )
    return read_csv_report(
        spark, f"{folder}/{analytics.FEATURES_REPORT}", f"month date, {feature_schema}"
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio for each of five components of the monthly features."""
    return _fit_monthly_model(spark, data_dir)[1].variance_table(spark)


def cumulative_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative explained variance over all 14 components, for choosing how many to keep."""
    monthly_df = monthly_matrix(spark, data_dir)
    return PrincipalComponentsModel.fit(
        monthly_df, get_feature_names(), len(get_feature_names()), ignore_rounding=True
    ).variance_table(spark)


def pca_loadings(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """The weight of each monthly feature in five components. Also writes them as ``pca_loadings.csv``."""
    _, model = _fit_monthly_model(spark, data_dir)
    analytics.write_loadings(spark, model, report_folder or new_report_folder(spark))
    return model.loadings_table(spark)


def pca_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight monthly features with the strongest loadings on each component."""
    return _fit_monthly_model(spark, data_dir)[1].top_loadings(spark)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's scores on five components."""
    monthly_df, model = _fit_monthly_model(spark, data_dir)
    return model.scores(monthly_df, "month")


def pca_product_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five components on the product-month features and return one loading per component and feature."""
    features_df = materialize(product_month_features(spark, data_dir))
    return (
        PrincipalComponentsModel.fit(features_df, _PRODUCT_FEATURES)
        .signed(features_df, _PRODUCT_MONTH_ORDER)
        .long_loadings(spark)
    )


def top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight product-month features with the strongest loadings on each component."""
    return PrincipalComponentsModel.fit(
        materialize(product_month_features(spark, data_dir)), _PRODUCT_FEATURES
    ).top_loadings(spark)


def pca_outliers(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the product-months with the largest five-component reconstruction error: likely bad data or unusual activity."""
    features_df = materialize(product_month_features(spark, data_dir))
    return PrincipalComponentsModel.fit(features_df, _PRODUCT_FEATURES).outliers(
        features_df, ["product_key", "month"], count
    )


def pca_bootstrap_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% bootstrap confidence intervals for the product-month components, resampling by product."""
    features_df = materialize(product_month_features(spark, data_dir))
    return bootstrap_stability(
        features_df, _PRODUCT_FEATURES, unit=["product_key"], order=_PRODUCT_MONTH_ORDER
    )


def pca_embeddings(
    spark: SparkSession, data_dir: str, embedding_dim: int = 64
) -> DataFrame:
    """Fit five components on the vectors in ``embeddings.parquet`` and return their explained variance."""
    embeddings_df = vector_features(
        spark.read.parquet(Dataset(spark, data_dir).path("embeddings")),
        "embedding",
        embedding_dim,
    )
    model = PrincipalComponentsModel.fit(embeddings_df, embeddings_df.columns)
    return model.variance_table(spark).selectExpr(
        "*", f"bigint({model.n_rows}) AS n_rows"
    )


def pca_impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each review's missing measures from its other measures using rank-2 reconstruction."""
    return impute_low_rank(
        Dataset(spark, data_dir).staged(HR).select("row_no", *HR.measures), HR.measures
    )


def pca_score_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two components on the review history, save and reload the model, and score the newly delivered reviews."""
    dataset = Dataset(spark, data_dir)
    history_df = dataset.staged(HR)
    model = PrincipalComponentsModel.fit(history_df, HR.measures, count=2).signed(
        history_df, ["row_no"]
    )
    model_df = new_warehouse(spark).store("review_components", model.to_frame(spark))
    return PrincipalComponentsModel.from_frame(model_df).scores(
        dataset.delivered(HR), "row_no", "employee_id"
    )
