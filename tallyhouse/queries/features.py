"""Monthly and product-month feature tables, before and after imputation and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import HR, INVENTORY, SALES
from tallyhouse.operators import features, matrix, quantiles
from tallyhouse.operators.cleanse import union_all
from tallyhouse.plans.analytics import FEATURES_REPORT
from tallyhouse.queries.locations import new_report_folder
from tallyhouse.runtime import local_frame, materialize, settle
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.reports import write_csv_report


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold, mean discount and mean margin per month."""
    return features.aggregate_monthly(Dataset(spark, data_dir).staged(SALES), SALES)


def monthly_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean performance, hours, salary and bonus, plus the overtime indicator, per month."""
    return features.aggregate_monthly(Dataset(spark, data_dir).staged(HR), HR)


def monthly_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean stock, stockout count, mean gap to the reorder level, mean cost and total value per month."""
    return features.aggregate_monthly(
        Dataset(spark, data_dir).staged(INVENTORY), INVENTORY
    )


def join_months_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the monthly features of the three feeds on month. The result is unordered."""
    return features.features_monthly(**Dataset(spark, data_dir).all_staged())


def features_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14 monthly features before imputation, ordered by month."""
    return join_months_outer(spark, data_dir).orderBy("month")


def features_overtime_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly features with overtime as a share of hours worked instead of the near-constant ratio."""
    staged = Dataset(spark, data_dir).all_staged()
    return features.features_monthly(
        **staged, features=features.WITH_OVERTIME_SHARE
    ).orderBy("month")


def sort_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly sales features in ascending month order."""
    return monthly_sales(spark, data_dir).orderBy("month")


def zero_fill_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly features from sales alone, with the ten HR and inventory features zero-filled."""
    return features.features_monthly(
        Dataset(spark, data_dir).staged(SALES), hr=None, inventory=None
    )


def features_missing_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly features for each ``scenario`` of unavailable feeds.

    A feed whose table does not exist is unavailable in every scenario; a corrupt table fails the query.
    """
    history = Dataset(spark, data_dir).history()
    staged = {SALES.name: history.read(SALES)} | {
        feed.name: history.read_if_present(feed) for feed in (HR, INVENTORY)
    }
    scenarios = {
        "no_hr": ["hr"],
        "no_inventory": ["inventory"],
        "sales_only": ["hr", "inventory"],
    }
    return union_all(
        features.features_monthly(**staged | dict.fromkeys(missing_feeds)).select(
            F.lit(scenario).alias("scenario"), "*"
        )
        for scenario, missing_feeds in scenarios.items()
    )


def monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly features so that a multi-pass fit does not recompute them."""
    return settle(join_months_outer(spark, data_dir))


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the monthly table, which are the PCA input features."""
    monthly_df = join_months_outer(spark, data_dir)
    return monthly_df.select(*matrix.numeric_columns(monthly_df))


def features_imputed(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """The monthly features with gaps filled by column medians. Also writes them as ``features_monthly.csv``."""
    imputed_df = matrix.impute_median(
        monthly_matrix(spark, data_dir),
        features.get_feature_names(),
        "imputed_features",
    )
    path = f"{report_folder or new_report_folder(spark)}/{FEATURES_REPORT}"
    write_csv_report(imputed_df.drop("imputed_features"), path, ["month"])
    return imputed_df


def features_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed monthly features as z-scores."""
    return matrix.standardize(
        monthly_matrix(spark, data_dir), features.get_feature_names()
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of each pair of monthly features over the months where both are non-null."""
    return matrix.pairwise_correlation(
        monthly_matrix(spark, data_dir), features.get_feature_names(), "months"
    )


def product_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales and inventory features per product and month."""
    dataset = Dataset(spark, data_dir)
    return features.product_month_features(
        dataset.staged(SALES), dataset.staged(INVENTORY)
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product-month feature values with column medians."""
    features_df = materialize(product_month_features(spark, data_dir))
    return matrix.impute_median(
        features_df, features.get_feature_names(SALES, INVENTORY)
    )


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median of each measure over all sales."""
    medians = quantiles.column_medians(
        Dataset(spark, data_dir).staged(SALES), SALES.measures
    )
    return local_frame(spark, medians.items(), "column_name string, median double")


def impute_median_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each sale's missing measures with exact column medians."""
    sales_df = Dataset(spark, data_dir).staged(SALES).select(*SALES.columns)
    return matrix.impute_median(sales_df, SALES.measures, "imputed_values")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the five measures of each review."""
    reviews_df = Dataset(spark, data_dir).staged(HR).select("row_no", *HR.measures)
    return matrix.standardize(reviews_df, HR.measures, ignore_rounding=False)


def join_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each review's salary with the global median, which is added to the query plan as a literal."""
    hr_df = Dataset(spark, data_dir).staged(HR)
    median = F.lit(quantiles.column_medians(hr_df, ["salary"])["salary"]).cast("double")
    salaries_df = hr_df.select("row_no", "salary")
    return salaries_df.withColumns(
        {"median_salary": median, "above_median": F.col("salary") - median}
    )
