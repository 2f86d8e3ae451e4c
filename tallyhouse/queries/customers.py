"""Customer queries: RFM metrics, scores and segments, cohorts, clusters and churn."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import SALES
from tallyhouse.models.churn import churn_quality, predict_churn
from tallyhouse.models.clusters import cluster_customers
from tallyhouse.operators import rfm
from tallyhouse.operators.quantiles import column_quantiles
from tallyhouse.operators.sales import cohort_retention, revenue_pareto
from tallyhouse.queries.locations import new_report_folder
from tallyhouse.runtime import local_frame
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.reports import write_csv_report

REPORTING_DATE = datetime(2023, 12, 1)


def _read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).staged(SALES)


def _build_segmentation(spark: SparkSession, data_dir: str) -> rfm.Segmentation:
    return rfm.Segmentation.of_sales(_read_staged_sales(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since the last sale, number of sales and total spend for each customer."""
    return _build_segmentation(spark, data_dir).metrics.select(
        "customer_id", *rfm.METRICS
    )


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four exact quintile thresholds of each RFM metric, one row per metric."""
    thresholds = column_quantiles(
        _build_segmentation(spark, data_dir).metrics, rfm.METRICS, rfm.QUINTILES
    )
    rows = [
        (metric, *[threshold.value for threshold in thresholds[metric]])
        for metric in rfm.METRICS
    ]
    return local_frame(
        spark, rows, "metric string, p20 double, p40 double, p60 double, p80 double"
    )


def rfm_quintile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact scoring thresholds and the number of customers at or below each."""
    return _build_segmentation(spark, data_dir).cut_report()


def quintile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary scores, from 1 to 5."""
    return (
        _build_segmentation(spark, data_dir)
        .segments()
        .select("customer_id", "r_score", "f_score", "m_score")
    )


def segment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's combined RFM score and segment label."""
    return (
        _build_segmentation(spark, data_dir)
        .segments()
        .select("customer_id", "segment_score", "segment_label")
    )


def rfm_segmentation(
    spark: SparkSession, data_dir: str, anchor: datetime | None = None
) -> DataFrame:
    """Return each customer's RFM metrics, scores and segment as of ``anchor`` (default: one day after the last sale)."""
    return rfm.rfm_segmentation(
        _read_staged_sales(spark, data_dir), anchor
    ).withColumnRenamed("segment_score", "segment")


def rfm_segmentation_anchored(
    spark: SparkSession, data_dir: str, anchor: datetime = REPORTING_DATE
) -> DataFrame:
    """Return each customer's RFM metrics, scores and segment as of the given reporting date."""
    return rfm_segmentation(spark, data_dir, anchor)


def rfm_segmentation_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Score exact RFM metrics against approximate quantiles from a single-pass sketch, accurate to ``rank_error``."""
    return rfm.rfm_segmentation(
        _read_staged_sales(spark, data_dir), rank_error=rank_error
    )


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, sale count and revenue of each segment."""
    return _build_segmentation(spark, data_dir).revenue_by_segment()


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year customer transitions between segments."""
    return rfm.segment_migration(_read_staged_sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first-purchase month."""
    return cohort_retention(_read_staged_sales(spark, data_dir))


def customer_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue, with the cumulative share to show revenue concentration."""
    return revenue_pareto(_read_staged_sales(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four clusters, alongside their rule-based segment."""
    segments_df = _build_segmentation(spark, data_dir).segments()
    return cluster_customers(
        segments_df.select("customer_id", *rfm.METRICS, "segment_label")
    )


def customer_churn_model(
    spark: SparkSession, data_dir: str, report_folder: str | None = None
) -> DataFrame:
    """Each customer's probability of not buying in the last 180 days. Writes ``churn_quality.csv``."""
    predictions_df = predict_churn(_read_staged_sales(spark, data_dir))
    folder = report_folder or new_report_folder(spark)
    write_csv_report(
        churn_quality(predictions_df), f"{folder}/churn_quality.csv", ["predictor"]
    )
    return predictions_df
