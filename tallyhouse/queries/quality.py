"""Data quality queries: data loss during ingestion, staging duplicates, and star schema referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import FEEDS, INVENTORY, SALES
from tallyhouse.operators import drift, prices, quality
from tallyhouse.operators.cleanse import union_all
from tallyhouse.plans.gate import MAX_INVALID_PERCENT, ingest_with_quality_gate
from tallyhouse.plans.star import star_keys
from tallyhouse.queries.locations import new_staging, new_warehouse
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.dataset import Dataset


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return all unparseable extract cells so the sender can correct them."""
    data = Dataset(spark, data_dir)
    quarantine = new_staging(spark).quarantine("cells")
    quarantine.replace(
        union_all(
            quality.find_unparseable_cells(data.raw(feed), feed) for feed in FEEDS
        )
    )
    return quarantine.read()


def ambiguous_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ambiguous strings like '2,375' per measure, with totals as thousands (the default) and as decimals."""
    data = Dataset(spark, data_dir)
    return union_all(
        quality.audit_ambiguous_numbers(data.raw(feed), feed) for feed in FEEDS
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered row counts and amounts per feed and arrival month as staged, duplicate or undated."""
    data = Dataset(spark, data_dir)
    return union_all(
        quality.reconcile_deliveries(data.delivered(feed), feed) for feed in FEEDS
    )


def record_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record IDs in staging and report whether their rows conflict."""
    data = Dataset(spark, data_dir)
    return union_all(
        run_concurrently(
            spark,
            [partial(quality.id_conflicts, data.staged(feed), feed) for feed in FEEDS],
        )
    )


def star_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows whose key is null, unknown, orphaned or causes join fan-out, per foreign key."""
    return quality.key_integrity(star_keys(Dataset(spark, data_dir).all_staged()))


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sold products have a match in inventory, and their share of revenue."""
    data = Dataset(spark, data_dir)
    return quality.product_coverage(data.staged(SALES), data.staged(INVENTORY))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 14 staged measures: completeness, range, exact median and standard deviation."""
    data = Dataset(spark, data_dir)
    return quality.measure_profile((feed, data.staged(feed)) for feed in FEEDS)


def delivery_quality_gate(
    spark: SparkSession, data_dir: str, max_invalid_percent: float = MAX_INVALID_PERCENT
) -> DataFrame:
    """Stage valid deliveries, hold those over the invalid-row threshold, and return each delivery's result."""
    data = Dataset(spark, data_dir)
    return ingest_with_quality_gate(
        [(feed, data.raw(feed)) for feed in FEEDS],
        new_staging(spark),
        max_invalid_percent,
    )


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution drift between delivered values and the staged history, per measure and arrival month."""
    data = Dataset(spark, data_dir)
    return drift.measure_drift(
        (feed, data.staged(feed), data.delivered(feed)) for feed in FEEDS
    )


def price_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's normal price range and write outlier sales to ``quarantine_prices``."""
    sales = Dataset(spark, data_dir).staged(SALES)
    warehouse = new_warehouse(spark)
    ranges = warehouse.store("price_ranges", prices.normal_price_ranges(sales))
    warehouse.table("quarantine_prices").replace(
        prices.find_price_outliers(sales, ranges)
    )
    return ranges
