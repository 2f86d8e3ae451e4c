"""Customer segmentation by recency, frequency and monetary value (RFM).

Sales are aggregated once into *customer totals*, which can be stored and merged. All later steps use those totals.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import elapsed_days, timestamp_literal
from tallyhouse.functions.keys import UNKNOWN_KEY, UNKNOWN_LABEL
from tallyhouse.functions.scores import quantile_score, segment_label
from tallyhouse.functions.sums import decimal_sum, decimal_sum_value, merge_decimal_sums
from tallyhouse.operators.quantiles import (
    column_quantiles,
    exact_quantiles,
    stack_columns,
)
from tallyhouse.runtime import local_frame, materialize

METRICS = ("recency_days", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score", "segment_score", "segment_label")
QUINTILES = (20, 40, 60, 80)
NEW_CUSTOMER_LABEL = "New"

# By default recency is measured from one day after the last sale.
_ANCHOR_DELAY = timedelta(days=1)

Cuts = Mapping[str, Sequence[Column | float | None]]


def customer_totals(sales: DataFrame, *periods: Column) -> DataFrame:
    """Aggregate sales per customer into ``last_sale``, ``frequency``, ``sale_rows`` and ``amount`` (a decimal sum).

    Sales with a null ``customer_id`` are kept as a group because they count toward the anchor date and revenue.
    """
    return sales.groupBy("customer_id", *periods).agg(
        F.max("sale_date").alias("last_sale"),
        F.count("sale_id").alias("frequency"),
        F.count("*").alias("sale_rows"),
        decimal_sum("sales_amount").alias("amount"),
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge customer totals computed from disjoint sets of sales."""
    return totals.groupBy("customer_id").agg(
        F.max("last_sale").alias("last_sale"),
        F.sum("frequency").alias("frequency"),
        F.sum("sale_rows").alias("sale_rows"),
        merge_decimal_sums("amount").alias("amount"),
    )


def _revenue() -> Column:
    """Return an aggregate expression that sums revenue across customer totals."""
    return decimal_sum_value(merge_decimal_sums("amount"))


def with_metrics(totals: DataFrame, anchor: Column) -> DataFrame:
    """Add ``recency_days`` and ``monetary`` to customer totals."""
    return totals.withColumns(
        {
            "recency_days": elapsed_days("last_sale", anchor),
            "monetary": decimal_sum_value("amount"),
        }
    )


def with_scores(metrics: DataFrame, thresholds: Cuts) -> DataFrame:
    """Add the R, F and M scores, their sum and the segment label."""
    scores = {
        "r_score": quantile_score(
            "recency_days", thresholds["recency_days"], low_is_good=True
        ),
        "f_score": quantile_score("frequency", thresholds["frequency"]),
        "m_score": quantile_score("monetary", thresholds["monetary"]),
    }
    return (
        metrics.withColumns(scores)
        .withColumn("segment_score", F.expr("r_score + f_score + m_score"))
        .withColumn("segment_label", segment_label("segment_score"))
    )


class Segmentation:
    """RFM segmentation of customer totals relative to a single anchor date.

    Args:
        totals: Output of :func:`customer_totals`, stored or materialized because it is read several times.
        anchor: The reporting date. Defaults to one day after the last sale.
    """

    def __init__(self, totals: DataFrame, anchor: date | str | None = None):
        self._revenue, last_sale = totals.agg(_revenue(), F.max("last_sale")).first()
        anchor_ts = (
            timestamp_literal(anchor)
            if anchor
            else timestamp_literal(last_sale) + F.lit(_ANCHOR_DELAY)
        )
        self._all = with_metrics(totals, anchor_ts)
        self.metrics = self._all.filter("customer_id IS NOT NULL")

    @classmethod
    def of_sales(
        cls, sales: DataFrame, anchor: date | str | None = None
    ) -> Segmentation:
        """Build a segmentation from staged sales, scanning them once to compute customer totals."""
        return cls(materialize(customer_totals(sales)), anchor)

    def exact_cuts(self) -> Cuts:
        """Return four thresholds per metric that split customers exactly as the interpolated quintiles do."""
        quintiles = column_quantiles(self.metrics, METRICS, QUINTILES)
        return {
            metric: [quintile.lower for quintile in quintiles[metric]]
            for metric in METRICS
        }

    def approximate_cuts(self, rank_error: float) -> Cuts:
        """Estimate thresholds in one pass, each within ``rank_error`` (a fraction of customers) of its true rank."""
        fractions = [percentile / 100 for percentile in QUINTILES]
        accuracy = math.ceil(1 / rank_error)
        estimates = self.metrics.agg(
            *[F.percentile_approx(metric, fractions, accuracy) for metric in METRICS]
        ).first()
        return {
            metric: thresholds or [None] * len(QUINTILES)
            for metric, thresholds in zip(METRICS, estimates)
        }

    def segments(self, thresholds: Cuts | None = None) -> DataFrame:
        """Return each customer's ``last_sale``, metrics, scores and label, using exact thresholds by default."""
        scored = with_scores(self.metrics, thresholds or self.exact_cuts())
        return scored.select("customer_id", "last_sale", *METRICS, *SCORES)

    def cut_report(self) -> DataFrame:
        """Report each metric's exact quintile thresholds and the number of customers at or below each."""
        quintiles = column_quantiles(self.metrics, METRICS, QUINTILES)
        threshold_stats = [
            F.struct(
                F.lit(metric).alias("metric"),
                F.lit(percentile).alias("percentile"),
                F.lit(quintile.value).cast("double").alias("cut"),
                F.count_if(F.col(metric) <= quintile.lower).alias(
                    "customers_at_or_below"
                ),
            )
            for metric in METRICS
            for percentile, quintile in zip(QUINTILES, quintiles[metric])
        ]
        return self.metrics.agg(F.array(*threshold_stats).alias("lines")).select(
            F.inline("lines")
        )

    def revenue_by_segment(self) -> DataFrame:
        """Aggregate customer count, sale count and revenue by segment.

        Anonymous sales are assigned to the segment of customer key 0, consistent with the fact table.
        """
        thresholds = self.exact_cuts()
        unknown_customer = with_scores(
            self.metrics.filter(F.col("customer_id") == UNKNOWN_KEY), thresholds
        )
        anonymous_label = F.coalesce(
            unknown_customer.select("segment_label").scalar(), F.lit(UNKNOWN_LABEL)
        )
        label = F.when(F.isnull("customer_id"), anonymous_label).otherwise(
            F.col("segment_label")
        )
        segments = (
            with_scores(self._all, thresholds)
            .withColumn("segment_label", label)
            .groupBy("segment_label")
            .agg(
                F.count("customer_id").alias("customers"),
                F.sum("sale_rows").alias("sale_rows"),
                _revenue().alias("revenue"),
            )
        )
        return segments.withColumn(
            "revenue_share", F.try_divide("revenue", F.lit(self._revenue))
        )


def rfm_segmentation(
    sales: DataFrame, anchor: date | str | None = None, rank_error: float | None = None
) -> DataFrame:
    """Score and label every customer.

    Args:
        anchor: The reference date for recency. Defaults to one day after the last sale.
        rank_error: If set, use approximate thresholds with this rank error instead of exact ones.
    """
    segmentation = Segmentation.of_sales(sales, anchor)
    thresholds = (
        segmentation.approximate_cuts(rank_error)
        if rank_error
        else segmentation.exact_cuts()
    )
    return segmentation.segments(thresholds).drop("last_sale")


def yearly_segments(sales: DataFrame) -> DataFrame:
    """Return each customer's ``segment_label`` for every ``year`` with sales, using all sales through that year.

    Sales are read once. Each customer has at most one row per year, so window partitions stay bounded.
    Both broadcast tables (anchors and thresholds) have one row per year.
    """
    yearly = materialize(
        customer_totals(
            sales.filter("sale_date IS NOT NULL"), F.year("sale_date").alias("year")
        )
    )
    year_stats = yearly.groupBy("year").agg(F.max("last_sale"), F.count("*")).collect()
    anchors = local_frame(
        sales.sparkSession,
        [row[:2] for row in year_stats],
        "year int, year_close timestamp_ntz",
    )

    window = Window.partitionBy("customer_id").orderBy("year")
    running_totals = yearly.filter("customer_id IS NOT NULL").select(
        "customer_id",
        F.sequence(
            "year",
            F.lead(F.col("year") - 1, 1, max(year_stats, default=[0])[0]).over(window),
        ).alias("years"),
        F.max("last_sale").over(window).alias("last_sale"),
        F.sum("frequency").over(window).alias("frequency"),
        merge_decimal_sums("amount", over=window).alias("amount"),
    )
    snapshots = running_totals.withColumn("year", F.explode("years")).join(
        F.broadcast(anchors), "year"
    )
    metrics = with_metrics(snapshots, F.col("year_close") + F.lit(_ANCHOR_DELAY))
    metrics = materialize(metrics.select("customer_id", "year", *METRICS))

    max_rows = sum(row[2] for row in year_stats)
    quintiles = exact_quantiles(
        stack_columns(metrics, METRICS, ["year"]),
        ["year", "position"],
        QUINTILES,
        max_rows,
    )
    thresholds = quintiles.groupBy("year").agg(
        *[
            F.sort_array(
                F.collect_list(F.when(F.col("position") == position, F.col("lower")))
            ).alias(f"{metric}_cuts")
            for position, metric in enumerate(METRICS)
        ]
    )
    threshold_cols = {
        metric: [F.get(f"{metric}_cuts", i) for i in range(len(QUINTILES))]
        for metric in METRICS
    }
    return with_scores(
        metrics.join(F.broadcast(thresholds), "year"), threshold_cols
    ).select("customer_id", "year", "segment_label")


def segment_migration(sales: DataFrame) -> DataFrame:
    """Count customers per year and segment transition. New customers start from :data:`NEW_CUSTOMER_LABEL`."""
    prev_label = F.lag("segment_label", 1, NEW_CUSTOMER_LABEL).over(
        Window.partitionBy("customer_id").orderBy("year")
    )
    return (
        yearly_segments(sales)
        .select(
            "year",
            prev_label.alias("from_label"),
            F.col("segment_label").alias("to_label"),
        )
        .groupBy("year", "from_label", "to_label")
        .agg(F.count("*").alias("customers"))
    )
