"""Aggregate the three feeds into monthly features and join them into one table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import HR, INVENTORY, SALES, Feed
from tallyhouse.functions.dates import month_floor
from tallyhouse.functions.keys import foreign_key, product_number
from tallyhouse.functions.sums import total

# Avoids division by zero in the overtime indicator for months without overtime.
OVERTIME_EPSILON = 1e-9


@dataclass(frozen=True)
class Feature(ABC):
    """A per-period metric derived from the sums of two row-level SQL expressions.

    Partial sums can be merged, so the same definition works for both batch and streaming jobs.

    Attributes:
        base: SQL expression added to the denominator for each row with a non-null ``value``.
    """

    name: str
    value: str
    base: str = "1"

    def totals(self) -> tuple[Column, Column]:
        """Return the aggregate expressions that sum ``value`` and ``base``."""
        return total(F.expr(self.value)), F.sum(
            F.expr(f"nvl2({self.value}, {self.base}, 0)")
        )

    @abstractmethod
    def from_totals(self, value_sum: Column, base_sum: Column) -> Column:
        """Compute the feature from the two sums returned by :meth:`totals`."""


class Total(Feature):
    """The sum of the values; 0 if there are none."""

    def from_totals(self, value_sum: Column, base_sum: Column) -> Column:
        return value_sum


class Mean(Feature):
    """The sum of the values divided by the sum of ``base`` (their count by default); null if there are no values."""

    def from_totals(self, value_sum: Column, base_sum: Column) -> Column:
        return F.try_divide(value_sum, base_sum)


class Indicator(Mean):
    """Approximately 1 if the mean is nonzero, and 0 if it is zero. This is a flag, not a proportion."""

    def from_totals(self, value_sum: Column, base_sum: Column) -> Column:
        mean = super().from_totals(value_sum, base_sum)
        return F.try_divide(mean, mean + OVERTIME_EPSILON)


FeatureSet = Mapping[str, Sequence[Feature]]
"""Maps each feed name to its features."""

FEATURES: FeatureSet = {
    SALES.name: (
        Total("sales_amount_total", "sales_amount"),
        Total("sales_qty_total", "quantity"),
        Mean("avg_discount", "discount_percent"),
        Mean("avg_profit_margin", "profit_margin"),
    ),
    HR.name: (
        Mean("perf_score_avg", "performance_score"),
        Mean("hours_worked_avg", "hours_worked"),
        Indicator("overtime_ratio", "overtime_hours"),
        Mean("salary_avg", "salary"),
        Mean("bonus_avg", "bonus"),
    ),
    INVENTORY.name: (
        Mean("inv_stock_avg", "stock_qty"),
        Total("inv_stockouts", "double(stock_qty <= 0)"),
        Mean("inv_reorder_gap_avg", "stock_qty - reorder_level"),
        Mean("unit_cost_avg", "unit_cost"),
        Total("inv_value_total", "total_value"),
    ),
}
FEATURE_FEEDS = (SALES, HR, INVENTORY)

_OVERTIME_SHARE = Mean(
    "overtime_share", "nvl2(hours_worked, overtime_hours, NULL)", base="hours_worked"
)

WITH_OVERTIME_SHARE: FeatureSet = {
    **FEATURES,
    HR.name: tuple(
        _OVERTIME_SHARE if isinstance(feature, Indicator) else feature
        for feature in FEATURES[HR.name]
    ),
}
"""The standard features, with the overtime indicator replaced by overtime as a fraction of hours worked."""


def get_feature_names(*feeds: Feed, features: FeatureSet = FEATURES) -> list[str]:
    """Return the feature column names for the given feeds; all 14 by default."""
    return [
        feature.name
        for feed in feeds or FEATURE_FEEDS
        for feature in features[feed.name]
    ]


def aggregate_monthly(
    df: DataFrame, feed: Feed, *keys: Column, features: FeatureSet = FEATURES
) -> DataFrame:
    """Aggregate a feed's features by ``month`` and any additional ``keys``, excluding rows with a null date."""
    agg_exprs = [
        feature.from_totals(*feature.totals()).alias(feature.name)
        for feature in features[feed.name]
    ]
    dated_df = df.filter(F.isnotnull(feed.date_column))
    return dated_df.groupBy(*keys, month_floor(feed.date_column).alias("month")).agg(
        *agg_exprs
    )


def outer_join_all(
    dfs: Sequence[DataFrame], keys: Sequence[str] = ("month",)
) -> DataFrame:
    """Full outer join aggregated tables on ``keys``. Where a table has no row for a key, its columns are null."""
    return reduce(lambda left, right: left.join(right, list(keys), "full"), dfs)


def with_zero_features(
    monthly_sales: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Add the features of an entirely unavailable feed, defaulting them to 0 for every month with sales."""
    return monthly_sales.withColumns(dict.fromkeys(feature_names, F.lit(0.0)))


def features_monthly(
    sales: DataFrame,
    hr: DataFrame | None,
    inventory: DataFrame | None,
    features: FeatureSet = FEATURES,
) -> DataFrame:
    """Compute features for every month present in any feed. The result is unordered, and empty if there are no sales.

    Pass None for an unavailable feed. An empty table counts as available and yields null features.
    """
    monthly_sales = aggregate_monthly(sales, SALES, features=features)
    other_monthly_dfs = []
    for feed, df in ((HR, hr), (INVENTORY, inventory)):
        if df is None:
            monthly_sales = with_zero_features(
                monthly_sales, get_feature_names(feed, features=features)
            )
        else:
            other_monthly_dfs.append(aggregate_monthly(df, feed, features=features))
    return (
        outer_join_all([monthly_sales, *other_monthly_dfs])
        .filter(sales.exists())
        .select("month", *get_feature_names(features=features))
    )


def product_month_features(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the nine sales and inventory features per ``product_key`` and ``month``.

    Both sides are aggregated on the join keys, so the join needs no additional shuffle and has no key skew.
    """
    sales_agg = aggregate_monthly(
        sales, SALES, foreign_key("product_id").alias("product_key")
    )
    inventory_agg = aggregate_monthly(
        inventory,
        INVENTORY,
        foreign_key(product_number("product_code")).alias("product_key"),
    )
    return outer_join_all([sales_agg, inventory_agg], ["product_key", "month"])


def feature_totals(df: DataFrame) -> DataFrame:
    """Compute the partial aggregates for the 14 features per ``month``. Null dates are grouped under a null month.

    Args:
        df: The three feeds unioned by column name, with a ``feed`` column identifying each row's source.
    """
    agg_exprs = [
        F.count_if(F.col("feed") == feed.name).alias(f"{feed.name}_rows")
        for feed in FEATURE_FEEDS
    ]
    for feed in FEATURE_FEEDS:
        for feature in FEATURES[feed.name]:
            value_sum, base_sum = feature.totals()
            agg_exprs += [
                value_sum.alias(f"{feature.name}_sum"),
                base_sum.alias(f"{feature.name}_base"),
            ]
    business_date = F.coalesce(*[feed.date_column for feed in FEATURE_FEEDS])
    return df.groupBy(month_floor(business_date).alias("month")).agg(*agg_exprs)


def merge_feature_totals(totals: DataFrame) -> DataFrame:
    """Merge :func:`feature_totals` results computed over disjoint sets of rows."""
    return totals.groupBy("month").agg(
        *[F.sum(name).alias(name) for name in totals.columns if name != "month"]
    )


def features_from_totals(totals: DataFrame) -> DataFrame:
    """Build the :func:`features_monthly` table from stored :func:`feature_totals` output."""
    features = [
        F.when(
            F.col(f"{feed.name}_rows") > 0,
            feature.from_totals(
                F.col(f"{feature.name}_sum"), F.col(f"{feature.name}_base")
            ),
        ).alias(feature.name)
        for feed in FEATURE_FEEDS
        for feature in FEATURES[feed.name]
    ]
    return totals.filter(
        F.isnotnull("month") & totals.filter("sales_rows > 0").exists()
    ).select("month", *features)
