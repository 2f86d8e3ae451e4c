"""Top-down monthly demand forecast per product, evaluated on a holdout of the latest months.

Product-level sales are too sparse to estimate seasonality, so seasonality and trend are fitted once at
chain level. A product's forecast is the chain forecast times its exponentially smoothed share of chain
units, minus a small offset, because the median of intermittent demand is below its mean. The decay
factor and offset are selected by backtesting on the months just before the holdout.

The final holdout month ends at the latest sale, so it is usually incomplete. Its elapsed fraction cannot
be inferred from earlier rows, so its forecast is scaled by a fixed prior.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sums import exact_total
from tallyhouse.operators.matrix import double_sql
from tallyhouse.runtime import materialize

HORIZON_MONTHS = 3

LAST_MONTH_SHARE = 0.75
"""Median elapsed fraction of the last month, assuming a third of runs are at month end and the rest on a random day."""

# Backtest search grid: monthly decay factors, and downward offsets in multiples of the average units per sale.
# The first value of each is the default when the history is too short to distinguish the candidates.
_DECAYS = (0.9, 0.95, 0.8, 0.65, 0.4)
_TRIMS = (0.0, 0.25, 0.5, 1.0)

# Chain-level model: monthly decay of the sample weights, and ridge penalty on trend and seasonality.
_CHAIN_DECAY = 0.97
_CHAIN_PENALTY = 0.05

_FINITE_UNITS_EXPR = "if(abs(units) < double('inf'), units, 0)"


def forecast_demand(
    sales: DataFrame,
    horizon: int = HORIZON_MONTHS,
    last_month_share: float = LAST_MONTH_SHARE,
) -> DataFrame:
    """Return actual, naive and forecast units in the last ``horizon`` months for each product sold before them.

    The naive forecast repeats the last training month. Holdout sales affect only ``actual_units``.

    Args:
        last_month_share: Fraction of the last month covered by the sales. Pass 1 if that month is complete.
    """
    month_number = (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias(
        "month_no"
    )
    demand = materialize(
        sales.dropna(subset=["product_id", "sale_date"])
        .groupBy("product_id", month_number)
        .agg(exact_total("quantity").alias("units"), F.count("quantity").alias("sales"))
    )
    chain_totals = sorted(
        demand.groupBy("month_no")
        .agg(F.expr(f"sum({_FINITE_UNITS_EXPR})"), F.sum("sales"))
        .collect()
    )
    origin = (chain_totals[-1].month_no if chain_totals else 0) - horizon
    train_totals = [
        (month, units, count)
        for month, units, count in chain_totals
        if month <= origin and units > 0
    ]
    chain_units = {month: units for month, units, _ in train_totals}
    units_per_sale = sum(chain_units.values()) / max(
        sum(count for _, _, count in train_totals), 1
    )

    decay, offset = _backtest(
        demand, chain_units, origin - horizon, horizon, units_per_sale
    )
    *full_month_units, last_month_units = _forecast_chain_units(
        chain_units, origin, horizon
    )
    chain_forecast = F.lit([*full_month_units, last_month_units * last_month_share])
    month = F.col("step") + (origin + 1)
    return (
        _product_shares(demand, chain_units, origin, horizon, [decay])
        .select("*", F.posexplode("actuals").alias("step", "actual_units"))
        .select(
            "product_id",
            F.make_date(
                F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)
            ).alias("month"),
            "actual_units",
            "naive_units",
            F.greatest(
                F.col("shares")[0] * F.get(chain_forecast, "step") - offset, F.lit(0.0)
            ).alias("forecast_units"),
        )
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Compare total absolute error with the naive baseline, per holdout month and overall (null month)."""

    def total_abs_error(column: str) -> Column:
        return F.sum(F.abs(F.col(column) - F.col("actual_units")))

    return forecasts.rollup("month").agg(
        total_abs_error("forecast_units").alias("forecast_error"),
        total_abs_error("naive_units").alias("naive_error"),
        F.try_divide(
            total_abs_error("forecast_units"), total_abs_error("naive_units")
        ).alias("error_ratio"),
    )


def _forecast_chain_units(
    chain_units: Mapping[int, float], origin: int, horizon: int
) -> list[float]:
    """Forecast chain units for the months after ``origin`` using a log-linear trend with monthly seasonality."""
    months = np.array([month for month in chain_units if month <= origin])
    if not len(months):
        return [0.0] * horizon

    def build_design_matrix(month_numbers: np.ndarray) -> np.ndarray:
        years_ahead = np.minimum(month_numbers - months.max(), 12) / 12
        return np.column_stack(
            [np.ones(len(month_numbers)), years_ahead, np.eye(12)[month_numbers % 12]]
        )

    log_units = np.log([chain_units[month] for month in months])
    features = build_design_matrix(months)
    weighted_features = features.T * _CHAIN_DECAY ** (months.max() - months)
    penalty = np.diag([0.0] + [_CHAIN_PENALTY] * (features.shape[1] - 1))
    coefficients = np.linalg.solve(
        weighted_features @ features + penalty, weighted_features @ log_units
    )
    return np.exp(
        build_design_matrix(origin + np.arange(1, horizon + 1)) @ coefficients
    ).tolist()


def _product_shares(
    demand: DataFrame,
    chain_units: Mapping[int, float],
    origin: int,
    horizon: int,
    decays: Sequence[float],
) -> DataFrame:
    """Return smoothed ``shares`` (one per decay) and subsequent ``actuals`` for each product sold up to ``origin``.

    Shares cover only the months since a product's first sale, so new products are not underestimated.
    """
    ages = np.arange(max(origin - min(chain_units, default=origin), 0) + 1)
    chain_by_age = np.array([chain_units.get(origin - age, 0.0) for age in ages])
    share_exprs = []
    for decay in decays:
        product_units_sql = (
            f"sum(if(age >= 0, {_FINITE_UNITS_EXPR} * pow({decay}, age), 0))"
        )
        chain_units_sql = ", ".join(
            map(double_sql, np.cumsum(chain_by_age * decay**ages))
        )
        share_exprs.append(
            f"zeroifnull(try_divide({product_units_sql}, get(array({chain_units_sql}), least(max(age), {ages[-1]}))))"
        )
    actual_exprs = [
        f"sum(if(age = {-step}, units, 0))" for step in range(1, horizon + 1)
    ]
    return (
        demand.withColumn("age", origin - F.col("month_no"))
        .groupBy("product_id")
        .agg(
            F.expr(f"array({', '.join(share_exprs)})").alias("shares"),
            F.expr(f"array({', '.join(actual_exprs)})").alias("actuals"),
            F.expr("sum(if(age = 0, units, 0))").alias("naive_units"),
            F.max("age").alias("oldest"),
        )
        .filter("oldest >= 0")
    )


def _backtest(
    demand: DataFrame,
    chain_units: Mapping[int, float],
    origin: int,
    horizon: int,
    units_per_sale: float,
) -> tuple[float, float]:
    """Grid-search, in a single pass, for the decay and offset with the lowest absolute error after ``origin``."""
    chain_forecast = _forecast_chain_units(chain_units, origin, horizon)
    candidates = list(
        product(range(len(_DECAYS)), [offset * units_per_sale for offset in _TRIMS])
    )
    error_exprs = [
        f"sum(abs(greatest(shares[{decay_index}] * outlook - {double_sql(offset)}, 0) - units))"
        for decay_index, offset in candidates
    ]
    total_errors = (
        _product_shares(demand, chain_units, origin, horizon, _DECAYS)
        .select(
            "shares",
            F.inline(
                F.arrays_zip(
                    F.col("actuals").alias("units"),
                    F.lit(chain_forecast).alias("outlook"),
                )
            ),
        )
        .filter("abs(units) < double('inf')")
        .selectExpr(*error_exprs)
        .first()
    )
    decay_index, offset = candidates[
        np.argmin([error or 0.0 for error in total_errors])
    ]
    return _DECAYS[decay_index], offset
