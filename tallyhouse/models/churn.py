"""Predict customer churn from purchase history and evaluate it with the latest period as a holdout.

Each day, an active customer has some probability of churning permanently, and otherwise some probability of buying.
The distribution of these probabilities across customers is fitted from purchase histories alone. Training needs no
labelled period, so predictions cover the full holdout period even with a short history, and no holdout sales leak into
the model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models import hazard
from tallyhouse.operators.dimensions import date_bounds
from tallyhouse.operators.ranking import rank_globally
from tallyhouse.runtime import materialize

PERIOD_DAYS = 180
TRAINING_CUSTOMERS = 100_000

_HISTORY = ("repeat_days", "active_days", "silent_days")
_PREDICTORS = ("model", "days_since_sale", "constant")


def predict_churn(
    sales: DataFrame,
    period_days: int = PERIOD_DAYS,
    training_customers: int = TRAINING_CUSTOMERS,
) -> DataFrame:
    """Return the ``churned`` label and prediction for each customer who bought before the last ``period_days`` days.

    Args:
        training_customers: Maximum number of customers used to fit the model's few weights, sampled by a hash of
            their id. All customers are scored.
    """
    purchases = sales.dropna(subset=["customer_id", "sale_date"])
    _, last_day = date_bounds(purchases, "sale_date").first()

    # Day 0 is the first day of the holdout period.
    day = F.datediff("sale_date", F.lit(last_day)) + (period_days - 1)
    training_day = F.when(F.col("day") < 0, F.col("day"))
    customers = materialize(
        purchases.select("customer_id", F.least(day, F.lit(0)).alias("day"))
        .distinct()
        .groupBy("customer_id")
        .agg(
            (F.count(training_day) - 1).alias("repeat_days"),
            (F.max(training_day) - F.min(training_day)).alias("active_days"),
            (-1 - F.max(training_day)).alias("silent_days"),
            (F.max("day") < 0).alias("churned"),
        )
        .filter("repeat_days >= 0")
    )
    sample = (
        customers.orderBy(F.xxhash64("customer_id")).limit(training_customers).toArrow()
    )
    weights = hazard.fit(*(sample[name].to_numpy() for name in _HISTORY))

    @F.arrow_udf("double")
    def predict_probability(
        repeat_days: pa.Array, active_days: pa.Array, inactive_days: pa.Array
    ) -> pa.Array:
        return pa.array(
            hazard.predict_no_purchase_probability(
                weights,
                period_days,
                *map(np.asarray, (repeat_days, active_days, inactive_days)),
            )
        )

    probability = F.lit(0.5) if weights is None else predict_probability(*_HISTORY)
    days_since_sale = (F.col("silent_days") + 1).alias("days_since_sale")
    return customers.select(
        "customer_id",
        days_since_sale,
        "churned",
        probability.alias("churn_probability"),
    )


def churn_quality(predictions: DataFrame) -> DataFrame:
    """Evaluate the model against two baselines: ranking by days since the last sale, and the best constant probability.

    ``roc_area`` is the exact ROC AUC, with ties counted as half. The ranking baseline does not produce probabilities,
    so its mean squared error is null.
    """
    label = F.col("churned").cast("double")
    scores = F.posexplode(
        F.array("churn_probability", "days_since_sale", F.lit(0.0))
    ).alias("number", "score")
    score_stats = (
        predictions.select("churned", "churn_probability", scores)
        .groupBy("number", "score")
        .agg(
            F.sum(label).alias("left"),
            F.sum(1 - label).alias("stayed"),
            F.sum((F.col("churn_probability") - label) ** 2).alias("squared_error"),
        )
    )
    # Predictors are ranked consecutively. Each covers all retained customers, so each has an equal share of the total.
    ranked = rank_globally(
        score_stats, [F.col("number"), F.col("score")], "level", share_of="stayed"
    )
    retained_cdf = F.col("cumulative_share") * len(_PREDICTORS) - F.col("number")
    n_churned = F.sum("left")
    n_retained = F.sum("stayed")
    tie_correction = F.try_divide(
        F.sum(F.col("left") * F.col("stayed")), 2 * n_retained
    )
    errors = F.array(
        F.sum("squared_error") / (n_churned + n_retained),
        F.lit(None),
        n_churned * n_retained / (n_churned + n_retained) ** 2,
    )
    return (
        ranked.groupBy("number")
        .agg(
            F.get(F.lit(list(_PREDICTORS)), "number").alias("predictor"),
            (n_churned + n_retained).cast("long").alias("customers"),
            F.try_divide(
                F.sum(F.col("left") * retained_cdf) - tie_correction, n_churned
            ).alias("roc_area"),
            F.get(errors, "number").alias("mean_squared_error"),
        )
        .drop("number")
    )
