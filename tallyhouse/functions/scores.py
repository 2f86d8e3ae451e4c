"""Customer scores and segment labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# Minimum combined RFM score for each segment, in descending order. Scores range from 3 to 15.
SEGMENT_MIN_SCORES = {"VIP": 12, "Loyal": 9, "Regular": 6, "At Risk": 3}


def quantile_score(
    value: ColumnOrName,
    thresholds: Sequence[Column | float | None],
    low_is_good: bool = False,
) -> Column:
    """Score a value from 1 (worst) to ``len(thresholds) + 1`` based on how many thresholds it strictly exceeds.

    Equal values always get the same score, and nulls score 1.
    """
    value = as_column(value)
    n_exceeded = sum((value > threshold).cast("int") for threshold in thresholds)
    return F.coalesce(
        len(thresholds) + 1 - n_exceeded if low_is_good else n_exceeded + 1, F.lit(1)
    )


def segment_label(score: ColumnOrName) -> Column:
    """Map a combined recency, frequency and monetary (RFM) score to its segment label."""
    score = as_column(score)
    return F.coalesce(
        *[
            F.when(score >= min_score, label)
            for label, min_score in SEGMENT_MIN_SCORES.items()
        ]
    )
