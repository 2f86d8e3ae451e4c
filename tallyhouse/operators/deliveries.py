"""Split a backlog into consecutive deliveries of similar size for incremental loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Delivery sizes are accurate to within 1 / _QUANTILE_ACCURACY of the backlog size.
_QUANTILE_ACCURACY = 100


def compute_delivery_boundaries(
    df: DataFrame, arrival_column: str, num_deliveries: int
) -> list[int]:
    """Return the inclusive upper bound on the integer ``arrival_column`` for each delivery except the last."""
    quantiles = F.lit([i / num_deliveries for i in range(1, num_deliveries + 1)])
    (boundaries,) = df.agg(
        F.percentile_approx(arrival_column, quantiles, _QUANTILE_ACCURACY)
    ).first()
    return (boundaries or [0] * num_deliveries)[:-1]


def delivery_number(arrival_column: str, boundaries: list[int]) -> Column:
    """Return each row's zero-based delivery index."""
    return sum(
        ((F.col(arrival_column) > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )


def split_deliveries(
    df: DataFrame, name: str, num_deliveries: int = 2, arrival_column: str = "row_no"
) -> dict[str, DataFrame]:
    """Split the backlog ``name`` into DataFrames keyed by delivery name, in arrival order. Each row is in exactly one.

    Delivery names include the boundaries, so a rerun with different boundaries is not treated as already loaded.
    """
    boundaries = compute_delivery_boundaries(df, arrival_column, num_deliveries)
    delivery_index = delivery_number(arrival_column, boundaries)
    return {
        f"{name} cut at {boundaries}, part {i + 1}": df.filter(delivery_index == i)
        for i in range(num_deliveries)
    }
