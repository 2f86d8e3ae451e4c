"""Imputation by iterative low-rank reconstruction.

Each iteration replaces a row's missing values with a linear function of its current values. After any
number of iterations they are therefore still a linear function of the row's observed values, shared by
all rows with the same missingness pattern. One pass aggregates the moments of each pattern, the
iterations run on those small matrices, and a second pass applies the resulting functions. Wide tables
can have too many patterns, so they use one pass per iteration instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.models.components import (
    compute_principal_axes,
    require_finite,
    compute_required_medians,
)
from tallyhouse.operators import matrix
from tallyhouse.operators.matrix import (
    MAX_SQL_MATRIX_WIDTH,
    Scaler,
    grouped_moments,
    mean_and_covariance,
    moment_terms,
)
from tallyhouse.runtime import local_frame


def impute_low_rank(
    rows: DataFrame,
    columns: Sequence[str],
    rank: int = 2,
    iterations: int = 10,
    count_column: str = "imputed_values",
) -> DataFrame:
    """Impute each row's missing values from its other columns, starting from the medians.

    The columns are standardized once. Each iteration projects the rows onto the top ``rank`` principal
    components of the current matrix and overwrites the originally missing values with the result.
    Observed values never change, and ``count_column`` holds the number of imputed values per row.
    """
    medians = compute_required_medians(rows, columns)
    if len(columns) > MAX_SQL_MATRIX_WIDTH:
        return _impute_wide(rows, medians, rank, iterations, count_column)
    null_bitmask = sum(
        nan_to_null(quoted(name)).isNull().cast("int") * 2**bit
        for bit, name in enumerate(columns)
    )
    patterns, pattern_moments = grouped_moments(rows, medians, null_bitmask)
    require_finite(columns, pattern_moments.sum(axis=0))

    scaler = Scaler.from_moments(medians, pattern_moments.sum(axis=0))
    missing_mask = (np.array(patterns)[:, None] >> np.arange(len(columns))) % 2 == 1
    weights = (
        _reconstruct(pattern_moments, missing_mask, scaler, rank, iterations)
        * scaler.deviations
    )
    weights[:, 0] += scaler.means

    # Small enough to broadcast: one row per pattern, at most 2^12 rows.
    weights_df = local_frame(
        rows.sparkSession,
        [
            (pattern, *pattern_weights.ravel())
            for pattern, pattern_weights in zip(patterns, weights)
        ],
        "_pattern int, "
        + ", ".join(
            f"_w{term}_{target} double" for term, target in np.ndindex(weights[0].shape)
        ),
    )

    def estimate(target: int) -> Column:
        return F.expr(
            " + ".join(
                f"_x{term} * _w{term}_{target}" for term in range(len(columns) + 1)
            )
        )

    return (
        rows.select("*", null_bitmask.alias("_pattern"), *moment_terms(medians))
        .join(F.broadcast(weights_df), "_pattern", "left")
        .withColumns(
            {
                name: F.coalesce(nan_to_null(quoted(name)), estimate(i))
                for i, name in enumerate(columns)
            }
        )
        .select(*map(quoted, rows.columns), F.bit_count("_pattern").alias(count_column))
    )


def _make_projection_fn(
    scaler: Scaler, projections: Sequence[tuple[np.ndarray, np.ndarray]]
) -> Callable[[pa.Array], np.ndarray]:
    """Build an executor-side function that standardizes rows and imputes them using the (mean, axes) projections."""
    medians = np.fromiter(scaler.medians.values(), float)
    means = scaler.means
    factors = scaler.factors

    def compute_z_scores(rows: pa.Array) -> np.ndarray:
        values = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(means))
        missing_mask = np.isnan(values)
        z = (np.where(missing_mask, medians, values) - means) * factors
        for z_mean, axes in projections:
            z = np.where(missing_mask, z_mean + (z - z_mean) @ axes @ axes.T, z)
        return z

    return compute_z_scores


def _compute_moments(
    values_df: DataFrame, compute_z_scores: Callable[[pa.Array], np.ndarray], width: int
) -> np.ndarray:
    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_moments = np.zeros((width, width))
        for batch in batches:
            terms = np.column_stack([np.ones(len(batch)), compute_z_scores(batch[0])])
            partial_moments += terms.T @ terms
        yield pa.record_batch(
            {"cell": np.arange(partial_moments.size), "value": partial_moments.ravel()}
        )

    moments_df = (
        values_df.mapInArrow(accumulate, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return np.array([value for _, value in sorted(moments_df.collect())]).reshape(
        width, width
    )


def _impute_wide(
    rows: DataFrame,
    medians: Mapping[str, float],
    rank: int,
    iterations: int,
    count_column: str,
) -> DataFrame:
    initial_moments = matrix.moments(rows, medians)
    require_finite(list(medians), initial_moments)
    scaler = Scaler.from_moments(medians, initial_moments)
    projections = []
    observed = {
        name: nan_to_null(F.col(quoted(name)).cast("double")) for name in medians
    }
    values = F.array(*observed.values())
    for _ in range(iterations):
        moments = _compute_moments(
            rows.select(values.alias("values")),
            _make_projection_fn(scaler, projections),
            len(initial_moments),
        )
        z_mean, covariance = mean_and_covariance(moments)
        projections.append((z_mean, compute_principal_axes(covariance, rank)[1]))
    compute_z_scores = _make_projection_fn(scaler, projections)
    means = scaler.means
    std_devs = scaler.deviations

    @F.arrow_udf("array<double>")
    def estimate(batch: pa.Array) -> pa.Array:
        return pa.array(list(compute_z_scores(batch) * std_devs + means))

    imputed = {
        name: F.coalesce(value, F.col("_estimates")[i])
        for i, (name, value) in enumerate(observed.items())
    }
    null_count = {count_column: F.size(F.filter(values, F.isnull))}
    return (
        rows.withColumn("_estimates", estimate(values))
        .withColumns(imputed | null_count)
        .drop("_estimates")
    )


def _reconstruct(
    moments: np.ndarray,
    missing_mask: np.ndarray,
    scaler: Scaler,
    rank: int,
    iterations: int,
) -> np.ndarray:
    """Return one matrix per pattern that maps (1, a row's offsets from the medians) to its final z-scores."""
    row_count = moments[:, 0, 0].sum()
    mean_offsets, _ = mean_and_covariance(moments.sum(axis=0))
    initial_transform = np.vstack(
        [-mean_offsets * scaler.factors, np.diag(scaler.factors)]
    )
    transforms = np.repeat(initial_transform[None], len(moments), axis=0)
    for _ in range(iterations):
        z_mean = np.zeros_like(initial_transform)
        z_mean[0] = np.einsum("pi,pij->j", moments[:, 0], transforms) / row_count
        centred = transforms - z_mean
        covariance = (centred.transpose(0, 2, 1) @ moments @ centred).sum(
            axis=0
        ) / row_count
        _, axes = compute_principal_axes(covariance, rank)
        transforms = np.where(
            missing_mask[:, None, :], z_mean + centred @ axes @ axes.T, transforms
        )
    return transforms
