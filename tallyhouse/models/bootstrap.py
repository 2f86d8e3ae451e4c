"""Estimate the stability of principal components with a Poisson bootstrap.

A single aggregation computes the moments of each sampling unit. In every resample, each unit gets a Poisson weight
derived from a hash of its key. Tasks sum the weighted moments, so hundreds of resamples need no additional pass over
the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.components import (
    DEFAULT_COMPONENTS,
    PrincipalComponentsModel,
    compute_required_medians,
)
from tallyhouse.operators.matrix import moment_matrices, moment_sums
from tallyhouse.runtime import local_frame

_UNITS_PER_BATCH = 2048

STABLE_SIMILARITY = 0.9
"""Minimum cosine similarity between a stable component's fitted and resampled axes, at the chosen confidence level."""

_SCHEMA = """
    component string, feature string, loading double, loading_low double, loading_high double,
    explained_variance_ratio double, ratio_low double, ratio_high double, similarity_low double, is_stable boolean
"""


def bootstrap_stability(
    df: DataFrame,
    features: Sequence[str],
    unit: Sequence[str],
    order: Sequence[str],
    count: int = DEFAULT_COMPONENTS,
    n_resamples: int = 500,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return the fitted loading and explained variance ratio per component and feature, with percentile intervals.

    Each resample is standardized and decomposed separately, but imputation uses the medians of the full dataset.
    ``similarity_low`` is the ``1 - confidence`` quantile of the cosine similarity between resampled and fitted axes.

    Args:
        unit: Key columns of the sampling unit. Rows that are not independent, such as the months of one
            product, should share a key.
        order: Tie-breaker columns used when choosing component signs.
    """
    medians = compute_required_medians(df, features)
    full_moments, *resampled_moments = _resampled_moments(
        moment_sums(df, medians, F.xxhash64(*unit)), n_resamples, seed, len(features)
    )
    fitted = PrincipalComponentsModel.from_moments(medians, full_moments, count).signed(
        df, order
    )

    # Skip empty resamples, which can occur when there are very few units.
    refits = [
        PrincipalComponentsModel.from_moments(medians, moments, len(features))
        for moments in resampled_moments
        if moments[0, 0]
    ]
    ratios = np.array([refit.ratios for refit in refits])
    loadings = np.array(
        [_align_axes(fitted.loadings, refit.loadings) for refit in refits]
    )

    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    ratio_bounds = np.quantile(ratios, quantiles, axis=0)
    loading_bounds = np.quantile(loadings, quantiles, axis=0)
    similarity = np.quantile(
        (loadings * fitted.loadings).sum(axis=1), 1 - confidence, axis=0
    )
    report = [
        (
            component,
            feature,
            fitted.loadings[row, column],
            *loading_bounds[:, row, column],
            fitted.ratios[column],
            *ratio_bounds[:, column],
            similarity[column],
            bool(similarity[column] >= STABLE_SIMILARITY),
        )
        for column, component in enumerate(fitted.names)
        for row, feature in enumerate(features)
    ]
    return local_frame(df.sparkSession, report, _SCHEMA)


def _resampled_moments(
    unit_moments: DataFrame, n_resamples: int, seed: int, n_features: int
) -> np.ndarray:
    """Return the moment matrix of the full dataset, followed by one for each resample."""
    salts = np.random.default_rng(seed).integers(0, 2**64, (n_resamples, 1), np.uint64)
    poisson_thresholds = (
        np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)]) * 2.0**64
    )

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_resamples + 1, math.comb(n_features + 2, 2)))
        for batch in batches:
            for offset in range(0, len(batch), _UNITS_PER_BATCH):
                chunk = batch.slice(offset, _UNITS_PER_BATCH)
                hashes = salts ^ chunk["group"].to_numpy().view(np.uint64)
                for _ in range(3):
                    hashes = (hashes ^ hashes >> 32) * 0x9E3779B97F4A7C15
                weights = np.vstack(
                    [np.ones(len(chunk)), poisson_thresholds.searchsorted(hashes)]
                )
                totals += weights @ chunk["sums"].flatten().to_numpy().reshape(
                    len(chunk), -1
                )
        yield pa.record_batch({"cell": np.arange(totals.size), "value": totals.ravel()})

    cells = (
        unit_moments.mapInArrow(resample, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return moment_matrices(
        cells.toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
        .reshape(n_resamples + 1, -1),
        n_features,
    )


def _align_axes(fitted: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Match each fitted axis to the closest unused candidate and align its sign. Resampling can swap and flip axes."""
    matched = np.empty_like(fitted)
    for column, axis in enumerate(fitted.T):
        cosines = axis @ candidates
        best = np.abs(cosines).argmax()
        matched[:, column] = np.copysign(1.0, cosines[best]) * candidates[:, best]
        candidates = np.delete(candidates, best, axis=1)
    return matched
