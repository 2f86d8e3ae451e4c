"""Principal component analysis (PCA) for DataFrames with numeric columns.

Spark computes the medians and the moment matrix. Only that features-by-features matrix is decomposed
on the driver, and scoring is a plain projection, so this scales to any number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.matrix import (
    Scaler,
    mean_and_covariance,
    moments,
    weighted_sum_sql,
)
from tallyhouse.operators.quantiles import column_medians
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.runtime import local_frame

DEFAULT_COMPONENTS = 5
TOP_LOADINGS = 8

# Score magnitudes within this relative tolerance count as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-12


def compute_required_medians(
    df: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Return each feature's median. Raise ValueError listing any features whose values are all missing."""
    if not features:
        raise ValueError("There are no numeric features to analyse")
    medians = column_medians(df, features)
    empty_features = [name for name, median in medians.items() if median is None]
    if empty_features:
        raise ValueError(
            f"These features have no value in any row: {', '.join(empty_features)}"
        )
    return medians


def require_finite(features: Sequence[str], moment_matrix: np.ndarray) -> None:
    """Raise ValueError listing any features with infinite values, since their variance is undefined."""
    non_finite = [
        name
        for name, sum_squares in zip(features, np.diag(moment_matrix)[1:])
        if not np.isfinite(sum_squares)
    ]
    if non_finite:
        raise ValueError(
            f"These features hold infinite values: {', '.join(non_finite)}"
        )


def compute_principal_axes(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` explained variance ratios and their unit eigenvectors as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    eigenvalues = np.maximum(eigenvalues[::-1], 0.0)
    return (
        eigenvalues[:count] / (eigenvalues.sum() or 1.0),
        eigenvectors[:, ::-1][:, :count],
    )


@dataclass(frozen=True)
class PrincipalComponentsModel:
    """A fitted PCA model: imputation, scaling and the leading principal axes.

    Attributes:
        loadings: Features x components. Each column has unit length and is not scaled by its eigenvalue.
        ratios: Explained variance ratio of each component.
    """

    scaler: Scaler
    loadings: np.ndarray
    ratios: np.ndarray
    n_rows: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        count: int = DEFAULT_COMPONENTS,
        ignore_rounding: bool = False,
    ) -> PrincipalComponentsModel:
        """Fit ``count`` components, capped at the number of features. Signs are arbitrary until :meth:`signed`.

        ``df`` is scanned several times, so it should be stored or materialized. A feature counts as constant only if it
        has a single value, unless ``ignore_rounding`` is set as in :func:`~tallyhouse.operators.matrix.standardize`.
        """
        if count < 1:
            raise ValueError(
                f"The number of components must be at least 1, not {count}"
            )
        medians = compute_required_medians(df, features)
        return cls.from_moments(medians, moments(df, medians), count, ignore_rounding)

    @classmethod
    def from_moments(
        cls,
        medians: dict[str, float],
        moment_matrix: np.ndarray,
        count: int,
        ignore_rounding: bool = False,
    ) -> PrincipalComponentsModel:
        """Fit a model from a matrix of :func:`~tallyhouse.operators.matrix.moments` computed about ``medians``."""
        require_finite(list(medians), moment_matrix)
        scaler = Scaler.from_moments(medians, moment_matrix, ignore_rounding)
        covariance = mean_and_covariance(moment_matrix)[1] * np.outer(
            scaler.factors, scaler.factors
        )
        ratios, loadings = compute_principal_axes(covariance, count)
        return cls(scaler, loadings, ratios, round(moment_matrix[0, 0]))

    @property
    def names(self) -> list[str]:
        return [f"PC{number}" for number in range(1, len(self.ratios) + 1)]

    def signed(
        self, df: DataFrame, order_by: Sequence[str]
    ) -> PrincipalComponentsModel:
        """Flip signs so each component's largest-magnitude score in ``df`` is positive. ``order_by`` breaks ties."""
        scores = self.scores(df, *order_by)
        extremes = scores.agg(
            F.array(*map(F.min, self.names)), F.array(*map(F.max, self.names))
        )
        min_scores, max_scores = map(np.array, extremes.first())
        orientation = min_scores + max_scores
        tie_thresholds = np.maximum(-min_scores, max_scores) * (1 - _TIE_TOLERANCE)
        is_tied = np.minimum(-min_scores, max_scores) >= tie_thresholds
        if is_tied.any():
            tie_breakers = [
                F.min_by(
                    name, F.when(F.abs(name) >= float(threshold), F.struct(*order_by))
                )
                for name, threshold in zip(self.names, tie_thresholds)
            ]
            orientation = np.where(
                is_tied, scores.agg(*tie_breakers).first(), orientation
            )
        return replace(
            self, loadings=self.loadings * np.where(orientation < 0, -1.0, 1.0)
        )

    def scores(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return each row's ``keys`` and component scores. Rows are scored independently."""
        projections = [
            f"{projection} AS {name}"
            for projection, name in zip(self._projections_sql(), self.names)
        ]
        return self.scaler.transform(df).selectExpr(*keys, *projections)

    def outliers(self, df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
        """Return the ``count`` rows with the largest ``residual`` (squared reconstruction error)."""
        squared_norm = " + ".join(
            f"pow({quoted(name)}, 2)" for name in self.scaler.features
        )
        explained = " + ".join(
            f"pow({projection}, 2)" for projection in self._projections_sql()
        )
        residuals = self.scaler.transform(df).selectExpr(
            *keys, f"greatest({squared_norm} - ({explained}), 0) AS residual"
        )
        order_by = [F.desc("residual"), *keys]
        outliers_df = residuals.orderBy(*order_by).limit(count)
        return outliers_df.withColumn(
            "outlier_rank", F.row_number().over(Window.orderBy(*order_by))
        )

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return the individual and cumulative explained variance ratios for each component."""
        rows = zip(self.names, self.ratios, np.minimum(self.ratios.cumsum(), 1.0))
        return local_frame(
            spark,
            rows,
            "component string, explained_variance_ratio double, cumulative_variance double",
        )

    def loadings_table(self, spark: SparkSession) -> DataFrame:
        """Return the loadings in wide format, with one row per feature and one column per component."""
        return self.to_frame(spark).select("feature", *self.names)

    def long_loadings(self, spark: SparkSession) -> DataFrame:
        """Return the ``loading`` for each component and feature, with the component's explained variance ratio."""
        rows = [
            (name, feature, loading, ratio)
            for name, axis, ratio in zip(self.names, self.loadings.T, self.ratios)
            for feature, loading in zip(self.scaler.features, axis)
        ]
        schema = "component string, feature string, loading double, explained_variance_ratio double"
        return local_frame(spark, rows, schema)

    def top_loadings(self, spark: SparkSession, count: int = TOP_LOADINGS) -> DataFrame:
        """Return each component's top ``count`` features by absolute loading, breaking ties by feature name."""
        abs_loadings = self.long_loadings(spark).withColumn(
            "abs_loading", F.abs("loading")
        )
        top = top_n_per_group(
            abs_loadings,
            ["component"],
            [F.desc("abs_loading"), F.asc("feature")],
            count,
            "loading_rank",
        )
        return top.select("component", "loading_rank", "feature", "abs_loading")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per feature. Load it with :meth:`from_frame`."""
        scaler = self.scaler
        rows = [
            (
                position,
                name,
                median,
                mean,
                stddev,
                *weights,
                self.ratios.tolist(),
                self.n_rows,
            )
            for position, ((name, median), mean, stddev, weights) in enumerate(
                zip(
                    scaler.medians.items(),
                    scaler.means,
                    scaler.deviations,
                    self.loadings,
                )
            )
        ]
        weight_columns = ", ".join(f"{name} double" for name in self.names)
        return local_frame(
            spark,
            rows,
            f"position int, feature string, median double, mean double, deviation double, {weight_columns},"
            " ratios array<double>, n_rows bigint",
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> PrincipalComponentsModel:
        """Load a model serialized by :meth:`to_frame`."""
        rows = sorted(model_df.collect(), key=lambda row: row.position)
        means, stddevs = np.array([(row.mean, row.deviation) for row in rows]).T
        scaler = Scaler({row.feature: row.median for row in rows}, means, stddevs)
        loadings = [
            [row[name] for name in model_df.columns if name.startswith("PC")]
            for row in rows
        ]
        return cls(scaler, np.array(loadings), np.array(rows[0].ratios), rows[0].n_rows)

    def _projections_sql(self) -> list[str]:
        features = [quoted(name) for name in self.scaler.features]
        return [weighted_sum_sql(features, axis) for axis in self.loadings.T]


def vector_features(df: DataFrame, column: str, n_features: int) -> DataFrame:
    """Filter to vectors of length ``n_features`` and expand them into double columns. Non-finite values become null."""
    finite = F.transform(
        quoted(column), lambda x: F.when(F.abs(x) < np.inf, x.cast("double"))
    )
    vectors = df.filter(F.size(quoted(column)) == n_features).select(
        finite.alias("vector")
    )
    return vectors.selectExpr(
        *[f"get(vector, {index}) AS x{index}" for index in range(n_features)]
    )
