"""Matrix operations on numeric columns: imputation, scaling, moments and correlations.

Moments are always centered on the column medians. A median is never more than one standard deviation
from the mean, so a single pass is numerically stable, even for a feature that varies only in its tenth digit.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators.quantiles import column_medians

# The rounding error of summing a column is up to rows x epsilon x |mean|.
_EPSILON = 2.2e-16

# Up to this width, all sums of products fit in one code-generated aggregate. Wider matrices use NumPy in each task.
MAX_SQL_MATRIX_WIDTH = 12


def double_sql(number: float) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    return f"double('{float(number)!r}')"


def weighted_sum_sql(terms: Sequence[str], weights: Sequence[float]) -> str:
    """Build the SQL expression for the dot product of ``terms`` and constant ``weights``."""
    return " + ".join(
        f"{term} * {double_sql(weight)}"
        for term, weight in zip(terms, weights, strict=True)
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns not in ``exclude``, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def fill_missing(
    df: DataFrame, values: Mapping[str, float | None], count_col: str | None = None
) -> DataFrame:
    """Replace null and NaN with per-column fill values. ``count_col``, if given, counts the cells filled per row."""
    fill_exprs = {
        name: F.coalesce(nan_to_null(quoted(name)), F.lit(value))
        for name, value in values.items()
    }
    if count_col:
        missing_flags = [
            nan_to_null(quoted(name)).isNull().cast("int")
            for name, value in values.items()
            if value is not None
        ]
        fill_exprs[count_col] = sum(missing_flags, F.lit(0))
    return df.withColumns(fill_exprs)


def impute_median(
    df: DataFrame, columns: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Impute missing values with each column's exact median. An all-null column stays null."""
    return fill_missing(df, column_medians(df, columns), count_col)


def offsets_sql(medians: Mapping[str, float]) -> list[str]:
    """Build SQL for each column's offset from its median. Missing values yield 0, which imputes the median."""
    return [
        f"coalesce(nanvl({quoted(name)}, NULL) - {double_sql(median)}, 0)"
        for name, median in medians.items()
    ]


def moment_terms(medians: Mapping[str, float]) -> list[Column]:
    """Return the constant 1 as ``_x0``, followed by the median-centered columns as ``_x1``, ``_x2`` and so on."""
    return [
        F.expr(f"{term} AS _x{index}")
        for index, term in enumerate(["1D", *offsets_sql(medians)])
    ]


def moment_sums(
    df: DataFrame, medians: Mapping[str, float], group: Column
) -> DataFrame:
    """Compute the upper triangle of the :func:`moments` matrix per ``group``, as the array column ``sums``."""
    products_sql = ", ".join(
        f"sum(_x{i} * _x{j})" for i, j in zip(*np.triu_indices(len(medians) + 1))
    )
    terms_df = df.select(group.alias("group"), *moment_terms(medians))
    return terms_df.groupBy("group").agg(F.expr(f"array({products_sql})").alias("sums"))


def moment_matrices(
    triangles: Sequence[Sequence[float]], num_features: int
) -> np.ndarray:
    """Reconstruct symmetric matrices from the upper triangles returned by :func:`moment_sums`."""
    upper = np.triu_indices(num_features + 1)
    matrices = np.zeros((len(triangles), num_features + 1, num_features + 1))
    for matrix, values in zip(matrices, triangles):
        matrix[upper] = matrix.T[upper] = values
    return matrices


def grouped_moments(
    df: DataFrame, medians: Mapping[str, float], group: Column
) -> tuple[list, np.ndarray]:
    """Return the group keys, ascending, and their :func:`moments` matrices. ``group`` must have low cardinality."""
    group_rows = sorted(moment_sums(df, medians, group).collect())
    return [key for key, _ in group_rows], moment_matrices(
        [sums for _, sums in group_rows], len(medians)
    )


def moments(df: DataFrame, medians: Mapping[str, float]) -> np.ndarray:
    """Sum ``outer(a, a)`` over all rows, where ``a`` is 1 followed by the row's offsets from the medians.

    Entry [0, 0] is the row count, the rest of row 0 holds the sums, and the remainder holds the sums of products.
    """
    if len(medians) <= MAX_SQL_MATRIX_WIDTH:
        return grouped_moments(df, medians, F.lit(0))[1].sum(axis=0)
    width = len(medians) + 1
    center = np.fromiter(medians.values(), float)[:, None]

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((width, width))
        for batch in batches:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            block = np.vstack(
                [
                    np.ones(batch.num_rows),
                    np.where(np.isnan(values), 0.0, values - center),
                ]
            )
            partial_sums += block @ block.T
        yield pa.record_batch(
            {"cell": np.arange(width * width), "value": partial_sums.ravel()}
        )

    features_df = df.selectExpr(
        *[f"double({quoted(name)}) AS x{index}" for index, name in enumerate(medians)]
    )
    partials_df = features_df.mapInArrow(
        accumulate_moments, "cell bigint, value double"
    )
    cells = sorted(partials_df.groupBy("cell").sum("value").collect())
    return np.array([value for _, value in cells]).reshape(width, width)


def mean_and_covariance(moment_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean offsets and population covariance from a :func:`moments` matrix."""
    count = moment_matrix[0, 0]
    mean = moment_matrix[0, 1:] / count
    return mean, moment_matrix[1:, 1:] / count - np.outer(mean, mean)


@dataclass(frozen=True)
class Scaler:
    """Median imputation followed by z-score scaling. A constant feature has standard deviation 0 and scales to 0."""

    medians: Mapping[str, float]
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def from_offsets(
        cls,
        medians: Mapping[str, float],
        mean_offsets: np.ndarray,
        variances: np.ndarray,
        num_rows: float = 0,
    ) -> Scaler:
        """Create a scaler from the mean and population variance of each feature's offsets from its median.

        A feature is treated as constant if it has one distinct value, or its standard deviation is within the
        rounding error of a sum over ``num_rows`` rows. The default of 0 disables this tolerance.
        """
        means = np.fromiter(medians.values(), float) + mean_offsets
        stddevs = np.sqrt(np.maximum(variances, 0.0))
        return cls(
            medians,
            means,
            np.where(stddevs <= num_rows * _EPSILON * np.abs(means), 0.0, stddevs),
        )

    @classmethod
    def from_moments(
        cls,
        medians: Mapping[str, float],
        matrix: np.ndarray,
        ignore_rounding: bool = False,
    ) -> Scaler:
        """Create a scaler from a :func:`moments` matrix. See :func:`standardize` for ``ignore_rounding``."""
        mean_offsets, covariance = mean_and_covariance(matrix)
        return cls.from_offsets(
            medians, mean_offsets, np.diag(covariance), matrix[0, 0] * ignore_rounding
        )

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    @property
    def factors(self) -> np.ndarray:
        """Scale factors for centered values: the inverse standard deviation, or 0 for a constant feature."""
        return np.divide(
            1.0,
            self.deviations,
            out=np.zeros_like(self.deviations),
            where=self.deviations != 0,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their z-scores, leaving other columns unchanged."""
        z_scores = {
            name: F.expr(
                f"(coalesce(nanvl({quoted(name)}, NULL), {double_sql(median)}) - {double_sql(mean)})"
                f" * {double_sql(factor)}"
                if factor
                else "0D"
            )
            for (name, median), mean, factor in zip(
                self.medians.items(), self.means, self.factors
            )
        }
        return df.withColumns(z_scores)


def standardize(
    df: DataFrame, columns: Sequence[str], ignore_rounding: bool = True
) -> DataFrame:
    """Impute medians, then scale each column to mean 0 and population variance 1. An all-null column stays null.

    Args:
        ignore_rounding: Treat a column as constant if it varies within the rounding error of its sum. This suits
            small tables of computed averages. Disable it for large tables, since the error grows with the row count.
    """
    medians = {
        name: value
        for name, value in column_medians(df, columns).items()
        if value is not None
    }
    if not medians:
        return df
    offsets = offsets_sql(medians)
    stats_sql = [
        ", ".join(f"{statistic}({offset})" for offset in offsets)
        for statistic in ("avg", "var_pop")
    ]
    count, means, variances = df.selectExpr(
        "count(*)", *[f"array({exprs})" for exprs in stats_sql]
    ).first()
    return Scaler.from_offsets(
        medians, np.array(means), np.array(variances), count * ignore_rounding
    ).transform(df)


def pairwise_correlation(
    df: DataFrame, columns: Sequence[str], count_col: str = "rows"
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over pairwise-complete rows.

    The correlation is null if either column is constant over those rows.
    """
    medians = {
        name: value or 0.0 for name, value in column_medians(df, columns).items()
    }
    offsets = ", ".join(
        f"nanvl({quoted(name)}, NULL) - {double_sql(median)}"
        for name, median in medians.items()
    )
    pairs = ", ".join(
        f"named_struct('a', {a}, 'b', {b})"
        for a, b in combinations(range(len(columns)), 2)
    )
    # Append an all-null row so every pair has an output row even for empty input. It does not affect the statistics.
    padded_df = df.unionByName(
        df.sparkSession.sql("SELECT 1").select(), allowMissingColumns=True
    )
    pair_stats_df = (
        padded_df.selectExpr(f"array({offsets}) AS x", f"inline(array({pairs}))")
        .selectExpr(
            "a", "b", "nvl2(x[b], x[a], NULL) AS x_a", "nvl2(x[a], x[b], NULL) AS x_b"
        )
        .groupBy("a", "b")
        .agg(
            F.count("x_a").alias("n"),
            F.covar_pop("x_a", "x_b").alias("covariance"),
            *[F.stddev_pop(f"x_{side}").alias(f"deviation_{side}") for side in "ab"],
            *[F.avg(f"x_{side}").alias(f"offset_{side}") for side in "ab"],
        )
    )
    names = F.lit(list(columns))
    centers = F.lit(list(medians.values()))

    def has_variance(side: str) -> Column:
        mean = F.get(centers, side) + F.col(f"offset_{side}")
        return F.col(f"deviation_{side}") > F.col("n") * _EPSILON * F.abs(mean)

    pearson = F.expr("least(greatest(covariance / deviation_a / deviation_b, -1), 1)")
    return pair_stats_df.select(
        F.get(names, "a").alias("feature_a"),
        F.get(names, "b").alias("feature_b"),
        F.col("n").alias(count_col),
        F.when(
            has_variance("a") & has_variance("b") & ~F.isnan("covariance"), pearson
        ).alias("correlation"),
    )
