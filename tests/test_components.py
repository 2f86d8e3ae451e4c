"""Tests for imputation, scaling and PCA against an in-memory NumPy reference implementation."""

import csv
from itertools import combinations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tallyhouse.feeds import HR
from tallyhouse.models.bootstrap import bootstrap_stability
from tallyhouse.models.components import PrincipalComponentsModel
from tallyhouse.models.low_rank import impute_low_rank
from tallyhouse.operators import matrix
from tallyhouse.queries import common_sql, components, features, features_sql
from tallyhouse.runtime import local_frame
from tests.support import brute_force
from tests.support.brute_force import ReferencePCA
from tests.support.compare import assert_same_rows, collect_rows

# The overtime indicator varies in its eleventh digit, so values derived from it have only five reliable digits.
MONTHLY_TOLERANCE = 1e-4
REVIEWS_SQL = f"SELECT row_no, {', '.join(HR.measures)} FROM {common_sql.STAGED_HR}"


def prepend_keys(keys, values):
    return [(*key, *row) for key, row in zip(keys, values.tolist())]


def top_loadings(names, loadings):
    return [
        (f"PC{number}", rank, name, -neg_magnitude)
        for number, axis in enumerate(loadings.T, 1)
        for rank, (neg_magnitude, name) in enumerate(
            sorted(zip((-abs(axis)).tolist(), names))[:8], 1
        )
    ]


def test_two_feature_pca_matches_hand_calculation(spark):
    df = local_frame(
        spark,
        [(1, 1.0, 1.0), (2, 2.0, 3.0), (3, 3.0, 2.0), (4, 4.0, 4.0)],
        "n int, x double, y double",
    )
    model = PrincipalComponentsModel.fit(df, ["x", "y"], count=5).signed(df, ["n"])
    assert_allclose(model.scaler.deviations, [1.25**0.5] * 2)
    assert_allclose(model.ratios, [0.9, 0.1])
    # In each component two rows tie for the largest absolute score, so the earlier row determines the sign.
    assert_allclose(model.loadings * 2**0.5, [[-1, -1], [-1, 1]])


def test_distinguishes_constant_low_variance_and_all_null_features(spark):
    values = [
        (0.1, 1 - 1e-10, None),
        (0.3 / 3, 1 - 3e-10, None),
        (None, 1 - 1e-10, None),
        (0.1, 1 - 3e-10, None),
    ]
    df = local_frame(spark, values, "constant double, tiny double, empty double")
    assert_same_rows(
        matrix.standardize(df, df.columns),
        [(0.0, 1.0, None), (0.0, -1.0, None)] * 2,
        1e-5,
    )
    assert {
        row.correlation for row in matrix.pairwise_correlation(df, df.columns).collect()
    } == {None}
    assert [
        row.rows
        for row in matrix.pairwise_correlation(df.limit(0), df.columns).collect()
    ] == [0, 0, 0]
    assert sorted(
        row.filled for row in matrix.impute_median(df, df.columns, "filled").collect()
    ) == [0, 0, 0, 1]


@pytest.mark.parametrize("fit", [PrincipalComponentsModel.fit, impute_low_rank])
@pytest.mark.parametrize(
    ("bad", "message"),
    [(None, "no value in any row: y"), (float("inf"), "infinite values: y")],
)
def test_error_message_lists_invalid_features(spark, fit, bad, message):
    with pytest.raises(ValueError, match=message):
        fit(
            local_frame(
                spark, [(1.0, bad), (2.0, None), (3.0, bad)], "x double, y double"
            ),
            ["x", "y"],
        )


def test_only_constant_columns_get_zero_stddev_at_large_row_counts():
    # Moments for a trillion rows: x has mean 1000 and standard deviation 0.001, and y is always 5.
    moments = np.diag([1e12, 1e6, 0.0])
    assert PrincipalComponentsModel.from_moments(
        {"x": 1000.0, "y": 5.0}, moments, 1
    ).scaler.deviations.tolist() == [0.001, 0.0]


def test_low_rank_imputation_of_a_wide_table(spark):
    rng = np.random.default_rng(5)
    values = (
        rng.normal(size=(200, 2)) @ rng.normal(size=(2, 14))
        + rng.normal(size=(200, 14)) / 10
    )
    values[rng.random(values.shape) < 0.15] = np.nan
    df = local_frame(
        spark, values.tolist(), ", ".join(f"`x.{n}` double" for n in range(14))
    ).repartition(3)
    expected = zip(
        brute_force.low_rank_imputation(values).tolist(),
        np.isnan(values).sum(axis=1).tolist(),
    )
    assert_same_rows(
        impute_low_rank(df, df.columns),
        [(*row, null_count) for row, null_count in expected],
    )


def test_wide_table_pca_is_invariant_to_scale_and_partitioning(spark):
    values = np.random.default_rng(8).normal(size=(300, 20)) @ np.random.default_rng(
        9
    ).normal(size=(20, 20))
    rescaled = values * np.logspace(-6, 6, 20) + np.logspace(-3, 9, 20)
    df = local_frame(
        spark, rescaled.tolist(), ", ".join(f"`x.{n}` double" for n in range(20))
    ).repartition(13)
    model = PrincipalComponentsModel.fit(df, df.columns)
    expected = ReferencePCA(values)
    assert_allclose(model.ratios, expected.ratios, atol=1e-9)
    assert_allclose(abs(model.loadings), abs(expected.loadings), atol=1e-8)
    assert_allclose(model.loadings.T @ model.loadings, np.eye(5), atol=1e-12)


def test_bootstrap_marks_signal_stable_and_noise_unstable(spark):
    rng = np.random.default_rng(10)
    names = list("abcdef")
    values = rng.normal(size=(3000, 6)) + np.outer(
        rng.normal(size=3000), [2, 2, 2, 0, 0, 0]
    )
    schema = "n int, " + ", ".join(f"{name} double" for name in names)
    df = local_frame(spark, prepend_keys([(n,) for n in range(3000)], values), schema)
    report = {
        row.component: row
        for row in bootstrap_stability(df, names, ["n"], ["n"], count=3).collect()
    }
    assert (report["PC1"].is_stable, report["PC3"].is_stable) == (True, False)

    reference_ratios = [
        ReferencePCA(values[rng.integers(3000, size=3000)], 1).ratios[0]
        for _ in range(400)
    ]
    low, high = np.quantile(reference_ratios, [0.025, 0.975])
    assert_allclose(
        [report["PC1"].ratio_low, report["PC1"].ratio_high],
        [low, high],
        atol=(high - low) / 5,
    )


@pytest.fixture(scope="module")
def months(data_dir):
    return brute_force.table(data_dir, features_sql.FEATURES_MONTHLY, 1)


@pytest.fixture(scope="module")
def product_months(data_dir):
    query = (
        f"SELECT month, * EXCLUDE (month) FROM ({features_sql.PRODUCT_MONTH_FEATURES})"
    )
    return brute_force.table(data_dir, query, 2)


def test_pca_job_result_and_reports_match_reference(spark, data_dir, months, tmp_path):
    keys, names, values = months
    expected = ReferencePCA(values)
    result = components.run_pca(spark, data_dir, str(tmp_path))
    assert_same_rows(result, expected.variance_rows(len(keys), 14), MONTHLY_TOLERANCE)

    def read_report(filename, n_labels):
        header, *rows = csv.reader((tmp_path / filename).read_text().splitlines())
        return (
            header,
            [tuple(row[:n_labels]) for row in rows],
            np.array([row[n_labels:] for row in rows], float),
        )

    header, labels, report_values = read_report("features_monthly.csv", 1)
    assert (header, labels) == (["month", *names], [(str(month),) for (month,) in keys])
    assert_allclose(
        report_values, np.where(np.isnan(values), expected.medians, values), atol=1e-6
    )
    header, labels, report_values = read_report("pca_loadings.csv", 1)
    assert (header, labels) == (
        ["feature", "PC1", "PC2", "PC3", "PC4", "PC5"],
        [(name,) for name in names],
    )
    assert_allclose(report_values, expected.loadings, atol=MONTHLY_TOLERANCE)
    assert_allclose(
        read_report("pca_explained_variance.csv", 1)[2][:, 0],
        expected.ratios,
        atol=MONTHLY_TOLERANCE,
    )
    top_rows = top_loadings(names, expected.loadings)
    assert read_report("pca_top_loadings.csv", 3)[1] == [
        (pc, str(rank), name) for pc, rank, name, _ in top_rows
    ]
    summary = (tmp_path / "pca_summary.md").read_text()
    assert (
        f"### PC1\n\n| feature | abs_loading |\n| --- | --- |\n| {top_rows[0][2]} |"
        in summary
    )


def test_feature_csv_export_round_trips(spark, data_dir, months):
    keys, _, values = months
    imputed = np.where(np.isnan(values), np.nanmedian(values, axis=0), values)
    assert_same_rows(
        components.sink_result_csv(spark, data_dir), prepend_keys(keys, imputed)
    )


def test_monthly_components(spark, data_dir, months):
    keys, names, values = months
    expected = ReferencePCA(values)
    for query, expected_rows in {
        components.pca_explained_variance: expected.variance_rows(),
        components.cumulative_variance: ReferencePCA(values, 14).variance_rows(),
        components.pca_loadings: prepend_keys(
            [(name,) for name in names], expected.loadings
        ),
        components.pca_top_loadings: top_loadings(names, expected.loadings),
        components.pca_scores: prepend_keys(keys, expected.scores),
    }.items():
        assert_same_rows(query(spark, data_dir), expected_rows, MONTHLY_TOLERANCE)


def test_correlations_use_pairwise_complete_observations(spark, data_dir, months):
    _, names, values = months
    expected = []
    for a, b in combinations(range(14), 2):
        observed = values[:, [a, b]][~np.isnan(values[:, [a, b]]).any(axis=1)]
        expected.append(
            (
                names[a],
                names[b],
                len(observed),
                float(np.corrcoef((observed - observed[0]).T)[0, 1]),
            )
        )
    assert_same_rows(
        features.feature_correlation(spark, data_dir), expected, MONTHLY_TOLERANCE
    )


def test_product_month_components_and_outliers(spark, data_dir, product_months):
    keys, names, values = product_months
    expected = ReferencePCA(values)
    loadings = [
        (
            f"PC{pc_index + 1}",
            name,
            float(expected.loadings[feature_index, pc_index]),
            float(expected.ratios[pc_index]),
        )
        for pc_index in range(5)
        for feature_index, name in enumerate(names)
    ]
    assert_same_rows(components.pca_product_months(spark, data_dir), loadings)
    assert_same_rows(
        components.top_loadings(spark, data_dir), top_loadings(names, expected.loadings)
    )

    residuals = ((expected.z - expected.scores @ expected.loadings.T) ** 2).sum(axis=1)
    residual_by_key = dict(zip(keys, residuals))
    outliers = sorted(
        components.pca_outliers(spark, data_dir).collect(),
        key=lambda row: row.outlier_rank,
    )
    actual_residuals = [row.residual for row in outliers]
    assert [row.outlier_rank for row in outliers] == list(range(1, 101))
    assert_allclose(actual_residuals, np.sort(residuals)[::-1][:100], atol=1e-8)
    assert_allclose(
        actual_residuals,
        [residual_by_key[row.month, row.product_key] for row in outliers],
        atol=1e-8,
    )

    stability = components.pca_bootstrap_stability(spark, data_dir)
    assert_same_rows(
        stability.select("component", "feature", "loading", "explained_variance_ratio"),
        loadings,
    )
    assert stability.filter(
        "NOT (loading_low <= loading_high AND 0 < ratio_low AND ratio_low <= ratio_high)"
    ).isEmpty()


def test_embedding_components(spark, data_dir):
    select_list = ", ".join(f"embedding[{n}]::DOUBLE" for n in range(1, 65))
    _, _, values = brute_force.table(
        data_dir, f"SELECT {select_list} FROM embeddings WHERE len(embedding) = 64"
    )
    expected = ReferencePCA(np.where(np.isfinite(values), values, np.nan))
    assert_same_rows(
        components.pca_embeddings(spark, data_dir), expected.variance_rows(len(values))
    )


def test_low_rank_imputation_matches_reference(spark, data_dir):
    keys, _, values = brute_force.table(data_dir, REVIEWS_SQL, 1)
    null_counts = np.isnan(values).sum(axis=1).tolist()
    expected = [
        (*row, n)
        for row, n in zip(
            prepend_keys(keys, brute_force.low_rank_imputation(values)), null_counts
        )
    ]
    actual = sorted(collect_rows(components.pca_impute_iterative(spark, data_dir)))
    assert_same_rows(actual, expected, 1e-6)
    assert (np.array([row[1:6] for row in actual]) == values)[~np.isnan(values)].all()


def test_new_reviews_are_scored_by_the_saved_model(spark, data_dir):
    model = ReferencePCA(brute_force.table(data_dir, REVIEWS_SQL, 1)[2], 2)
    query = f"SELECT row_no, employee_id, {', '.join(HR.measures)} FROM {common_sql.delivered(HR)}"
    keys, _, values = brute_force.table(data_dir, query, 2)
    expected = prepend_keys(keys, model.standardize(values) @ model.loadings)
    assert_same_rows(components.pca_score_new_reviews(spark, data_dir), expected)
