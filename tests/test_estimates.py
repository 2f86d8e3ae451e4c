"""Tests for approximate queries and ML models, validated against exact results or held-out data."""

import csv

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.feeds import SALES
from tallyhouse.models.churn import predict_churn
from tallyhouse.models.clusters import cluster_customers
from tallyhouse.models.demand import forecast_demand
from tallyhouse.operators import sketches
from tallyhouse.queries import customers, customers_sql, quality, trade
from tallyhouse.queries.common_sql import STAGED_SALES
from tallyhouse.runtime import local_frame
from tallyhouse.sources.dataset import Dataset
from tests.support import brute_force, frames
from tests.support.compare import assert_same_rows, connect_duckdb, collect_rows

DATED_SALES_SQL = f"(FROM {STAGED_SALES} WHERE sale_date IS NOT NULL)"

CHURN_OUTCOMES_SQL = f"""
    WITH purchases AS (SELECT customer_id, sale_date::DATE AS day, max(sale_date::DATE) OVER () - 179 AS start
                       FROM {DATED_SALES_SQL} WHERE customer_id IS NOT NULL)
    SELECT customer_id, min(start - day) FILTER (day < start) AS days, bool_and(day < start)
    FROM purchases GROUP BY 1 HAVING days IS NOT NULL
"""

DEMAND_OUTCOMES_SQL = f"""
    WITH demand AS (SELECT product_id, date_trunc('month', sale_date)::DATE AS month, sum(quantity) AS units
                    FROM {DATED_SALES_SQL} WHERE product_id IS NOT NULL GROUP BY 1, 2),
    grid AS (SELECT product_id, origin, (origin + to_months(unnest([1, 2, 3])))::DATE AS month
             FROM (SELECT DISTINCT product_id, origin
                   FROM (SELECT *, max(month) OVER () - INTERVAL 3 MONTH AS origin FROM demand) WHERE month <= origin))
    SELECT g.product_id, g.month, coalesce(actual.units, 0), coalesce(naive.units, 0)
    FROM grid g LEFT JOIN demand actual USING (product_id, month)
    LEFT JOIN demand naive ON naive.product_id = g.product_id AND naive.month = origin
"""


def query_duckdb(data_dir, statement):
    return connect_duckdb(data_dir).execute(statement).fetchall()


def read_report_rows(path):
    return list(csv.DictReader(path.read_text().splitlines()))


@pytest.fixture(params=["awkward_data", "medium_data"])
def sketched_data(request):
    """Provide an edge-case dataset and one large enough for the sketches to become lossy."""
    return request.getfixturevalue(request.param)


def test_approximate_rfm_thresholds_are_within_rank_error(spark, sketched_data):
    result = customers.rfm_segmentation_approx(spark, sketched_data)
    assert_same_rows(
        result.select(result.columns[:4]),
        query_duckdb(sketched_data, customers_sql.RFM_METRICS),
    )
    scored = result.toPandas()
    buckets_by_metric = {
        "recency_days": 6 - scored.r_score,
        "frequency": scored.f_score,
        "monetary": scored.m_score,
    }
    for metric, buckets in buckets_by_metric.items():
        values = scored[metric].dropna()
        buckets = buckets[scored[metric].notna()]
        for quintile in range(1, 5):
            threshold = values[buckets <= quintile].max()
            assert ((values <= threshold) == (buckets <= quintile)).all()
            assert (values < threshold).sum() <= (quintile / 5 + 0.001) * len(
                values
            ) + 1
            assert (values <= threshold).sum() >= (quintile / 5 - 0.001) * len(
                values
            ) - 1


def test_distinct_customer_estimates_are_within_five_percent(spark, sketched_data):
    exact = query_duckdb(
        sketched_data,
        f"""SELECT period, store_key, count(*), count(DISTINCT customer_id)
            FROM (SELECT coalesce(store_id, 0) AS store_key, customer_id,
                         unnest([strftime(sale_date, '%Y-%m'), strftime(sale_date, '%Y'), 'ALL']) AS period
                  FROM {DATED_SALES_SQL} WHERE customer_id IS NOT NULL)
            GROUP BY GROUPING SETS ((period, store_key), (period))""",
    )
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(trade.active_customers_approx(spark, sketched_data))
    }
    assert estimates.keys() == {row[:3] for row in exact}
    assert all(abs(estimates[row[:3]] - row[3]) <= 0.05 * row[3] for row in exact)


def test_distinct_customer_estimates_ignore_duplicates_and_row_order(spark):
    date_expr = "TIMESTAMP_NTZ '2024-01-01' AS sale_date"
    sales = spark.range(60_000).selectExpr(
        "id AS customer_id", "id % 2 AS store_id", date_expr
    )

    def estimate_customers(df):
        return sketches.active_customers(sketches.customer_sketches(df)).drop(
            "sale_rows"
        )

    assert_same_rows(
        estimate_customers(sales), estimate_customers(sales.union(sales).repartition(5))
    )


def test_monthly_percentiles_are_within_rank_error(spark, sketched_data):
    query = f"SELECT date_trunc('month', sale_date)::DATE, list(sales_amount) FROM {DATED_SALES_SQL}"
    amounts = dict(
        query_duckdb(
            sketched_data, f"{query} WHERE sales_amount IS NOT NULL GROUP BY 1"
        )
    )
    rows = collect_rows(trade.monthly_amount_quantiles_approx(spark, sketched_data))
    assert {row[:2] for row in rows} == {
        (month, len(values)) for month, values in amounts.items()
    }
    for month, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (np.array(amounts[month]) < estimate).sum() <= (
                quantile + 0.002
            ) * count + 1
            assert (np.array(amounts[month]) <= estimate).sum() >= (
                quantile - 0.002
            ) * count - 1


def test_price_ranges_match_reference_clipping(spark, data_dir):
    query = "SELECT product_id, list(unit_price) FROM staged_sales"
    prices = query_duckdb(
        data_dir,
        f"{query} WHERE product_id IS NOT NULL AND isfinite(unit_price) GROUP BY 1",
    )
    expected = [
        (product, *brute_force.compute_clipped_price_stats(values))
        for product, values in prices
    ]
    assert_same_rows(quality.price_outlier_clipping(spark, data_dir), expected)


def test_clusters_have_lower_inertia_than_rfm_segments(spark, data_dir):
    result = customers.customer_clusters(spark, data_dir)
    rfm_query = f"SELECT {', '.join(result.columns[:-1])} FROM ({customers_sql.RFM_SEGMENTATION})"
    assert_same_rows(
        result.drop("cluster"),
        query_duckdb(data_dir, f"{rfm_query} WHERE recency_days IS NOT NULL"),
    )
    pdf = result.toPandas()
    points = np.column_stack(
        [pdf.recency_days, np.log1p(pdf.frequency), np.log1p(pdf.monetary.clip(0))]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    centroids = np.array(
        [points[pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert compute_inertia(pdf.cluster) <= 0.9 * compute_inertia(pdf.segment_label)
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == pdf.cluster
    ).mean() >= 0.95


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct):
    metrics = (
        [(1, 1, -5.0)] * 500 * min(distinct, 1)
        + [(1 + n, 1, 0.0) for n in range(distinct)]
        + [(None, 1, 1.0)]
    )
    result = cluster_customers(
        local_frame(
            spark, metrics, "recency_days long, frequency long, monetary double"
        )
    )
    assignments = result.select("recency_days", "cluster").distinct().collect()
    assert sorted(row.cluster for row in assignments) == list(range(distinct))


@pytest.mark.parametrize("folder", ["small_data", "medium_data"])
def test_churn_model_meets_baseline_thresholds_on_holdout_period(
    spark, request, folder, tmp_path
):
    folder = request.getfixturevalue(folder)
    result = customers.customer_churn_model(spark, folder, str(tmp_path))
    assert_same_rows(
        result.drop("churn_probability"), query_duckdb(folder, CHURN_OUTCOMES_SQL)
    )
    _, days, churned, probability = zip(*collect_rows(result))
    auc = {"model": brute_force.roc_area(probability, churned)}
    auc["days_since_sale"] = brute_force.roc_area(days, churned)
    mse = {
        "model": np.mean((np.array(probability) - churned) ** 2),
        "constant": np.var(churned),
    }
    assert auc["model"] >= auc["days_since_sale"] - 0.02
    assert mse["model"] <= 0.85 * mse["constant"]

    report = {
        row["predictor"]: row
        for row in read_report_rows(tmp_path / "churn_quality.csv")
    }
    assert {name: float(report[name]["roc_area"]) for name in auc} == pytest.approx(
        auc, abs=1e-12
    )
    assert {
        name: float(report[name]["mean_squared_error"]) for name in mse
    } == pytest.approx(mse)


@pytest.fixture(scope="module")
def churn_from_one_year(spark, medium_data):
    return predict_churn(
        Dataset(spark, medium_data).staged(SALES).where("year(sale_date) = 2023")
    ).toPandas()


def test_mean_probability_matches_180_day_churn_rate_with_one_year_of_sales(
    churn_from_one_year,
):
    assert churn_from_one_year.churn_probability.mean() == pytest.approx(
        churn_from_one_year.churned.mean(), abs=0.03
    )


@pytest.mark.xfail(
    strict=True,
    reason="Half a year of history gives 0.851 times the best constant's squared error",
)
def test_churn_mse_beats_constant_baseline_by_15_percent_with_one_year_of_sales(
    churn_from_one_year,
):
    predictions = churn_from_one_year
    assert (
        (predictions.churn_probability - predictions.churned) ** 2
    ).mean() <= 0.85 * np.var(predictions.churned)


def test_churn_probabilities_have_no_holdout_leakage(spark, awkward_data):
    sales = Dataset(spark, awkward_data).staged(SALES)
    full_result = predict_churn(sales)
    filtered_result = predict_churn(
        sales.where("sale_date NOT BETWEEN '2023-07-05' AND '2023-12-30'")
    )
    assert_same_rows(
        full_result.drop("churn_probability"),
        query_duckdb(awkward_data, CHURN_OUTCOMES_SQL),
    )
    assert_same_rows(full_result.drop("churned"), filtered_result.drop("churned"))
    assert (
        filtered_result.where("churned").count() > full_result.where("churned").count()
    )


def test_churn_model_handles_empty_training_set(spark):
    sales = frames.sales(
        spark,
        "customer_id sale_date",
        [(1, "2024-01-01"), (2, "2024-06-29"), (None, None)],
    )
    assert collect_rows(predict_churn(sales)) == [(1, 1, True, 0.5)]
    assert predict_churn(sales.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("folder", "worst_ratio"), [("small_data", 1.0), ("medium_data", 0.92)]
)
def test_forecast_beats_naive_baseline(spark, request, folder, worst_ratio, tmp_path):
    folder = request.getfixturevalue(folder)
    result = trade.product_demand_forecast(spark, folder, str(tmp_path))
    assert_same_rows(
        result.drop("forecast_units"), query_duckdb(folder, DEMAND_OUTCOMES_SQL)
    )
    actual, naive, forecast = np.array([row[2:] for row in collect_rows(result)]).T
    error_ratio = abs(forecast - actual).sum() / abs(naive - actual).sum()
    assert error_ratio <= worst_ratio and forecast.min() >= 0
    assert float(
        read_report_rows(tmp_path / "forecast_quality.csv")[0]["error_ratio"]
    ) == pytest.approx(error_ratio)


@pytest.mark.parametrize(
    "last_day", ["2023-11-03", "2023-11-15", "2023-10-31", "2023-12-03", "2023-12-15"]
)
def test_forecast_beats_naive_baseline_regardless_of_cutoff_day(
    spark, medium_data, last_day
):
    sales = (
        Dataset(spark, medium_data)
        .staged(SALES)
        .where(f"date(sale_date) <= '{last_day}'")
    )
    actual, naive, forecast = np.array(
        [row[2:] for row in collect_rows(forecast_demand(sales))]
    ).T
    assert abs(forecast - actual).sum() <= 0.92 * abs(naive - actual).sum()


def test_forecasts_have_no_holdout_leakage(spark, awkward_data):
    sales = Dataset(spark, awkward_data).staged(SALES)
    inflated_sales = sales.withColumn(
        "quantity", F.expr("if(sale_date >= '2023-10-01', 1000, quantity)")
    )
    forecasts = forecast_demand(sales)
    assert_same_rows(
        forecasts.drop("forecast_units"),
        query_duckdb(awkward_data, DEMAND_OUTCOMES_SQL),
    )
    assert_same_rows(
        forecasts.drop("actual_units"),
        forecast_demand(inflated_sales).drop("actual_units"),
    )


@pytest.mark.parametrize("quantity", [None, -3.0, 4.0, float("inf")])
def test_forecasts_are_finite_with_one_month_of_edge_case_history(spark, quantity):
    sales = frames.sales(
        spark,
        "product_id sale_date quantity",
        [(1, "2020-01-01", quantity), (2, "2024-06-01", 1.0)],
    )
    forecasts = [row.forecast_units for row in forecast_demand(sales).collect()]
    assert len(forecasts) == 3 and all(0 <= units < 10 for units in forecasts)
    assert forecast_demand(sales.limit(0)).isEmpty()
