"""Invariants that results must satisfy regardless of input data, partitioning or session configuration."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.feeds import SALES
from tallyhouse.operators import dimensions, sales
from tallyhouse.queries import customers, features, ingest, star, trade
from tallyhouse.sources.dataset import Dataset
from tests.support.compare import assert_same_rows, collect_rows


def sum_column(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_revenue_reconciles_across_reports(spark, awkward_data):
    fact = star.fact_sales(spark, awkward_data)
    assert sum_column(
        customers.segment_revenue(spark, awkward_data), "revenue"
    ) == pytest.approx(sum_column(fact, "sales_amount"), abs=0.005)
    rollup = trade.sales_calendar_rollup(spark, awkward_data)
    dated_totals = [
        sum_column(features.monthly_sales(spark, awkward_data), "sales_amount_total"),
        sum_column(
            features.product_month_features(spark, awkward_data), "sales_amount_total"
        ),
        sum_column(trade.category_segment_sales(spark, awkward_data), "revenue"),
        sum_column(trade.store_daily_trend(spark, awkward_data), "revenue"),
        sum_column(rollup.filter("period = 'ALL' AND store_key IS NULL"), "revenue"),
        sum_column(
            rollup.filter("period LIKE '%Q%' AND store_key IS NOT NULL"), "revenue"
        ),
    ]
    assert dated_totals == pytest.approx(
        [sum_column(fact.filter("date_id IS NOT NULL"), "sales_amount")] * 6, abs=0.005
    )


@pytest.mark.parametrize(
    "operator", [dimensions.dim_customer, sales.top_products_per_store]
)
def test_scores_and_ranks_do_not_depend_on_partitioning(spark, awkward_data, operator):
    df = Dataset(spark, awkward_data).staged(SALES)
    layouts = df.coalesce(1), df.repartition(11).sortWithinPartitions(
        F.desc("sales_amount")
    )
    coalesced_rows, repartitioned_rows = (
        set(collect_rows(operator(layout).drop("units"))) for layout in layouts
    )
    assert coalesced_rows == repartitioned_rows


@pytest.mark.parametrize(
    "query",
    [
        ingest.ingest_sales,
        ingest.scan_xlsx,
        star.dim_date,
        customers.rfm_segmentation_anchored,
        trade.sales_cost_asof,
    ],
    ids=lambda query: query.__name__,
)
def test_results_do_not_depend_on_time_zone_or_ansi_mode(spark, awkward_data, query):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    other_session.conf.set("spark.sql.ansi.enabled", "false")
    assert_same_rows(query(other_session, awkward_data), query(spark, awkward_data), 0)


def test_monthly_features_are_sorted_by_month(spark, awkward_data):
    months = [
        row.month for row in features.features_monthly(spark, awkward_data).collect()
    ]
    assert months == sorted(months)
