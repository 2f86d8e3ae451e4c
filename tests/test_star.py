"""Dimensions, facts, monthly features and inventory reports, checked against hand-computed results."""

from datetime import date, datetime, timedelta

from tallyhouse.feeds import HR, INVENTORY, SALES
from tallyhouse.operators import dimensions, facts, features, inventory, rfm
from tallyhouse.runtime import local_frame
from tests.support import frames
from tests.support.compare import assert_same_rows, collect_rows

SALE = "sale_id customer_id sale_date sales_amount"


def test_rfm_assigns_segments_at_each_threshold(spark):
    rows = [
        (1, n, datetime(2023, 12, 31) - timedelta(10 * (n - 1)), 100.0)
        for n in range(1, 6)
        for _ in range(6 - n)
    ]
    segmentation = rfm.Segmentation.of_sales(frames.sales(spark, SALE, rows))
    assert_same_rows(
        dimensions.customer_dimension(segmentation),
        [
            (0, *[None] * 8),
            (1, 1, 5, 500.0, 5, 5, 5, 15, "VIP"),
            (2, 11, 4, 400.0, 4, 4, 4, 12, "VIP"),
            (3, 21, 3, 300.0, 3, 3, 3, 9, "Loyal"),
            (4, 31, 2, 200.0, 2, 2, 2, 6, "Regular"),
            (5, 41, 1, 100.0, 1, 1, 1, 3, "At Risk"),
        ],
    )
    cutoffs = {
        "recency_days": (9.0, 17.0, 25.0, 33.0),
        "frequency": (1.8, 2.6, 3.4, 4.2),
    }
    cutoffs["monetary"] = (180.0, 260.0, 340.0, 420.0)
    expected = [
        (metric, 20 * n, cutoff, n)
        for metric in cutoffs
        for n, cutoff in enumerate(cutoffs[metric], 1)
    ]
    assert_same_rows(segmentation.cut_report(), expected)


def test_anonymous_sales_advance_reference_date_and_map_to_unknown_segment(spark):
    rows = [
        (1, 1, "2024-01-01 12:00", 0.1),
        (None, 1, None, 0.2),
        (3, 2, None, 0.3),
        (4, None, "2024-01-11", 0.4),
    ]
    segmentation = rfm.Segmentation.of_sales(frames.sales(spark, SALE, rows))
    actual = segmentation.segments().select(
        "customer_id", "recency_days", "frequency", "r_score", "m_score"
    )
    assert_same_rows(actual, [(1, 10, 1, 5, 1), (2, None, 1, 1, 1)])
    assert ("UNKNOWN", 0, 1, 0.4, 0.4) in collect_rows(
        segmentation.revenue_by_segment()
    )


def test_dim_date_includes_last_day_regardless_of_time_of_day(spark):
    sales = frames.sales(
        spark, "sale_date", [("2024-02-28 23:00",), (None,), ("2024-03-03 01:00",)]
    )
    days = collect_rows(dimensions.dim_date(sales).select("date_id", "is_weekend"))
    assert days == [
        (20240228, False),
        (20240229, False),
        (20240301, False),
        (20240302, True),
        (20240303, True),
    ]
    assert dimensions.dim_date(sales.filter("sale_date IS NULL")).isEmpty()


def test_dim_product_keeps_all_complete_versions_and_current_keeps_latest(spark):
    sales = frames.sales(spark, "product_id", [(84,), (84,), (7,), (12345,), (None,)])
    snapshots = [
        ("PRD_0084", 1, "2024-01-01"),
        ("PRD_0084", 2, None),
        ("X7", None, None),
        ("PRD_0099", 3, None),
    ]
    snapshots = frames.inventory(
        spark, "product_code category_id snapshot_date", snapshots
    )
    common = [
        (0, 0, "UNKNOWN", None),
        (7, 7, "PRD_0007", None),
        (12345, 12345, "PRD_12345", None),
    ]
    assert_same_rows(
        dimensions.dim_product(sales, snapshots),
        [*common, (84, 84, "PRD_0084", 1), (84, 84, "PRD_0084", 2)],
    )
    expected_current = [(*row, 0) for row in common] + [(84, 84, "PRD_0084", 1, 2)]
    assert_same_rows(dimensions.dim_product_current(sales, snapshots), expected_current)


def test_existing_zero_key_replaces_unknown_member(spark):
    stores = dimensions.dim_store(
        frames.sales(spark, "store_id", [(0,), (3,), (None,)])
    )
    assert_same_rows(stores, [(0, 0, "Store 0", "retail"), (3, 3, "Store 3", "retail")])


def test_with_unknown_member_is_idempotent(spark):
    dim_df = dimensions.with_unknown_member(
        local_frame(spark, [], "k long, a string, b int"), "k", a="?", absent=1
    )
    assert collect_rows(dimensions.with_unknown_member(dim_df, "k")) == [(0, "?", None)]


def test_first_department_uses_file_order_and_falls_back_to_record_id(spark):
    rows = [(1, 9, None, 10.0), (3, 9, 5, 20.0), (2, 9, 6, None)]
    reviews = frames.hr(spark, "record_id employee_id department_id salary", rows)
    assert collect_rows(dimensions.employee_profile(reviews)) == [(9, 5, 15.0, None)]
    assert collect_rows(dimensions.employee_profile(reviews.drop("row_no"))) == [
        (9, 6, 15.0, None)
    ]


def test_fact_sales_keeps_rows_with_null_date_and_keys(spark):
    fact = facts.fact_sales(frames.sales(spark, "sales_amount", [(-5.0,)]))
    assert collect_rows(fact) == [
        (None, None, 0, 0, 0, 0, None, None, None, -5.0, None)
    ]


def test_all_null_month_has_zero_totals_and_null_means(spark):
    sales = frames.sales(
        spark, "sale_date quantity", [("2024-01-31 23:59", None), (None, 5.0)]
    )
    assert collect_rows(features.aggregate_monthly(sales, SALES)) == [
        (date(2024, 1, 1), 0.0, 0.0, None, None)
    ]


def test_stockout_and_reorder_gap_metrics_skip_nulls_per_row(spark):
    rows = [
        ("2024-01-05", *levels)
        for levels in [(0.0, 5.0), (-1.0, None), (10.0, 3.0), (None, 2.0)]
    ]
    snapshots = frames.inventory(spark, "snapshot_date stock_qty reorder_level", rows)
    assert collect_rows(features.aggregate_monthly(snapshots, INVENTORY)) == [
        (date(2024, 1, 1), 3.0, 2.0, 1.0, None, 0.0)
    ]


def test_overtime_indicator_ignores_hours_worked(spark):
    rows = [
        (f"2024-0{month}-01", overtime, 40.0)
        for month, overtime in enumerate([4.0, 0.0, None, -1e-9], 1)
    ]
    monthly_df = features.aggregate_monthly(
        frames.hr(spark, "review_date overtime_hours hours_worked", rows), HR
    ).orderBy("month")
    assert [row.overtime_ratio for row in monthly_df.collect()] == [
        4 / (4 + 1e-9),
        0.0,
        None,
        None,
    ]


def test_monthly_features_are_zero_for_missing_feed_and_null_for_empty_feed(spark):
    sales = frames.sales(spark, "sale_date", [("2024-01-05",)])
    snapshots = frames.inventory(spark, "snapshot_date", [("2024-02-05",)])
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)

    def get_avg_salaries(sales, hr):
        return features.features_monthly(sales, hr, snapshots).select(
            "month", "salary_avg"
        )

    assert_same_rows(get_avg_salaries(sales, None), [(january, 0.0), (february, None)])
    assert_same_rows(
        get_avg_salaries(sales, frames.hr(spark, "", [])),
        [(january, None), (february, None)],
    )
    assert_same_rows(
        get_avg_salaries(frames.sales(spark, "sale_date", [(None,)]), None),
        [(february, None)],
    )
    assert get_avg_salaries(sales.limit(0), None).isEmpty()


def test_stockout_episodes_span_month_and_year_boundaries(spark):
    levels = {
        "2023-11-30": 0,
        "2024-01-02": -1,
        "2024-01-03": 5,
        "2024-01-04": 0,
        "2024-01-06": 2,
        "2024-01-31": 0,
    }
    levels |= {"2024-02-10": 0, "2024-03-01": 9, "2024-03-02": 0}
    rows = [
        ("P1", 1, day, float(stock))
        for day, stock in [("2024-01-02", 99), *levels.items()]
    ]
    snapshots = frames.inventory(
        spark, "product_code warehouse_id snapshot_date stock_qty", rows
    )
    episodes = (
        inventory.find_stockout_episodes(snapshots).orderBy("started_at").collect()
    )
    actual = [
        (f"{row.started_at:%m-%d}", row.snapshots, row.days_out) for row in episodes
    ]
    assert actual == [
        ("11-30", 2, 34),
        ("01-04", 1, 2),
        ("01-31", 2, 30),
        ("03-02", 1, None),
    ]


def test_detects_multiple_stockouts_within_one_day(spark):
    hourly_stock = [0, 1, 0, 0, 1, 1, 0, 1, 0]
    rows = [
        ("P1", 1, datetime(2024, 1, 1, hour), float(stock))
        for hour, stock in enumerate(hourly_stock)
    ]
    snapshots = frames.inventory(
        spark, "product_code warehouse_id snapshot_date stock_qty", rows
    )
    episodes = inventory.find_stockout_episodes(snapshots).selectExpr(
        "hour(started_at)", "hour(restocked_at)", "snapshots"
    )
    assert_same_rows(episodes, [(0, 1, 1), (2, 4, 2), (6, 7, 1), (8, None, 1)])


def test_gross_profit_uses_unit_cost_as_of_sale_date(spark):
    costs = [
        ("P1", "2024-01-10", 1.0),
        ("P1", "2024-01-10", 2.0),
        ("P1", "2024-02-01", None),
        ("1", "2024-04-20", 5.0),
    ]
    sale_rows = [
        (1, day, 1.0, 10.0)
        for day in ("2024-01-09", "2024-01-10", "2024-04-19", "2024-04-21")
    ]
    profit = inventory.gross_profit_at_cost(
        frames.sales(spark, "product_id sale_date quantity sales_amount", sale_rows),
        frames.inventory(spark, "product_code snapshot_date unit_cost", costs),
    )
    january = date(2024, 1, 1)
    april = date(2024, 4, 1)
    assert_same_rows(
        profit, [(1, january, 2, 1, 10.0, 2.0, 8.0), (1, april, 2, 2, 20.0, 7.0, 13.0)]
    )
