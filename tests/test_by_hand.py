"""Tests for report queries on small synthetic inputs, with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tallyhouse.feeds import FEEDS
from tallyhouse.queries import customers, quality, trade
from tallyhouse.sources.dataset import Dataset
from tests.support import frames
from tests.support.compare import assert_same_rows

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def run(spark, monkeypatch):
    """Return a query runner that uses each feed's (columns, rows) as staged or raw data. Omitted feeds are empty."""

    def run_query(query, **feed_data):
        tables = {feed.name: feed_data.get(feed.name, ("", [])) for feed in FEEDS}
        monkeypatch.setattr(
            Dataset,
            "staged",
            lambda _, feed: frames.staged(spark, feed, *tables[feed.name]),
        )
        monkeypatch.setattr(
            Dataset,
            "raw",
            lambda _, feed: frames.make_extract_df(spark, feed, *tables[feed.name]),
        )
        return query(spark, "unused")

    return run_query


def test_ambiguous_number_audit(run):
    cells = [
        ("2,375",),
        ("-0.125",),
        ("1 2.500",),
        ("1234,567",),
        ("2,37",),
        (2.375,),
        (None,),
    ]
    result = run(quality.ambiguous_number_audit, sales=("quantity", cells))
    assert_same_rows(
        result.filter("text_cells > 0"),
        [("sales", "quantity", 5, 3, 1, 14750.0, 14.75)],
    )
    assert result.filter("total_as_thousands = 0").count() == 13


def test_quarantines_unparseable_cells(run):
    rows = [
        ("2024-02-30", "7%"),
        ("  ", " "),
        ("2/29/2024", "1.234,5"),
        (None, " n/a "),
    ]
    expected = [
        (1, "review_date", "2024-02-30", "bad_date"),
        (1, "bonus", "7%", "bad_number"),
    ]
    expected += [(4, "bonus", " n/a ", "bad_number")]
    assert_same_rows(
        run(quality.ingest_quarantine, hr=("review_date bonus", rows)),
        [("hr", *row) for row in expected],
    )


def test_ingest_reconciliation(run):
    rows = [
        ("2024-01-31", "2024-01-01", 10.0),
        ("2024-01-31", "junk", 3.0),
        ("2024-02-01", "1/1/2024", "10,00"),
    ]
    result = run(
        quality.ingest_reconciliation,
        sales=("received_at sale_date sales_amount", rows),
    )
    expected = [
        ("sales", JANUARY, 2, 2, 0, 1, 13.0, 0.0, 3.0),
        ("sales", FEBRUARY, 1, 0, 1, 0, 0.0, 10.0, 0.0),
    ]
    assert_same_rows(result, expected)


def test_record_id_conflicts(run):
    rows = (
        [(1, 5.0, "a")] * 2
        + [(2, 5.0, "a")] * 2
        + [(2, None, "A"), (3, 1.0, None)]
        + [(None, 1.0, None)] * 2
    )
    result = run(quality.record_id_conflicts, sales=("sale_id quantity note", rows))
    assert_same_rows(
        result, [("sales", 1, 2, 1, []), ("sales", 2, 3, 2, ["quantity", "note"])]
    )


def test_star_key_integrity(run):
    sales_rows = [("2024-01-01", 1, 7), ("2024-01-03", None, 7), (None, 2, None)]
    inventory_rows = [
        ("2024-01-02", "P1", 10),
        ("2024-01-04", "P1", 20),
        ("2024-01-03", "P9", 10),
        (None, "?", 10),
    ]
    result = run(
        quality.star_key_integrity,
        sales=("sale_date product_id customer_id", sales_rows),
        inventory=("snapshot_date product_code category_id", inventory_rows),
    )
    expected = [
        ("fact_sales", "date_id", 3, 1, 0, 0, 0, False),
        ("fact_sales", "product_key", 3, 0, 1, 0, 1, False),
        ("fact_sales", "customer_key", 3, 0, 1, 0, 0, True),
        ("fact_sales", "store_key", 3, 0, 3, 0, 0, True),
        ("fact_sales", "employee_key", 3, 0, 3, 0, 0, True),
        ("fact_inventory_snapshot", "date_id", 4, 1, 0, 1, 0, False),
        ("fact_inventory_snapshot", "product_key", 4, 0, 1, 1, 2, False),
    ]
    assert_same_rows(result, expected)


def test_product_coverage(run):
    sales_rows = [(1, 30.0), (1, None), (2, 10.0), (None, 99.0)]
    inventory_rows = [("PRD_0001",), ("p1",), ("P3",), ("P2 ",), (None,)]
    result = run(
        quality.product_coverage,
        sales=("product_id sales_amount", sales_rows),
        inventory=("product_code", inventory_rows),
    )
    assert_same_rows(result, [(2, 1, 1, 0.5, 0.75, 2)])


def test_staging_profile(run):
    result = run(
        quality.staging_profile,
        hr=("bonus", [(-2.0,), (0.0,), (-0.0,), (6.0,), (None,)]),
    )
    expected = [
        ("hr", "bonus", 5, 1, 1, 3, -2.0, 0.0, 6.0, 1.0, 3.0),
        ("hr", "salary", 5, 5, 0, 0, *[None] * 5),
    ]
    assert_same_rows(result.filter("column_name IN ('bonus', 'salary')"), expected)


def test_cohort_retention(run):
    rows = [
        (1, "2024-01-31", 5.0),
        (2, "2024-01-01", 1.0),
        (1, "2024-03-01", None),
        (3, "2024-02-02", -2.0),
    ]
    rows.append((4, None, 9.0))
    result = run(
        customers.customer_cohort_retention,
        sales=("customer_id sale_date sales_amount", rows),
    )
    expected = [
        (JANUARY, 0, 2, 2, 1.0, 6.0),
        (JANUARY, 2, 2, 1, 0.5, 0.0),
        (FEBRUARY, 0, 1, 1, 1.0, -2.0),
    ]
    assert_same_rows(result, expected)


def test_stock_cover_days(run):
    # The 90-day window ending on 30 March 2024 starts on 1 January.
    sales_rows = [
        (1, "2024-03-30 08:00", 4.0),
        (1, "2024-01-01", 6.0),
        (1, "2023-12-31 23:59", 99.0),
        (2, "2024-02-01", 1.0),
    ]
    inventory_rows = [
        ("P1", 1, "2024-03-30 23:00", 7.0),
        ("P1", 1, "2024-03-31", 99.0),
        ("p01", 2, "2020-01-01", -2.0),
    ]
    result = run(
        trade.stock_cover_days,
        sales=("product_id sale_date quantity", sales_rows),
        inventory=(
            "product_code warehouse_id snapshot_date stock_qty",
            [*inventory_rows, ("P3", 1, "2024-01-01", 1.0)],
        ),
    )
    assert_same_rows(
        result, [(1, 5.0, 10.0, 45.0), (2, None, 1.0, None), (3, 1.0, 0.0, None)]
    )


def test_department_monthly_metrics(run):
    rows = [
        (1, 7, 2.0, 100.0, 40.0, 4.0),
        (1, 7, 5.0, 300.0, 10.0, 1.0),
        (1, None, None, None, None, 9.0),
    ]
    rows = [("2024-01-15", *row) for row in [*rows, (None, 8, None, None, 0.0, 1.0)]]
    columns = "review_date department_id employee_id performance_score salary hours_worked overtime_hours"
    expected = [
        (1, JANUARY, 3, 1, 3.5, 200.0, None, 0.1),
        (None, JANUARY, 1, 1, None, None, None, None),
    ]
    assert_same_rows(run(trade.department_monthly, hr=(columns, rows)), expected)


def test_reorder_list(run):
    rows = [
        ("P1", 2, 9.0, 5.0),
        ("p01", 2, -1.0, 5.0),
        ("P2", 1, 0.0, 5.0),
        ("P2", 2, 0.0, None),
        ("P3", 1, 5.0, 5.0),
    ]
    rows = [
        (code, 4, datetime(2024, 1, day), stock, level)
        for code, day, stock, level in rows
    ]
    result = run(
        trade.reorder_list,
        inventory=(
            "product_code warehouse_id snapshot_date stock_qty reorder_level",
            rows,
        ),
    )
    expected = [
        (1, 4, datetime(2024, 1, 2), -1.0, 5.0, 6.0, True),
        (3, 4, datetime(2024, 1, 1), 5.0, 5.0, 0.0, False),
    ]
    assert_same_rows(result, expected)


def test_segment_migration(run):
    # As the only customer, customer 1 has an RFM score of 5 + 1 + 1. It drops to 1 + 1 + 1 once a more recent,
    # more frequent and higher-spending customer appears and scores 5 + 5 + 5.
    rows = [
        (1, 1, "2021-06-01", 1.0),
        (2, 2, "2023-06-01", 5.0),
        (3, 2, "2023-07-01", 5.0),
        (4, 3, None, 1.0),
    ]
    result = run(
        customers.segment_migration,
        sales=("sale_id customer_id sale_date sales_amount", rows),
    )
    assert_same_rows(
        result,
        [
            (2021, "New", "Regular", 1),
            (2023, "Regular", "At Risk", 1),
            (2023, "New", "VIP", 1),
        ],
    )


def test_revenue_ranking_distinguishes_tiny_differences(run):
    rows = [
        (1, 4e-10),
        (2, 1.0000000001),
        (3, 1.0000000004),
        (4, 0.1),
        (4, 0.2),
        (4, -0.3),
        (None, 5.0),
    ]
    result = run(
        customers.customer_revenue_pareto, sales=("customer_id sales_amount", rows)
    )
    assert_same_rows(
        result,
        [(3, 1.0000000004, 1, 0.5), (2, 1.0000000001, 2, 1.0), (1, 4e-10, 3, 1.0)],
    )
