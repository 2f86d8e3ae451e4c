"""Incremental loads: arbitrary batching, out-of-order and duplicate deliveries, and recovery from failed runs."""

from dataclasses import replace
from datetime import date

import pytest

from tallyhouse.feeds import FEEDS, HR, SALES
from tallyhouse.operators import dimensions
from tallyhouse.plans.control import JobStopped, RunControl
from tallyhouse.plans.dimension_merge import (
    CustomerDimension,
    EmployeeHistory,
    ProductDimension,
)
from tallyhouse.plans.fact_merge import InventoryFact, MonthlySales, SalesFact
from tallyhouse.plans.releases import (
    ReleaseCheckError,
    VersionedWarehouse,
    check_fact_counts,
)
from tallyhouse.plans.retention import expire_versions
from tallyhouse.plans.staging_merge import union_in_file_order, merge_delivery
from tallyhouse.plans.star import STAR, store_star
from tallyhouse.sources.dataset import Dataset
from tests.support import frames
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import crash_when_publishing

SALE = "sale_id sale_date sales_amount"


def test_staging_merge_inserts_new_rows_exactly_once(spark, staging):
    table = staging.table(SALES, by_month=True)
    staging.write(
        SALES,
        frames.sales(
            spark,
            SALE,
            [(1, "2024-01-01", 1.0), (1, "2024-01-01", 1.0), (2, None, 2.0)],
        ),
    )
    batch = frames.sales(
        spark,
        SALE,
        [
            (1, "2024-01-01", 1.0),
            (1, "2024-01-01", 9.0),
            (2, None, 2.0),
            (3, None, 3.0),
        ],
    )
    with crash_when_publishing("stg_sales"):
        merge_delivery(table, batch, "monday")
    inserted_counts = [
        merge_delivery(table, batch, name)
        for name in ("monday", "monday", "monday, sent again")
    ]
    assert inserted_counts == [2, 0, 0]
    assert sorted(row.sales_amount for row in staging.read(SALES).collect()) == [
        1,
        1,
        2,
        3,
        9,
    ]
    assert set(table.version().applied) == {"monday", "monday, sent again"}


@pytest.mark.parametrize("order", [("early", "late"), ("late", "early", "late again")])
def test_sales_upsert_rewrites_only_affected_months(spark, warehouse, order):
    history = [
        (1, "2024-01-05", 10.0),
        (1, "2024-01-06", 11.0),
        (2, "2024-02-05", 20.0),
        (None, "2024-02-06", 5.0),
    ]
    early = [
        (1, "2024-04-01", 12.0),
        (3, "2024-03-01", 30.0),
        (None, "2024-02-01", 7.0),
    ]
    late = [(1, "2024-03-02", None), (3, "2024-03-01", 31.0)]
    deliveries = {
        "early": frames.sales(spark, SALE, early),
        "late": frames.sales(spark, SALE, late, first_row_no=100),
    }
    fact = SalesFact(warehouse)
    monthly_sales = MonthlySales(warehouse)
    fact.load_history(frames.sales(spark, SALE, history))
    monthly_sales.refresh()
    february_folders = fact.table.version().folders["202402"]

    with crash_when_publishing("fact_sales"):
        fact.apply(deliveries["early"], "early")
    assert fact.read().count() == len(history)
    for name in order:
        fact.apply(deliveries[name.split()[0]], name)
    monthly_sales.refresh()
    monthly_sales.refresh()

    unchanged = [(2, 20240205, 20.0, "kept"), (None, 20240206, 5.0, "kept")]
    changed = [(1, 20240302, None, "updated"), (3, 20240301, 31.0, "inserted")]
    assert_same_rows(
        fact.read().select("sale_id", "date_id", "sales_amount", "change"),
        unchanged + changed,
    )
    assert fact.table.version().folders["202402"] == february_folders
    assert collect_rows(fact.quarantine.read().select("sales_amount", "delivery")) == [
        (7.0, "early")
    ]
    totals = monthly_sales.table.read().select(
        "month", "sales_amount_total", "refreshed"
    )
    assert_same_rows(
        totals, [(date(2024, 2, 1), 25.0, False), (date(2024, 3, 1), 31.0, True)]
    )


def test_inventory_upsert_keeps_last_daily_snapshot_regardless_of_load_order(
    spark, warehouse
):
    def make_df(*rows):
        return frames.inventory(
            spark, "row_no snapshot_date product_code warehouse_id stock_qty", rows
        )

    history = make_df(
        (90, "2024-01-05 20:00", "P1", 1, 1.0),
        (91, "2024-02-05", "P0", 0, 2.0),
        (92, None, "P1", 1, 0.0),
    )
    early = make_df((3, "2024-01-05", "P1", 1, 3.0), (4, "2024-01-05", "?", 1, 4.0))
    late = make_df((8, "2024-01-05 06:00", "p01", 1, None))
    fact = InventoryFact(warehouse)
    fact.load_history(history)
    february_folders = fact.table.version().folders["202402"]
    for name, df in (("late", late), ("early", early), ("early", early)):
        fact.apply(df, name)
    stored_df = fact.table.read().select(
        "date_id", "product_key", "stock_qty", "origin"
    )
    assert_same_rows(
        stored_df, [(20240105, 1, None, "raw"), (20240205, 0, 2.0, "staged")]
    )
    assert fact.table.version().folders["202402"] == february_folders
    assert sorted(row.row_no for row in fact.quarantine.read().collect()) == [4, 92]


def test_product_merge_replaces_placeholders_and_matches_earlier_inventory(
    spark, warehouse
):
    def make_inputs(sale_rows, snapshots):
        return frames.sales(spark, "product_id", sale_rows), frames.inventory(
            spark, "product_code category_id", snapshots
        )

    products = ProductDimension(warehouse)
    products.load_history(*make_inputs([(1,)], [("P2", 20)]))
    delivery = make_inputs([(2,), (0,)], [("P1", 10)])
    with crash_when_publishing("dim_product"):
        products.apply(*delivery, "monday")
    products.apply(*delivery, "monday")
    products.apply(*delivery, "monday, sent again")
    changes = {
        row.product_code: row.change for row in products.changes_since(1).collect()
    }
    assert changes == {
        "UNKNOWN": "removed",
        "PRD_0001": "removed",
        "PRD_0000": "added",
        "P1": "added",
        "P2": "added",
    }
    assert products.table.read().count() == 3


def test_late_arriving_reviews_split_and_merge_scd2_versions(spark, warehouse):
    def make_reviews(*rows):
        dated_rows = [
            (employee, f"2024-0{month}-01", department)
            for employee, month, department in rows
        ]
        return frames.hr(spark, "employee_id review_date department_id", dated_rows)

    history = EmployeeHistory(warehouse)
    history.load_history(
        make_reviews(
            (1, 1, 10), (1, 5, 10), (2, 1, 10), (2, 3, 20), (2, 5, 10), (3, 1, 30)
        )
    )
    late_reviews = make_reviews((1, 3, 20), (2, 3, 10))
    with crash_when_publishing("dim_employee_history"):
        history.apply(late_reviews, "monday")
    history.apply(late_reviews, "monday")
    history.apply(late_reviews, "monday, sent again")
    versions = history.table.read().selectExpr(
        "employee_key", "version_no", "department_id", "month(valid_to)"
    )
    assert_same_rows(
        versions,
        [
            (1, 1, 10, 3),
            (1, 2, 20, 5),
            (1, 3, 10, None),
            (2, 1, 10, None),
            (3, 1, 30, None),
        ],
    )


def test_incremental_customer_refresh_matches_full_rebuild(spark, warehouse):
    rows = [
        (n, n % 7 + n // 30, f"2024-{n // 4 + 1:02d}-01", n * 1.1) for n in range(44)
    ]

    def make_sales(sale_rows):
        return frames.sales(
            spark, "sale_id customer_id sale_date sales_amount", sale_rows
        )

    customers = CustomerDimension(warehouse, make_sales(rows[:20]).drop("row_no"))
    customers.load_history()
    initial_labels = dict(
        customers.table.read().select("customer_key", "segment_label").collect()
    )
    for table in ("customer_totals", "dim_customer"):
        with crash_when_publishing(table):
            customers.apply(make_sales(rows[15:35]), "monday")
    customers.apply(make_sales(rows[15:35]), "monday")
    customers.apply(make_sales(rows[30:]), "tuesday")
    customers.apply(make_sales(rows[30:]), "tuesday")
    stored_df = customers.table.read()
    assert_same_rows(
        stored_df.drop("previous_label"), dimensions.dim_customer(make_sales(rows))
    )
    assert all(
        row.previous_label == initial_labels.get(row.customer_key)
        for row in stored_df.collect()
    )

    customers.close_refresh()
    customers.apply(make_sales([(99, 1, "2025-01-01", 500.0)]), "next quarter")
    labels = customers.table.read().select("customer_key", "previous_label")
    assert_same_rows(labels, stored_df.select("customer_key", "segment_label"))


def test_overwritten_extract_is_treated_as_new_delivery(spark, staging, tmp_path):
    data = Dataset(spark, tmp_path)
    table = staging.table(SALES, by_month=True)
    for sale_id in (1, 2):
        frames.make_extract_df(spark, SALES, "sale_id", [(sale_id,)]).write.parquet(
            data.extract_path(SALES), "overwrite"
        )
        assert [
            merge_delivery(table, data.delivered(SALES), data.delivery_name(SALES))
            for _ in range(2)
        ] == [1, 0]


def test_version_is_published_atomically_and_can_be_restored(spark, tmp_path):
    v1_feeds = {
        "sales": frames.sales(spark, SALE, [(1, "2024-01-01", 1.0)]),
        "inventory": frames.inventory(spark, "", []),
        "hr": frames.hr(
            spark, "row_no employee_id department_id", [(2**63 - 1, 1, 10)]
        ),
    }
    additions = v1_feeds | {
        "hr": frames.hr(spark, "row_no employee_id department_id", [(-(2**63), 1, 20)])
    }
    v2_feeds = {
        feed: union_in_file_order(v1_feeds[feed], additions[feed]) for feed in v1_feeds
    }
    releases = VersionedWarehouse(spark, tmp_path)
    assert releases.rebuild(v1_feeds) == 1
    reader = releases.open()

    with pytest.raises(JobStopped):
        releases.rebuild(
            v2_feeds, RunControl(stop_before=lambda table: table.startswith("dim_"))
        )
    with pytest.raises(ReleaseCheckError, match="fact_sales has 1 rows, but 2"):
        check_fact_counts(reader, v2_feeds)
    assert releases.current_version() == 1

    assert releases.rebuild(v2_feeds) == 2
    assert (
        reader.read("fact_sales").count(),
        releases.open().read("fact_sales").count(),
    ) == (1, 2)
    assert (
        releases.open()
        .read("dim_employee")
        .filter("employee_key = 1")
        .first()
        .department_id
        == 10
    )
    releases.restore(1)
    assert (
        releases.open().read("fact_sales").count(),
        releases.open(2).read("fact_sales").count(),
    ) == (1, 2)
    with pytest.raises(FileNotFoundError, match="Version 3"):
        releases.restore(3)

    assert (
        expire_versions(releases).files > 0 and len(list(tmp_path.glob("build-*"))) == 2
    )
    releases.restore(2)
    assert [expire_versions(releases).bytes > 0 for _ in range(2)] == [True, False]
    assert releases.open().read("fact_sales").count() == 2
    for operation in (releases.open, releases.restore):
        with pytest.raises(FileNotFoundError, match="freed"):
            operation(1)


@pytest.fixture
def odd_staging(spark):
    """Return staged feeds with edge cases: duplicate rows and IDs, null keys, and an empty feed."""
    sale = (1, "2024-01-01", 1.0, 7, 7, 7)
    review = (1, 10, 100.0)
    return {
        "sales": frames.sales(
            spark, f"{SALE} customer_id product_id store_id", [sale, sale, (None,) * 6]
        ),
        "inventory": frames.inventory(spark, "", []),
        "hr": frames.hr(
            spark, "employee_id department_id salary", [review, review, (None,) * 3]
        ),
    }


def test_fact_with_missing_rows_is_not_published(
    spark, tmp_path, monkeypatch, odd_staging
):
    releases = VersionedWarehouse(spark, tmp_path)
    releases.rebuild(odd_staging)
    faulty_star = [
        replace(t, operator=lambda df: df.filter("row_no > 1")) if t.is_fact else t
        for t in STAR
    ]
    monkeypatch.setattr("tallyhouse.plans.releases.STAR", faulty_star)
    with pytest.raises(ReleaseCheckError, match="fact_sales has 2 rows, but 3"):
        releases.rebuild(odd_staging)
    assert (releases.current_version(), releases.open().read("fact_sales").count()) == (
        1,
        3,
    )


def test_fact_with_missing_files_is_not_published(
    spark, tmp_path, monkeypatch, odd_staging
):
    def store_then_delete_fact_files(*args, **kwargs):
        store_star(*args, **kwargs)
        for file in tmp_path.glob("build-*/fact_sales/*/*.parquet"):
            file.unlink()

    releases = VersionedWarehouse(spark, tmp_path)
    monkeypatch.setattr(
        "tallyhouse.plans.releases.store_star", store_then_delete_fact_files
    )
    with pytest.raises(ReleaseCheckError, match="fact_sales has 0 rows, but 3"):
        releases.rebuild(odd_staging)
    assert releases.current_version() == 0


@pytest.mark.parametrize(
    "products",
    [[7, 7, 8, None], [0, 7], []],
    ids=["odd keys", "product 0 is sold", "no sales"],
)
def test_reused_dimensions_match_full_rebuild_after_retention(
    spark, tmp_path, warehouse, odd_staging, products
):
    def make_feeds(*snapshots):
        return odd_staging | {
            "sales": sales,
            "inventory": frames.inventory(spark, "product_code category_id", snapshots),
        }

    sale_rows = [(1, "2024-01-01", 1.0, key, key, key) for key in products]
    sales = frames.sales(spark, f"{SALE} customer_id product_id store_id", sale_rows)
    updated_feeds = make_feeds(
        ("PRD_0", 3), ("PRD_0", 3), ("PRD_8", 3), ("UNKNOWN", 3), (None, None)
    )
    releases = VersionedWarehouse(spark, tmp_path / "releases")
    releases.rebuild(make_feeds(("PRD_7", 1), ("OLD_7", 2)))
    releases.rebuild(updated_feeds, unchanged=[SALES, HR])
    releases.rebuild(updated_feeds, unchanged=FEEDS)
    expire_versions(releases)
    assert len(list(tmp_path.glob("releases/build-*"))) == 1

    store_star(updated_feeds, warehouse)
    for table in STAR:
        reused_df = releases.open().read(table.name)
        rebuilt_df = warehouse.read(table.name)
        assert reused_df.dtypes == rebuilt_df.dtypes
        assert_same_rows(reused_df, rebuilt_df)


def test_feed_marked_unchanged_is_rejected_if_row_count_increased(
    spark, tmp_path, odd_staging
):
    releases = VersionedWarehouse(spark, tmp_path)
    sales = odd_staging["sales"]
    releases.rebuild(odd_staging)
    with pytest.raises(
        ReleaseCheckError, match="'sales' is not unchanged: it had 3 rows, and has 6"
    ):
        releases.rebuild(
            odd_staging | {"sales": union_in_file_order(sales, sales)},
            unchanged=[SALES],
        )
    assert releases.current_version() == 1
