"""Tests for streaming jobs, including recovery from a crash before or after a micro-batch is published."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.feeds import HR, INVENTORY, SALES
from tallyhouse.plans import hr_files
from tallyhouse.plans.ingest import ingest_workbooks
from tallyhouse.streaming import core, loads, summaries
from tallyhouse.streaming.landing import ParquetLandingZone, XlsxLandingZone
from tests.support import frames
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.faults import crash_when_publishing
from tests.support.xlsx import workbook

SALE = "sale_id sale_date sales_amount"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends any given rows to the landing zone and runs a job on all available data."""
    landing = ParquetLandingZone(spark, str(tmp_path / "landing"))

    def run_job(job, target, df=None):
        if df is not None:
            df.write.mode("append").parquet(landing.folder)
        job(
            landing, target, str(tmp_path / "checkpoint"), availableNow=True
        ).awaitTermination()

    return run_job


@pytest.mark.parametrize(
    "after", [False, True], ids=["dies before publishing", "dies after publishing"]
)
def test_replayed_batch_is_written_once_and_later_duplicates_are_dropped(
    spark, warehouse, deliver, after
):
    def load_sales(*rows):
        deliver(
            loads.start_fact_sales,
            warehouse,
            frames.make_extract_df(spark, SALES, SALE, rows),
        )

    load_sales((1, "2024-01-01", 1.5), (1, "1/1/2024", "1,50"))
    with crash_when_publishing("fact_sales", after):
        load_sales((2, "2001-01-01", 2.0), (None, None, None))
    load_sales((1, "2024-01-01", 1.5), (2, "2001-01-01", 2.0), (2, "junk", 2.0))
    stored_df = warehouse.read("fact_sales").select("sale_id", "date_id")
    assert_same_rows(stored_df, [(1, 20240101), (2, 20010101), (2, None), (None, None)])


@pytest.mark.parametrize(
    "table", ["feature_totals", "features_monthly", "seen_features_monthly"]
)
def test_monthly_features_recover_from_crash_before_publishing_each_table(
    spark, warehouse, tmp_path, table
):
    feed_dfs = {
        "sales": frames.make_extract_df(
            spark,
            SALES,
            SALE,
            [(1, "2024-01-05", 10.0), (1, "1/5/2024", "10,0"), (2, "?", 7.0)],
        ),
        "inventory": frames.make_extract_df(
            spark, INVENTORY, "snapshot_date stock_qty", [("2024-02-01", 0.0)]
        ),
        "hr": frames.make_extract_df(
            spark,
            HR,
            "review_date salary",
            [("2024-01-09", 100.0), ("2024-01-09", 300.0)],
        ),
    }
    landing_zones = {
        name: ParquetLandingZone(spark, str(tmp_path / name)) for name in feed_dfs
    }
    for name in feed_dfs:
        feed_dfs[name].write.parquet(landing_zones[name].folder)

    def run_stream():
        query = summaries.start_features_monthly(
            landing_zones, warehouse, tmp_path / "progress", availableNow=True
        )
        query.awaitTermination()

    with crash_when_publishing(table):
        run_stream()
    run_stream()
    actual_df = warehouse.read("features_monthly").select(
        "month", "sales_amount_total", "salary_avg", "inv_stockouts"
    )
    assert_same_rows(
        actual_df,
        [(date(2024, 1, 1), 10.0, 200.0, None), (date(2024, 2, 1), None, None, 1.0)],
    )


def test_single_row_batch_appends_one_digest_and_one_delta_until_compaction(
    spark, warehouse, deliver, monkeypatch
):
    def load_and_get_versions(*rows):
        sales_df = frames.make_extract_df(
            spark,
            SALES,
            f"customer_id {SALE} note",
            [(*row, "x" * 30_000) for row in rows],
        )
        deliver(summaries.start_customer_totals, warehouse, sales_df)
        return totals_table.version(), digest_table.version()

    monkeypatch.setattr(core, "MAX_DELTAS", 2)
    totals_table = warehouse.table("live_customer_totals")
    digest_table = warehouse.table("seen_live_customer_totals")
    initial_versions = load_and_get_versions(
        (1, 1, "2024-01-01", 1.0), (2, 2, "2024-02-01", 2.0)
    )
    for before, after in zip(
        initial_versions, load_and_get_versions((1, 3, "2024-01-02", 4.0))
    ):
        assert (
            set(before.folders_of()) < set(after.folders_of())
            and after.rows_written == 1
        )
    assert [
        (len(row), len(row["_digest"])) for row in digest_table.read().collect()
    ] == [(2, 32)] * 3

    compacted_version, _ = load_and_get_versions(
        (1, 3, "2024-01-02", 4.0), (2, 4, "2024-01-03", 8.0)
    )
    assert len(compacted_version.folders_of()) == 2
    assert_same_rows(
        summaries.read_live_totals(warehouse).select("customer_id", "frequency"),
        [(1, 2), (2, 2)],
    )


def test_inventory_snapshot_does_not_rewrite_other_warehouse_partitions(
    spark, warehouse, deliver
):
    def load_and_list_files(snapshot_date, *warehouse_ids):
        rows = [
            ("P1", warehouse_id, snapshot_date, 1.0) for warehouse_id in warehouse_ids
        ]
        snapshot_df = frames.make_extract_df(
            spark, INVENTORY, "product_code warehouse_id snapshot_date stock_qty", rows
        )
        deliver(summaries.start_inventory_position, warehouse, snapshot_df)
        return set(warehouse.read("inventory_position").inputFiles())

    files_before = load_and_list_files("2024-01-01", 1, 2, 3)
    files_after = load_and_list_files("2024-01-02", 2)
    assert (len(files_before & files_after), len(files_after)) == (2, 3)


def test_hr_files_are_ordered_by_path_regardless_of_arrival_order(
    spark, staging, warehouse, tmp_path
):
    folder = tmp_path / "drop" / "hr"
    folder.mkdir(parents=True)
    for name, department_ids in (("b.xlsx", [20, 10]), ("a 100%.xlsx", [None, 10])):
        (folder / name).write_bytes(
            workbook(
                [["Employee_ID", "Department_ID"], *([1, n] for n in department_ids)]
            )
        )
        landing = XlsxLandingZone(spark, str(folder.parent))
        hr_files.start_workbook_stream(
            landing, staging, warehouse, tmp_path / "progress", availableNow=True
        ).awaitTermination()
    streamed_df = staging.read(HR)
    employees_df = warehouse.read("dim_employee")
    assert employees_df.filter("employee_key = 1").first().department_id == 10
    assert_same_rows(
        hr_files.load_workbooks(str(folder), staging, warehouse), employees_df
    )
    assert_same_rows(staging.read(HR), streamed_df)


def test_sale_lateness_is_based_on_first_arrival(spark, warehouse, deliver):
    def load_sales(*rows):
        dated_rows = [(*row, "2024-01-01 23:00:00") for row in rows]
        sales_df = frames.make_extract_df(
            spark,
            SALES,
            "row_no received_at sale_id sales_amount sale_date",
            dated_rows,
        )
        deliver(summaries.start_daily_sales, warehouse, sales_df)

    with crash_when_publishing("daily_sales", after=True):
        load_sales((2, "2024-03-01", 1, 10.0), (1, "2024-01-08 23:59", 1, 10.0))
    load_sales((3, "2024-01-09", 2, 5.0), (4, "2025-01-01", 1, 10.0))
    assert collect_rows(warehouse.read("daily_sales")) == [
        (date(2024, 1, 1), 0, 1, 10.0, 1, 5.0)
    ]


def test_customer_totals_count_a_replayed_batch_once(spark, warehouse, deliver):
    df = frames.make_extract_df(
        spark,
        SALES,
        f"customer_id {SALE}",
        [(7, 1, "2024-05-01", 1.0), (7, 2, "2020-01-01", 2.0)],
    )
    with crash_when_publishing("live_customer_totals", after=True):
        deliver(summaries.start_customer_totals, warehouse, df)
    deliver(summaries.start_customer_totals, warehouse)
    summaries.publish_segments(warehouse)
    assert collect_rows(warehouse.read("customer_segments")) == [
        (7, datetime(2024, 5, 1), 1, 2, 3.0, 5, 1, 1, 7, "Regular")
    ]


def test_older_inventory_snapshot_does_not_overwrite_newer_one(
    spark, warehouse, deliver
):
    def load_and_get_statuses(row_no, snapshot_date, stock_qty):
        columns = "product_code warehouse_id snapshot_date stock_qty reorder_level"
        snapshot_df = frames.make_extract_df(
            spark,
            INVENTORY,
            columns,
            [("P1", 1, snapshot_date, stock_qty, 5.0)],
            row_no,
        )
        deliver(summaries.start_inventory_position, warehouse, snapshot_df)
        return [row.status for row in warehouse.read("inventory_position").collect()]

    assert load_and_get_statuses(1, "2024-02-01", 5.0) == ["reorder"]
    assert load_and_get_statuses(2, "2024-01-01", 50.0) == ["reorder"]
    assert load_and_get_statuses(3, "2024-02-01", 0.0) == ["stockout"]


def test_workbook_stream_continues_from_batch_load(spark, staging, deliver):
    def make_sales_workbook(*sale_ids):
        return workbook(
            [["Sale_ID", "Sale_Date"], *([n, datetime(2024, n, 1)] for n in sale_ids)]
        )

    def stream_workbooks(first_id, *files):
        deliver(
            loads.start_workbook_ingest,
            staging,
            frames.workbooks(spark, files, first_id),
        )

    ingest_workbooks(
        frames.workbooks(
            spark,
            [
                ("sales", make_sales_workbook(1)),
                ("inventory", make_sales_workbook()),
                ("hr", make_sales_workbook()),
            ],
        ),
        staging,
    )
    with crash_when_publishing("stg_hr"):
        stream_workbooks(
            10,
            ("sales", make_sales_workbook(1, 2)),
            ("hr", workbook([["Salary"], [5]])),
            ("hr", b""),
        )
    stream_workbooks(20, ("sales", make_sales_workbook(2, 3)))
    assert_same_rows(
        staging.read(SALES).select("sale_id", "workbook_id"), [(1, 1), (2, 10), (3, 20)]
    )
    assert [
        row.workbook_id for row in staging.quarantine("workbooks").read().collect()
    ] == [12]


def test_new_workbook_files_are_staged_regardless_of_modification_time(
    spark, staging, tmp_path
):
    landing = XlsxLandingZone(spark, str(tmp_path / "drop"))
    (tmp_path / "drop" / "hr").mkdir(parents=True)
    for salary, mtime in ((1.0, 1_700_000_000), (2.0, 1_000_000_000)):
        path = tmp_path / "drop" / "hr" / f"review {salary}.xlsx"
        path.write_bytes(workbook([["Salary"], [salary]]))
        os.utime(path, (mtime, mtime))
        loads.start_workbook_ingest(
            landing, staging, tmp_path / "checkpoint", availableNow=True
        ).awaitTermination()
    assert_same_rows(staging.read(HR).select("salary"), [(1.0,), (2.0,)])


def test_backlog_is_batched_by_size_and_deduplication_includes_unmapped_columns(
    spark, warehouse, tmp_path
):
    landing = ParquetLandingZone(
        spark,
        str(tmp_path / "landing"),
        max_bytes_per_batch=1,
        unmapped_columns=("till string",),
    )
    sale_df = frames.make_extract_df(spark, SALES, SALE, [(1, "2024-01-01", 1.5)])
    for till in "ABA":
        sale_df.withColumn("till", F.lit(till)).write.mode("append").parquet(
            landing.folder
        )
    original_conf = spark.conf.getAll
    query = loads.start_fact_sales(
        landing, warehouse, tmp_path / "checkpoint", availableNow=True
    )
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert spark.conf.getAll == original_conf
    assert (
        warehouse.table("fact_sales").version().number,
        warehouse.read("fact_sales").count(),
    ) == (3, 2)
