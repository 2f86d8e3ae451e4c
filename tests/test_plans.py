"""Properties of the physical plans that matter at scale."""

import re
from unittest.mock import Mock

import pytest

from tallyhouse.feeds import FEEDS, INVENTORY, SALES
from tallyhouse.operators import cleanse, dimensions, facts, joins, rfm
from tallyhouse.plans import fact_merge
from tallyhouse.plans.releases import VersionedWarehouse
from tallyhouse.plans.star import store_star
from tallyhouse.queries import (
    customers,
    features,
    incremental,
    ingest,
    quality,
    star,
    storage,
    trade,
)
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.workbooks import read_workbook_files
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.work import count_input_rows

# The JVM does not JIT-compile methods above this bytecode size, and interpreting them is many times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by disabling automatic broadcast joins and AQE."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (?:hash|range|Single|Round)", plan))


def test_facts_are_built_without_a_shuffle(large, tiny_data, explain):
    data = Dataset(large, tiny_data)
    for fact in (
        facts.fact_sales(data.staged(SALES)),
        facts.fact_inventory_snapshot(data.staged(INVENTORY)),
    ):
        assert count_shuffles(explain(fact)) == 0


def test_ingest_shuffles_once_with_partial_aggregation_and_fits_jit_limit(
    large, tiny_data, explain
):
    staged_df = cleanse.deduplicate_rows(Dataset(large, tiny_data).delivered(SALES))
    plan = explain(staged_df)
    assert (
        count_shuffles(plan) == 1
        and "partial_min" in plan
        and "SortAggregate" not in plan
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(staged_df, "codegen"))
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_scan_uses_predicate_pushdown_and_column_pruning(large, tiny_data, explain):
    plan = explain(features.monthly_sales(large, tiny_data), "formatted")
    assert "PushedFilters: [IsNotNull(sale_date)]" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "sale_date",
        "quantity",
        "discount_percent",
        "sales_amount",
        "profit_margin",
    ]


def test_stock_cover_reads_only_recent_sales(large, tiny_data, explain):
    assert "GreaterThanOrEqual(sale_date," in explain(
        trade.stock_cover_days(large, tiny_data), "formatted"
    )


def test_month_filter_prunes_to_one_partition(spark, tiny_data):
    df = storage.publish_facts(spark, tiny_data, by_month=True).sql(
        "SELECT * FROM fact_sales WHERE yyyymm = 202203"
    )
    assert {row.date_id // 100 for row in df.collect()} == {202203}
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1


def test_key_integrity_reads_counts_materialized_once_per_feed(spark, tiny_data):
    folders = {
        path.rsplit("/", 1)[0]
        for path in quality.star_key_integrity(spark, tiny_data).inputFiles()
    }
    assert len(folders) == 3 and not any(tiny_data in folder for folder in folders)


def test_star_build_scans_sales_three_times(spark, tiny_data, warehouse):
    staged = {feed.name: Dataset(spark, tiny_data).staged(feed) for feed in FEEDS}
    sales = staged[SALES.name]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    store_star(
        staged | {SALES.name: sales.mapInArrow(count_rows, sales.schema)}, warehouse
    )
    assert rows_read.value == 3 * sales.count()


def test_release_check_reads_only_stored_facts(spark, tiny_data, warehouse, tmp_path):
    staged = Dataset(spark, tiny_data).all_staged()
    releases = VersionedWarehouse(spark, tmp_path / "releases")
    rows_without_check = count_input_rows(spark, lambda: store_star(staged, warehouse))
    rows_with_check = count_input_rows(spark, lambda: releases.rebuild(staged))
    assert (
        rows_with_check - rows_without_check
        == staged[SALES.name].count() + staged[INVENTORY.name].count()
    )


def test_rebuilds_aggregate_each_feed_once_per_change(spark, tiny_data, monkeypatch):
    aggregations = [
        (dimensions, "sales_members"),
        (rfm, "customer_totals"),
        (dimensions, "employee_profile"),
    ]
    for module, name in aggregations:
        monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))
    incremental.warehouse_retention(spark, tiny_data)
    assert [getattr(module, name).call_count for module, name in aggregations] == [
        2,
        2,
        2,
    ]


def test_workbook_file_order_is_assigned_without_a_shuffle(large, tmp_path, explain):
    assert not re.search(
        "Exchange|Join", explain(read_workbook_files(large, {"sales": str(tmp_path)}))
    )


@pytest.mark.parametrize(
    ("query", "sketches"),
    [
        (incremental.fact_sales_upsert, 1),
        (quality.record_id_conflicts, 0),
        (trade.category_segment_sales, 0),
    ],
)
def test_large_lookup_joins_detect_hot_keys_with_at_most_one_sketch(
    spark, tiny_data, monkeypatch, query, sketches
):
    expected = collect_rows(query(spark, tiny_data))
    sketch_spy = Mock(wraps=joins.sketch_hot_keys)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    for module in (joins, fact_merge):
        monkeypatch.setattr(module, "sketch_hot_keys", sketch_spy)
    assert_same_rows(query(spark, tiny_data), expected)
    assert sketch_spy.call_count == sketches


def test_top_products_applies_window_group_limit_before_shuffle(
    large, tiny_data, explain
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        explain(trade.top_products_per_store(large, tiny_data)),
    )


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (ingest.coerce_dates, 0),
        (ingest.parse_locale_number, 1),
        (features.impute_median_rows, 0),
        (features.product_month_features, 2),
        (features.features_monthly, 5),
        (customers.rfm_segmentation, 0),
        (customers.customer_cohort_retention, 4),
        (quality.product_coverage, 2),
        (star.join_product_lookup, 3),
        (trade.reorder_list, 1),
        (trade.sales_cost_asof, 3),
        (trade.stockout_episodes, 3),
        (trade.store_daily_trend, 3),
        (trade.sales_calendar_rollup, 4),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_reports_limit_shuffles_and_avoid_python_udfs_and_broadcasts(
    large, tiny_data, explain, query, most_shuffles
):
    plan = explain(query(large, tiny_data))
    assert not re.search("Python|Arrow|Pandas|Cartesian|Broadcast", plan)
    assert count_shuffles(plan) <= most_shuffles
