"""Tests for header mapping, type coercion and deduplication."""

from datetime import date, datetime

import pytest

from tallyhouse.feeds import INVENTORY, SALES, resolve_feeds
from tallyhouse.operators import cleanse
from tallyhouse.operators.deliveries import split_deliveries
from tallyhouse.runtime import local_frame
from tests.support import frames
from tests.support.compare import assert_same_rows, collect_rows


def test_headers_are_renamed_simultaneously(spark):
    swapped_df = cleanse.normalize_columns(
        local_frame(spark, [(1, 2)], "a int, b int"), {"a": "b", "b": "a"}
    )
    assert swapped_df.first().asDict() == {"b": 1, "a": 2}


def test_unmapped_columns_pass_through_and_missing_columns_are_typed_nulls(spark):
    raw_df = local_frame(spark, [(7, "kept")], "Sale_ID int, `Remark v1.0` string")
    staged_df = cleanse.deduplicate_rows(cleanse.normalize_feed(raw_df, SALES))
    assert staged_df.columns == ["sale_id", "Remark v1.0", *SALES.columns[1:]]
    assert (
        dict(staged_df.dtypes).items()
        >= {column: role.value for column, role in SALES.roles.items()}.items()
    )
    assert collect_rows(staged_df) == [(7, "kept", *[None] * 9)]


def test_wrong_case_and_duplicate_headers_are_not_mapped(spark):
    raw_df = local_frame(
        spark,
        [(1.0, 2.0, 3.0)],
        "UNIT_COST double, stock_qty double, Stock_Quantity double",
    )
    row = cleanse.normalize_feed(raw_df, INVENTORY).first()
    assert (
        row.unit_cost,
        row.UNIT_COST_unmapped,
        row.stock_qty,
        row.Stock_Quantity,
    ) == (None, 1.0, 2.0, 3.0)


def test_coercion_depends_on_source_column_type(spark):
    df = local_frame(
        spark,
        [(0.125, "0.125", True, float("nan"), date(2024, 1, 2), "1/3/2024", 45000)],
        "a double, b string, c boolean, d float, e date, f string, g int",
    )
    df = cleanse.coerce_dates(
        cleanse.coerce_numeric(df, ["a", "b", "c", "d", "absent"]), ["e", "f", "g"]
    )
    assert collect_rows(df) == [
        (0.125, 125.0, 1.0, None, datetime(2024, 1, 2), datetime(2024, 1, 3), None)
    ]


def test_deduplication_compares_parsed_values_and_keeps_first_row_no(spark):
    raw_df = frames.make_extract_df(
        spark,
        SALES,
        "row_no sale_id sale_date sales_amount note",
        [
            (9, 1, "2024-03-04", "1.250,5", None),
            (4, 1, "3/4/2024", 1250.5, None),
            (5, 1, "2024-03-04", 1250.5, ""),
            (6, 1, "2024-03-04", 1250.6, None),
            (7, None, "junk", "junk", None),
            (8, None, None, None, None),
        ],
    )
    staged_df = cleanse.deduplicate_rows(cleanse.normalize_feed(raw_df, SALES))
    assert sorted(row.row_no for row in staged_df.collect()) == [4, 5, 6, 7]
    assert_same_rows(cleanse.deduplicate_rows(staged_df), staged_df)


@pytest.mark.parametrize(
    "broadcast_rows", [100, 1], ids=["small delivery", "large delivery"]
)
def test_find_new_rows_uses_null_safe_full_row_comparison(spark, broadcast_rows):
    existing_df = frames.sales(
        spark, "sale_id quantity", [(1, None), (1, None), (2, 5.0), (None, 7.0)]
    )
    rows = [
        (1, None, None),
        (2, 6.0, None),
        (2, 6.0, None),
        (2, 5.0, "x"),
        (None, 7.0, None),
    ]
    incoming_df = frames.sales(spark, "sale_id quantity note", rows)
    new_rows_df = cleanse.find_new_rows(
        incoming_df, existing_df.drop("row_no", "note"), broadcast_rows
    )
    assert_same_rows(new_rows_df.select("row_no", "quantity"), [(2, 6.0), (4, 5.0)])


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    records = [(1, 1, "old"), (1, 2, None), (1, None, "undated"), (None, 1, "x")]
    df = local_frame(spark, records, "k int, t int, v string")
    assert_same_rows(
        cleanse.latest_per_key(df, ["k"], ["t"]), [(1, 2, None), (None, 1, "x")]
    )


def test_deliveries_split_evenly_and_in_order_despite_row_no_gaps(spark):
    row_numbers = [-(2**63), -5, 0, 7, 8, 2**63 - 1]
    deliveries = split_deliveries(
        local_frame(spark, [(n,) for n in row_numbers], "row_no bigint"), "backlog", 3
    )
    actual = [
        [row.row_no for row in delivery_df.collect()]
        for delivery_df in deliveries.values()
    ]
    assert actual == [row_numbers[:2], row_numbers[2:4], row_numbers[4:]]


@pytest.mark.parametrize(
    "header_map", [{"tax": {}}, {"sales": {"Total": "grand_total"}}]
)
def test_header_map_rejects_unknown_feeds_and_columns(header_map):
    with pytest.raises(ValueError, match="unknown"):
        resolve_feeds(header_map)
