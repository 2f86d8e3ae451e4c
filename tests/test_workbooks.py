"""Tests for reading .xlsx files. The corrupt files used here are synthetic."""

import io
import random
import zipfile
from datetime import datetime

import pyarrow as pa
import pytest

from tallyhouse.feeds import FEEDS, INVENTORY, SALES
from tallyhouse.models.headers import suggest_header_mappings
from tallyhouse.operators.cleanse import deduplicate_rows
from tallyhouse.plans.ingest import scan_workbooks
from tallyhouse.queries import ingest, streams
from tallyhouse.runtime import materialize
from tallyhouse.sources import workbooks, xlsx
from tests.support import brute_force, frames
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.xlsx import ERROR_CELL, RawCell, workbook

NOON_TIMESTAMP = datetime(2024, 3, 4, 12, 0, 1)


def make_sheets_df(spark, *contents, feed="sales"):
    return workbooks.parse_sheets(
        frames.workbooks(spark, [(feed, content) for content in contents])
    )


def collect_cells(spark, content):
    cells = collect_rows(workbooks.explode_sheet_cells(make_sheets_df(spark, content)))
    return {
        (row, column): (kind, *[v for v in values if v is not None])
        for _, row, column, kind, *values in cells
    }


@pytest.mark.parametrize(
    "options", [{}, {"shared": False, "from_1904": True, "addresses": False}], ids=str
)
def test_preserves_cell_types(spark, options):
    content = workbook(
        [
            [
                " 12 ",
                0.125,
                True,
                NOON_TIMESTAMP,
                ERROR_CELL,
                "",
                RawCell('s="1"'),
                False,
            ]
        ],
        **options,
    )
    assert collect_cells(spark, content) == {
        (1, 1): ("text", " 12 "),
        (1, 2): ("number", 0.125),
        (1, 3): ("boolean", 1.0),
        (1, 4): ("date", NOON_TIMESTAMP),
        (1, 5): ("error", "#N/A"),
        (1, 8): ("boolean", 0.0),
    }


def test_parses_formulas_rich_text_and_multi_letter_column_references(spark):
    rich_text_xml = "<is><r><t>to</t></r><r><rPr><b/></rPr><t>tal</t></r><rPh><t>hint</t></rPh></is>"
    cells = [
        RawCell("", "<f>1+2</f><v>3</v>"),
        RawCell('t="str"', "<f>A1</f><v>a_x000D_b</v>"),
        RawCell('t="inlineStr"', rich_text_xml),
        RawCell('t="d"', "<v>2024-03-04T12:00:00.7</v>"),
        RawCell("", "<f>A1</f>"),
    ]
    assert collect_cells(spark, workbook([[], [], cells, [None] * 27 + [1]])) == {
        (3, 1): ("number", 3.0),
        (3, 2): ("text", "a\rb"),
        (3, 3): ("text", "total"),
        (3, 4): ("date", NOON_TIMESTAMP),
        (4, 28): ("number", 1.0),
    }


def test_only_formats_with_date_tokens_are_parsed_as_dates(spark):
    formats = {
        "dd/mm/yyyy": "date",
        "[$-409]mmm\\-yy": "date",
        "[h]": "date",
        "General": "number",
    }
    formats |= {
        '0.00" days"': "number",
        "0\\h": "number",
        "[Red]0.00": "number",
        "0.0E+00": "number",
    }
    row = [
        RawCell(f's="{style}"', "<v>45000</v>") for style in range(2, len(formats) + 2)
    ]
    actual = collect_cells(spark, workbook([row], formats=list(formats)))
    assert [actual[1, column + 1][0] for column in range(len(formats))] == list(
        formats.values()
    )


def test_date_serial_edge_cases(spark):
    actual = collect_cells(
        spark,
        workbook(
            [
                [
                    RawCell('s="1"', f"<v>{serial}</v>")
                    for serial in (1, 61, 45000.999999999, 1e12)
                ]
            ]
        ),
    )
    expected = [
        ("date", datetime(1900, 1, 1)),
        ("date", datetime(1900, 3, 1)),
        ("date", datetime(2023, 3, 16)),
    ]
    assert [actual[1, column] for column in range(1, 5)] == [
        *expected,
        ("error", "#VALUE!"),
    ]


def test_reads_all_rows_of_large_sheet(spark):
    row_count = 30_000
    sheets_df = materialize(
        make_sheets_df(spark, workbook([["Sale_ID"], *([n] for n in range(row_count))]))
    )
    assert workbooks.explode_sheet_cells(sheets_df).count() == row_count + 1
    assert (
        workbooks.sheets_to_staging_rows(sheets_df, SALES)
        .filter("sheet_row = sale_id + 2")
        .count()
        == row_count
    )
    assert [
        row.data_rows for row in workbooks.audit_headers(sheets_df, FEEDS).collect()
    ] == [row_count]


def test_corrupt_workbooks_are_marked_unreadable_without_failing_scan(spark):
    rows = [["Sale_ID"], [1]]
    corrupt_files = [
        b"",
        b"<html>Sign in</html>",
        workbook(rows)[:-30],
        workbook(rows, tail="<row"),
    ]
    sheets_df = make_sheets_df(spark, *corrupt_files, workbook(rows))
    assert sorted(
        row.workbook_id
        for row in workbooks.get_unreadable_workbooks(sheets_df).collect()
    ) == [1, 2, 3, 4]
    assert {
        row.workbook_id for row in workbooks.explode_sheet_cells(sheets_df).collect()
    } == {5}


def test_tolerates_missing_optional_parts_but_not_required_parts(spark):
    def make_workbook_without(*part_names):
        source_zip = zipfile.ZipFile(io.BytesIO(workbook([["text", 1]], shared=False)))
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as target_zip:
            for name in set(source_zip.namelist()) - set(part_names):
                target_zip.writestr(name, source_zip.read(name))
        return buffer.getvalue()

    minimal_workbook = make_workbook_without(
        "_rels/.rels", "xl/styles.xml", "xl/sharedStrings.xml"
    )
    assert collect_cells(spark, minimal_workbook) == {
        (1, 1): ("text", "text"),
        (1, 2): ("number", 1.0),
    }
    invalid_df = make_sheets_df(
        spark,
        make_workbook_without("xl/worksheets/sheet2.xml"),
        make_workbook_without("xl/workbook.xml"),
    )
    assert workbooks.get_unreadable_workbooks(invalid_df).count() == 2


def test_single_byte_corruption_does_not_fail_task():
    rng = random.Random(5)
    original = workbook([["Sale_ID", "Sale_Date"], [1, NOON_TIMESTAMP]])
    corrupt_files = [
        original[:i] + bytes([rng.randrange(256)]) + original[i + 1 :]
        for i in range(len(original))
        for _ in "ab"
    ]
    batches = xlsx.unpack_batches(
        iter(
            [
                pa.record_batch(
                    {"n": range(len(corrupt_files)), "xlsx_bytes": corrupt_files}
                )
            ]
        )
    )
    assert sum(batch.num_rows for batch in batches) == len(corrupt_files)


def test_cells_are_cast_by_column_role(spark):
    values = [7.9, "12", "1.234,5", True, NOON_TIMESTAMP, "3/4/2024", ERROR_CELL]
    content = workbook(
        [
            ["Inventory_ID", "Date", "Product_Code", "Unit_Cost"],
            *([value] * 4 for value in values),
        ]
    )
    rows_df = workbooks.sheets_to_staging_rows(
        make_sheets_df(spark, content, feed="inventory"), INVENTORY
    ).orderBy("sheet_row")
    assert collect_rows(
        rows_df.select("inventory_id", "snapshot_date", "product_code", "unit_cost")
    ) == [
        (7, None, None, 7.9),
        (12, None, "12", 12.0),
        (None, None, "1.234,5", 1234.5),
        (None, None, None, 1.0),
        (None, NOON_TIMESTAMP, None, None),
        (None, datetime(2024, 3, 4), "3/4/2024", None),
        (None, None, None, None),
    ]


def test_duplicate_headers_use_leftmost_column_even_when_empty(spark):
    content = workbook([["quantity", "Quantity", "QUANTITY"], [None, 2, 3]])
    rows_df = workbooks.sheets_to_staging_rows(make_sheets_df(spark, content), SALES)
    unmapped_cols = [
        workbooks.get_unmapped_cell(header)["num"].alias(header + "_")
        for header in ("Quantity", "QUANTITY")
    ]
    assert tuple(rows_df.select("quantity", *unmapped_cols).first()) == (None, 2.0, 3.0)


def test_deduplication_includes_unmapped_cells_regardless_of_column_order(spark):
    sheets_df = make_sheets_df(
        spark,
        workbook(
            [
                ["Sale_ID", "Note", "Lot"],
                [1, "a", 5],
                [2, None, ERROR_CELL],
                [3, "5"],
                [4, None, None, "stray"],
            ]
        ),
        workbook(
            [["Lot", "Note", "Sale_ID"], [5, "a", 1], [None, 5, 3], [None, None, 4]]
        ),
        workbook([["Sale_ID"], [2]]),
        workbook([["Sale_ID", "Note", "Note"], [5, "a", None], [5, None, "a"]]),
    )
    staged_df = deduplicate_rows(
        workbooks.sheets_to_staging_rows(sheets_df, SALES)
    ).select("sale_id", "workbook_id")
    assert_same_rows(
        staged_df, [(1, 1), (2, 1), (3, 1), (3, 2), (4, 1), (4, 2), (5, 4), (5, 4)]
    )


def test_files_are_discovered_by_folder_or_glob_and_ordered_by_path(spark, tmp_path):
    (tmp_path / "sales" / "late").mkdir(parents=True)
    for name in (
        "sales/b.xlsx",
        "sales/a.XLSX",
        "sales/late/c.xlsx",
        "sales/readme.txt",
        "hr_1.xlsx",
        "other.xlsx",
    ):
        (tmp_path / name).write_bytes(workbook([[name]]))
    files_df = workbooks.read_workbook_files(
        spark, {"sales": f"{tmp_path}/sales", "hr": f"{tmp_path}/hr_*.xlsx"}
    )
    cells_df = workbooks.explode_sheet_cells(workbooks.parse_sheets(files_df)).select(
        "workbook_id", "text_value"
    )
    expected_paths = ["hr_1.xlsx", "sales/a.XLSX", "sales/b.xlsx", "sales/late/c.xlsx"]
    assert collect_rows(cells_df.orderBy("workbook_id")) == [
        (f"file:{tmp_path}/{name}", name) for name in expected_paths
    ]
    with pytest.raises(FileNotFoundError, match="'inventory'"):
        workbooks.read_workbook_files(
            spark, {"inventory": f"{tmp_path}/inventory_*.xlsx"}
        )


def test_folder_scan_quarantines_unreadable_files(staging, tmp_path):
    (tmp_path / "good.xlsx").write_bytes(workbook([[4.5]]))
    (tmp_path / "bad.xlsx").write_bytes(b"not a workbook")
    assert [
        cell.number_value for cell in scan_workbooks(str(tmp_path), staging).collect()
    ] == [4.5]
    assert [
        row.file_name for row in staging.quarantine("workbooks").read().collect()
    ] == [f"file:{tmp_path}/bad.xlsx"]


def test_headers_are_matched_by_name_or_by_values(spark):
    rng = random.Random(6)

    def make_sales_workbook(*headers):
        rows = [
            [
                n,
                NOON_TIMESTAMP,
                rng.randint(1, 5),
                round(rng.uniform(100, 900), 2),
                "by hand",
            ]
            for n in range(5000, 5060)
        ]
        return workbook([list(headers), *rows])

    sheets_df = make_sheets_df(
        spark,
        make_sales_workbook("Sale_ID", "Sale_Date", "Quantity", "Unit_Price", "Note"),
        make_sales_workbook("SALE ID", "Fecha", "Unidades", "Precio", "Note"),
        make_sales_workbook("Sale_ID", "Sale_Date", "Quantiy", "Unit_Price", "Comment"),
    )
    suggestions = dict(
        suggest_header_mappings(materialize(sheets_df))
        .select("header", "suggested_column")
        .collect()
    )
    assert suggestions == {
        "SALE ID": "sale_id",
        "Quantiy": "quantity",
        "Fecha": "sale_date",
        "Unidades": "quantity",
        "Precio": "unit_price",
        "Note": None,
        "Comment": None,
    }


@pytest.fixture(scope="module")
def plain_sheets(data_dir):
    return brute_force.read_workbook_sheets(data_dir)


def test_scan_matches_reference_reader(spark, data_dir, plain_sheets):
    value_index_by_kind = {"number": 0, "boolean": 0, "text": 1, "error": 1, "date": 2}
    expected = [
        (
            workbook_id,
            *position,
            kind,
            *[
                value if index == value_index_by_kind[kind] else None
                for index in range(3)
            ],
        )
        for workbook_id, _, cells in plain_sheets
        for position, (kind, value) in (cells or {}).items()
    ]
    assert_same_rows(ingest.scan_xlsx(spark, data_dir), expected, 0)


def test_header_audit_matches_reference_reader(spark, data_dir, plain_sheets):
    def audit_sheet(feed, cells):
        if cells is None:
            return False, None, None, None
        headers = [
            value
            for (row, _), (kind, value) in sorted(cells.items())
            if row == 1 and kind == "text"
        ]
        column_names = [feed.headers.get(header, header) for header in headers]
        missing = [column for column in feed.columns if column not in column_names]
        unmapped = [
            header
            for header, column in zip(headers, column_names)
            if column not in feed.columns
        ]
        return True, len({row for row, _ in cells} - {1}), missing, unmapped

    feeds = {feed.name: feed for feed in FEEDS}
    expected = [
        (workbook_id, name, *audit_sheet(feeds[name], cells))
        for workbook_id, name, cells in plain_sheets
        if name in feeds
    ]
    assert_same_rows(ingest.workbook_header_audit(spark, data_dir), expected)


def test_ingest_matches_reference_reader(spark, data_dir, plain_sheets):
    expected_counts, expected_column_stats = [], []
    for feed in FEEDS:
        source_rows = brute_force.sheet_rows(plain_sheets, feed)
        staged_rows = brute_force.staged_rows(plain_sheets, feed)
        expected_counts.append((feed.name, len(source_rows), len(staged_rows)))
        for column, values in zip(feed.columns, zip(*staged_rows)):
            non_null_values = [value for value in values if value is not None]
            total = sum(non_null_values, 0.0) if column in feed.measures else None
            expected_column_stats.append(
                (
                    feed.name,
                    column,
                    len(source_rows),
                    len(staged_rows),
                    len(non_null_values),
                    total,
                )
            )
    assert_same_rows(ingest.ingest_workbooks(spark, data_dir), expected_column_stats)
    assert_same_rows(ingest.ingest(spark, data_dir), expected_counts)


def test_mapped_rows_match_reference_reader(spark, data_dir, plain_sheets):
    normalized_df = ingest.normalize_columns(spark, data_dir)
    for feed in FEEDS:
        expected = [
            (workbook_id, row, *values)
            for workbook_id, row, values, _ in brute_force.sheet_rows(
                plain_sheets, feed
            )
        ]
        actual_df = normalized_df.filter(normalized_df.feed == feed.name).select(
            "workbook_id", "sheet_row", *feed.columns
        )
        assert_same_rows(actual_df, expected, 0)


def test_streamed_workbooks_match_reference_reader(spark, data_dir, plain_sheets):
    assert_same_rows(
        streams.stream_workbook_ingest(spark, data_dir),
        brute_force.staged_rows(plain_sheets, SALES),
        0,
    )


def test_suggests_columns_for_case_and_whitespace_variants_but_not_notes(
    spark, data_dir
):
    column_by_header = {
        (f.name, header.lower()): column
        for f in FEEDS
        for header, column in f.headers.items()
    }
    suggestions = ingest.header_mapping_suggestions(spark, data_dir).collect()
    expected = {
        (row.feed, row.header): column_by_header.get(
            (row.feed, row.header.strip().lower())
        )
        for row in suggestions
    }
    assert any(expected.values())
    for row in suggestions:
        if expected[row.feed, row.header] or row.header == "Note":
            assert row.suggested_column == expected[row.feed, row.header]


def test_renamed_headers_are_matched_by_values(spark, small_data):
    """The sheets contain copies of staged records, so joining on id gives the ground-truth column for each header."""
    expected = brute_force.infer_header_mapping(small_data, FEEDS)
    suggestions = ingest.renamed_header_mapping(spark, small_data).collect()
    assert sum(
        row.suggested_column == expected[row.feed, row.header] for row in suggestions
    ) >= 0.95 * len(expected)
