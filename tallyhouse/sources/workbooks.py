"""Spreadsheet workbooks as a Spark source.

A *workbooks* DataFrame has one row per input file: ``workbook_id``, ``feed``, ``file_name`` and
``xlsx_bytes``. :func:`parse_sheets` parses it into a *sheets* DataFrame. All other transformations
in this module use native column expressions on that result.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from tallyhouse.duplex import with_read_ahead
from tallyhouse.feeds import Feed, ColumnRole
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.keys import number_to_id, text_to_id
from tallyhouse.functions.numbers import cell_value
from tallyhouse.operators.cleanse import WORKBOOK_POSITION, union_all
from tallyhouse.sources import xlsx
from tallyhouse.sources.files import HadoopFileSystem

cloudpickle.register_pickle_by_value(xlsx)

WORKBOOK_SCHEMA = "workbook_id bigint, feed string, file_name string, received_at timestamp_ntz, xlsx_bytes binary"
WORKBOOK_GLOB = "*.[xX][lL][sS][xXmM]"

UNMAPPED_COLUMN = "unmapped"
"""The staging column that stores a row's unmapped cells as JSON matching :data:`UNMAPPED_SCHEMA`.

Source files can have arbitrary headers, so these cells share one column to keep the table schema fixed.
"""

UNMAPPED_SCHEMA = "array<struct<header string, repeat int, kind string, num double, text string, date timestamp_ntz>>"


def read_workbook_files(
    spark: SparkSession, paths_by_feed: Mapping[str, str]
) -> DataFrame:
    """Read a workbooks DataFrame from a mapping of feed name to file, directory or glob pattern."""
    fs = HadoopFileSystem(spark)
    for feed, path in paths_by_feed.items():
        if not fs.exists(path):
            raise FileNotFoundError(f"No workbook for feed '{feed}' at {path}")
    files_df = union_all(
        spark.read.load(
            path, "binaryFile", pathGlobFilter=WORKBOOK_GLOB, recursiveFileLookup="true"
        ).withColumn("feed", F.lit(feed))
        for feed, path in paths_by_feed.items()
    )
    return binary_files_to_workbooks(files_df)


def binary_files_to_workbooks(files_df: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` source rows with an added ``feed`` column to a workbooks DataFrame.

    The path is used as ``workbook_id``, so batch and streaming agree on file order and assigning IDs needs no shuffle.
    """
    return files_df.select(
        F.col("path").alias("workbook_id"),
        "feed",
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.col("content").alias("xlsx_bytes"),
    )


def parse_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Parse the first sheet of every workbook on the executors.

    A long sheet is split into several rows, numbered by ``part`` from 0. Each has the ``header`` cells,
    a chunk of the data ``rows`` and the sheet's total row count in ``data_rows``. An unreadable workbook
    produces one row, with the error in ``problem`` and no cells.
    """
    workbooks_df = workbooks_df.select("workbook_id", "feed", "file_name", "xlsx_bytes")
    # Parsing is far more expensive than reading, so repartition first if the input has too few partitions.
    parallelism = workbooks_df.sparkSession.sparkContext.defaultParallelism
    if workbooks_df.rdd.getNumPartitions() < parallelism:
        workbooks_df = workbooks_df.repartition(parallelism, "workbook_id")
    meta_schema = workbooks_df.drop("xlsx_bytes").schema
    sheet_field = StructField(
        "sheet", from_arrow_type(xlsx.SHEET_PART, prefer_timestamp_ntz=True)
    )
    sheets_df = workbooks_df.mapInArrow(
        with_read_ahead(xlsx.unpack_batches), StructType([*meta_schema, sheet_field])
    )
    return sheets_df.select(*meta_schema.names, "sheet.*")


def get_unreadable_workbooks(sheets_df: DataFrame) -> DataFrame:
    """Return the files that could not be parsed as workbooks, with their error messages."""
    return sheets_df.where(F.col("problem").isNotNull()).select(
        "workbook_id", "feed", "file_name", "problem"
    )


def explode_sheet_cells(sheets_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, including headers, with its kind and typed value columns."""
    header_row = F.struct(
        F.lit(1).alias("sheet_row"),
        F.when(F.col("part") == 0, F.col("header")).alias("cells"),
    )
    return (
        sheets_df.select("workbook_id", F.inline(F.array_prepend("rows", header_row)))
        .select("workbook_id", "sheet_row", F.inline("cells"))
        .withColumnsRenamed(
            {"num": "number_value", "text": "text_value", "date": "date_value"}
        )
    )


def _text(cell: Column) -> Column:
    return F.when(cell["kind"] == "text", cell["text"])


def _get_cell_at(array_column: str, sheet_column: Column) -> Column:
    """Return the array element with the given ``sheet_column``, or null if there is none."""
    return F.get(
        array_column,
        (
            F.array_position(F.col(f"{array_column}.sheet_column"), sheet_column) - 1
        ).cast("int"),
    )


def parse_cell(
    cell: Column, role: ColumnRole, decimal_mark: str | None = None
) -> Column:
    """Parse a cell according to its column role, returning null if the value is invalid for that role."""
    match role:
        case ColumnRole.MEASURE:
            return cell_value(cell, decimal_mark)
        case ColumnRole.DATE:
            return F.coalesce(cell["date"], parse_date(cell["text"]))
        case ColumnRole.ID:
            return F.when(
                cell["kind"] == "number", number_to_id(cell["num"])
            ).otherwise(text_to_id(cell["text"]))
        case ColumnRole.CODE:
            return _text(cell)


def _with_header_mapping(sheets_df: DataFrame, feed: Feed) -> DataFrame:
    """Resolve the header row once per part.

    Adds ``mapped``, the sheet column index of each feed column, and ``labels``, the name of each
    unmapped header along with the number of earlier occurrences of that name.
    """

    def find_first_column(aliases: Column) -> Column:
        return F.array_min(
            F.filter("header", lambda cell: F.array_contains(aliases, _text(cell)))[
                "sheet_column"
            ]
        )

    def get_name(cell: Column) -> Column:
        return F.coalesce(
            cell["text"], cell["num"].cast("string"), cell["date"].cast("string")
        )

    def build_label(cell: Column) -> Column:
        earlier = F.filter(
            "extra",
            lambda x: (get_name(x) == get_name(cell))
            & (x["sheet_column"] < cell["sheet_column"]),
        )
        repeat = F.when(F.size(earlier) > 0, F.size(earlier))
        return F.struct(
            cell["sheet_column"].alias("sheet_column"),
            get_name(cell).alias("header"),
            repeat.alias("repeat"),
        )

    return (
        sheets_df.where(F.col("feed") == feed.name)
        .withColumn(
            "mapped",
            F.transform(
                F.lit([feed.spellings(name) for name in feed.columns]),
                find_first_column,
            ),
        )
        .withColumn("extra", F.filter("header", _is_unmapped))
        .withColumn("labels", F.transform("extra", build_label))
    )


def _is_unmapped(cell: Column) -> Column:
    return F.array_position("mapped", cell["sheet_column"]) == 0


def _unmapped_cells_to_json() -> Column:
    """Serialize a row's unmapped cells to JSON, or return null if there are none.

    Cells are sorted so their order is independent of the sheet's column order. Error cells are treated as empty.
    """

    def add_header(cell: Column) -> Column:
        label = _get_cell_at("labels", cell["sheet_column"])
        header = F.coalesce(
            label["header"], F.format_string("(column %d)", cell["sheet_column"])
        )
        return F.struct(
            header.alias("header"),
            label["repeat"].alias("repeat"),
            cell["kind"].alias("kind"),
            (cell["num"] + 0.0).alias("num"),
            cell["text"].alias("text"),
            cell["date"].alias("date"),
        )

    def is_unmapped_value(cell: Column) -> Column:
        return _is_unmapped(cell) & (cell["kind"] != "error")

    unmapped_cells = F.sort_array(
        F.transform(F.filter("cells", is_unmapped_value), add_header)
    )
    return F.when(
        F.exists("cells", is_unmapped_value),
        F.to_json(unmapped_cells, {"ignoreNullFields": "true"}),
    )


def get_cells_with_headers(sheets_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per data ``cell`` under a text ``header``, with its mapped ``column_name``, if any."""
    df = _with_header_mapping(sheets_df, feed).withColumn(
        "cell", F.explode(F.flatten("rows.cells"))
    )
    sheet_column = F.col("cell.sheet_column")
    column_name = F.get(
        F.lit(feed.columns), (F.array_position("mapped", sheet_column) - 1).cast("int")
    )
    header = _text(_get_cell_at("header", sheet_column))
    return df.select(
        "feed", header.alias("header"), column_name.alias("column_name"), "cell"
    ).dropna(subset="header")


def sheets_to_staging_rows(sheets_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert a feed's rows to the staging schema, with source position and unmapped cells. Does not deduplicate."""
    df = _with_header_mapping(sheets_df, feed).select(
        "workbook_id", "mapped", "labels", F.inline("rows")
    )
    cells = {
        column: _get_cell_at("cells", F.col("mapped")[index])
        for index, column in enumerate(feed.columns)
    }
    values = [
        parse_cell(F.col(column), role, feed.decimal_mark).alias(column)
        for column, role in feed.roles.items()
    ]
    return df.withColumns(cells).select(
        *WORKBOOK_POSITION, *values, _unmapped_cells_to_json().alias(UNMAPPED_COLUMN)
    )


def get_unmapped_cell(header: str) -> Column:
    """Extract the cell for an unmapped header, such as 'Note', from a staging table built from workbooks."""
    return F.get(
        F.filter(
            F.from_json(UNMAPPED_COLUMN, UNMAPPED_SCHEMA),
            lambda cell: cell["header"] == header,
        ),
        0,
    )


def audit_headers(sheets_df: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Report whether each workbook is readable, its missing columns (null on ingest) and its unmapped headers."""
    feeds = list(feeds)
    headers = F.col("headers")

    def check_headers(feed: Feed) -> Column:
        aliases = {column: feed.spellings(column) for column in feed.columns}
        known_headers = [name for names in aliases.values() for name in names]
        missing = [
            F.when(~F.arrays_overlap(headers, F.lit(names)), column)
            for column, names in aliases.items()
        ]
        return F.struct(
            F.array_compact(F.array(*missing)).alias("missing_columns"),
            F.filter(headers, lambda header: ~header.isin(known_headers)).alias(
                "unmapped_headers"
            ),
        )

    is_readable = F.col("problem").isNull()
    findings = F.coalesce(
        *[
            F.when(is_readable & (F.col("feed") == feed.name), check_headers(feed))
            for feed in feeds
        ]
    )
    return (
        sheets_df.where(
            (F.col("part") == 0) & F.col("feed").isin([feed.name for feed in feeds])
        )
        .withColumn("headers", F.array_compact(F.transform("header", _text)))
        .select(
            "workbook_id",
            "feed",
            is_readable.alias("readable"),
            "data_rows",
            findings.alias("found"),
        )
        .select("workbook_id", "feed", "readable", "data_rows", "found.*")
    )
