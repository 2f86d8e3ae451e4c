"""Builders for small test DataFrames of each feed. Feed columns that a test does not specify are null."""

from datetime import datetime

from pyspark.sql.types import StructType, TimestampNTZType

from tallyhouse.feeds import HR, INVENTORY, SALES
from tallyhouse.runtime import local_frame
from tallyhouse.sources.extracts import build_extract_schema
from tallyhouse.sources.workbooks import WORKBOOK_SCHEMA

DEFAULT_RECEIVED_AT = datetime(2024, 1, 1)


def _make_df(spark, schema, columns, rows, first_row_no):
    def to_value(field, record):
        value = record.get(field.name)
        if isinstance(field.dataType, TimestampNTZType) and isinstance(value, str):
            return datetime.fromisoformat(value)
        if isinstance(field.dataType, StructType) and value is not None:
            return {"text": value} if isinstance(value, str) else {"num": value}
        return value

    records = [
        {
            "row_no": row_no,
            "received_at": DEFAULT_RECEIVED_AT,
            **dict(zip(columns.split(), row, strict=True)),
        }
        for row_no, row in enumerate(rows, first_row_no)
    ]
    return local_frame(
        spark,
        [[to_value(field, record) for field in schema] for record in records],
        schema.toDDL(),
    )


def staged(spark, feed, columns, rows, first_row_no=1):
    """Build a DataFrame of staged rows in file order. Timestamps may be passed as ISO strings."""
    columns_ddl = ", ".join(
        f"{column} {role.value}" for column, role in feed.roles.items()
    )
    return _make_df(
        spark,
        StructType.fromDDL(f"row_no bigint, {columns_ddl}, note string"),
        columns,
        rows,
        first_row_no,
    )


def sales(spark, columns, rows, first_row_no=1):
    return staged(spark, SALES, columns, rows, first_row_no)


def inventory(spark, columns, rows, first_row_no=1):
    return staged(spark, INVENTORY, columns, rows, first_row_no)


def hr(spark, columns, rows, first_row_no=1):
    return staged(spark, HR, columns, rows, first_row_no)


def make_extract_df(spark, feed, columns, rows, first_row_no=1):
    """Build a raw extract DataFrame. String measures become text cells and numeric measures become number cells."""
    return _make_df(spark, build_extract_schema(feed), columns, rows, first_row_no)


def workbooks(spark, files, first_id=1):
    """Build a workbooks DataFrame from (feed, content) pairs."""
    rows = [
        (n, feed, f"{feed}_{n}.xlsx", DEFAULT_RECEIVED_AT, content)
        for n, (feed, content) in enumerate(files, first_id)
    ]
    return local_frame(spark, rows, WORKBOOK_SCHEMA)
