"""Cleanse incoming rows for staging: map headers, coerce types and deduplicate."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.feeds import Feed, ColumnRole
from tallyhouse.functions.columns import ColumnOrName, as_column, quoted
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.keys import number_to_id, text_to_id
from tallyhouse.functions.numbers import cell_value, nan_to_null, parse_locale_number
from tallyhouse.operators.joins import BROADCAST_ROWS

# Ingestion metadata columns (source position and arrival time), ignored when comparing row content.
EXTRACT_POSITION = ("row_no",)
WORKBOOK_POSITION = ("workbook_id", "sheet_row")
CSV_POSITION = ("source_file", "source_block", "source_row")
RECEIVED_AT = "received_at"


def normalize_columns(
    df: DataFrame, mapping: Mapping[str, str], types: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename headers that match ``mapping`` exactly, and append missing target columns as nulls.

    All headers are renamed at once; if several map to one target, the leftmost is used. Other columns pass
    through. Spark is case-insensitive, so any that collide with another name get the suffix '_unmapped'.

    Args:
        types: Target column -> type to use if it is missing. Defaults to string for all of the mapping's targets.
    """
    types = types or dict.fromkeys(mapping.values(), "string")
    mapped_names = [mapping.get(header, header) for header in df.columns]
    used_names = {target.lower() for target in types}
    output_names = []
    for position, (name, target) in enumerate(zip(df.columns, mapped_names)):
        if target in types and mapped_names.index(target) == position:
            output_names.append(target)
            continue
        while name.lower() in used_names:
            name += "_unmapped"
        used_names.add(name.lower())
        output_names.append(name)
    missing_cols = [
        F.lit(None).cast(data_type).alias(target)
        for target, data_type in types.items()
        if target not in output_names
    ]
    return df.toDF(*output_names).select("*", *missing_cols)


def _coerce_columns(
    df: DataFrame, columns: Iterable[str], convert: Callable[[Column, DataType], Column]
) -> DataFrame:
    """Apply ``convert(column, data_type)`` to each listed column that exists in ``df``."""
    types = {field.name: field.dataType for field in df.schema}
    return df.withColumns(
        {
            name: convert(F.col(quoted(name)), types[name])
            for name in columns
            if name in types
        }
    )


def coerce_numeric(
    df: DataFrame, columns: Iterable[str], decimal_mark: str | None = None
) -> DataFrame:
    """Convert numeric, string or ``struct<num, text>`` columns to doubles. Locale parsing applies only to text."""

    def convert(column: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return cell_value(column, decimal_mark)
        if isinstance(data_type, StringType):
            return parse_locale_number(column, decimal_mark)
        if isinstance(data_type, NumericType | BooleanType):
            return nan_to_null(column.cast("double"))
        return F.lit(None).cast("double")

    return _coerce_columns(df, columns, convert)


def coerce_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert date, timestamp or string columns to timestamps. Invalid values become null; no rows are dropped."""

    def convert(column: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StringType):
            return parse_date(column)
        is_temporal = isinstance(data_type, DateType | TimestampType | TimestampNTZType)
        return (column if is_temporal else F.lit(None)).cast("timestamp_ntz")

    return _coerce_columns(df, columns, convert)


def coerce_ids(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert numeric or digit-string columns to bigints."""

    def convert(column: Column, data_type: DataType) -> Column:
        if isinstance(data_type, LongType):
            return column
        if isinstance(data_type, StringType):
            return text_to_id(column)
        if isinstance(data_type, DoubleType | FloatType):
            return number_to_id(column)
        return (column if isinstance(data_type, NumericType) else F.lit(None)).try_cast(
            "long"
        )

    return _coerce_columns(df, columns, convert)


def normalize_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed's column names and types to raw rows. Preserves all rows and supports streaming DataFrames."""
    df = normalize_columns(
        raw_df,
        feed.headers,
        {column: role.value for column, role in feed.roles.items()},
    )
    df = coerce_ids(df, feed.columns_of(ColumnRole.ID))
    df = _coerce_columns(
        df, feed.columns_of(ColumnRole.CODE), lambda column, _: column.cast("string")
    )
    df = coerce_dates(df, [feed.date_column])
    return coerce_numeric(df, feed.measures, feed.decimal_mark)


def position_columns(df: DataFrame) -> list[str]:
    """Return the columns that define file order, or an empty list if there are none."""
    for position_cols in (EXTRACT_POSITION, WORKBOOK_POSITION, CSV_POSITION):
        if set(position_cols) <= set(df.columns):
            return list(position_cols)
    return []


def content_columns(df: DataFrame) -> list[str]:
    """Return the columns used for deduplication: all except source position and arrival time."""
    metadata_cols = {*position_columns(df), RECEIVED_AT}
    return [quoted(name) for name in df.columns if name not in metadata_cols]


def sort_key(columns: Sequence[ColumnOrName]) -> Column:
    """Combine columns into a sortable struct. A single column is left unwrapped to keep aggregation hash-based."""
    return as_column(columns[0]) if len(columns) == 1 else F.struct(*columns)


def file_order(df: DataFrame, feed: Feed) -> Column:
    """Return a sort key for file order, falling back to the record id if there are no position columns."""
    return sort_key(position_columns(df) or [F.struct(feed.record_id)])


def _aggregate_duplicates(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Group rows by content, keeping the first position. Duplicates are partially aggregated before the shuffle."""
    position_cols = position_columns(df)
    first_position = F.min(sort_key(position_cols or [F.lit(0)])).alias("_first")
    deduplicated = df.groupBy(*content_columns(df.drop("_stored"))).agg(
        first_position, *aggregates
    )
    position_exprs = [
        F.col(f"_first.{name}" if len(position_cols) > 1 else "_first").alias(name)
        for name in position_cols
    ]
    return deduplicated.select(*position_exprs, "*").drop("_first")


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate by content, keeping the first row. Comparison is null-safe; rows sharing only an id are all kept."""
    return _aggregate_duplicates(df)


def find_new_rows(
    incoming_df: DataFrame, stored_df: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the deduplicated incoming rows whose content is not already in ``stored_df``.

    A single aggregation replaces a deduplication and an anti-join, and unlike the join it is not
    affected by skew from heavily duplicated rows on either side. Missing columns are treated as null.
    For deliveries of up to ``broadcast_rows`` rows, the stored rows are first filtered with a broadcast
    semi-join on the ids, so that a small delivery never shuffles a large table.
    """
    stored_content = stored_df.select(*content_columns(stored_df))
    id_cols = [
        quoted(name)
        for name, data_type in stored_content.dtypes
        if data_type == ColumnRole.ID.value and (name, data_type) in incoming_df.dtypes
    ]
    if id_cols and incoming_df.count() <= broadcast_rows:
        id_hashes = F.broadcast(incoming_df.select(F.xxhash64(*id_cols).alias("_ids")))
        stored_content = stored_content.join(
            id_hashes, F.xxhash64(*id_cols) == F.col("_ids"), "left_semi"
        )
    combined = union_all(
        [
            incoming_df.withColumn("_stored", F.lit(False)),
            stored_content.withColumn("_stored", F.lit(True)),
        ]
    )
    return (
        _aggregate_duplicates(combined, F.bool_or("_stored").alias("_stored"))
        .filter(~F.col("_stored"))
        .drop("_stored")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorted first.

    Uses an aggregate instead of a window so that hot keys are reduced in each task before the shuffle.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*map(quoted, df.columns))


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, excluding any that contain a null."""
    return df.select(*columns).dropna().distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
