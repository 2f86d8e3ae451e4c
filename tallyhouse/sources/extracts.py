"""Readers for bulk extracts: a feed's raw, unparsed records in Parquet or CSV."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.feeds import Feed, ColumnRole
from tallyhouse.operators.cleanse import CSV_POSITION, position_columns
from tallyhouse.sources.files import HadoopFileSystem

# Source data type for each column role. A measure value is either a number or a string.
_EXTRACT_TYPES_BY_ROLE = {
    ColumnRole.ID: "bigint",
    ColumnRole.DATE: "string",
    ColumnRole.CODE: "string",
    ColumnRole.MEASURE: "struct<num: double, text: string>",
}

# RFC 4180 CSV, as exported by spreadsheets and DataFrame libraries, with LF or CRLF line endings.
_EXTRACT_CSV_OPTIONS = {"header": "true", "escape": '"', "enforceSchema": "false"}


def build_extract_schema(feed: Feed) -> StructType:
    """Build the declared schema of a feed's Parquet extract: row number, arrival time, mapped columns and note."""
    mapped_ddl = ", ".join(
        f"{column} {_EXTRACT_TYPES_BY_ROLE[role]}"
        for column, role in feed.roles.items()
    )
    return StructType.fromDDL(
        f"row_no bigint, received_at timestamp_ntz, {mapped_ddl}, note string"
    )


def require_extract_exists(spark: SparkSession, path: str | None, feed: Feed) -> None:
    """Raise ``FileNotFoundError`` with the feed name if ``path`` is unset or does not exist."""
    if not path or not HadoopFileSystem(spark).exists(path):
        raise FileNotFoundError(f"No extract for feed '{feed.name}' at {path}")


def read_csv(spark: SparkSession, path: str, single_line: bool = False) -> DataFrame:
    """Read CSV files as string columns, adding position columns (file path, then order in the file) if absent.

    Args:
        single_line: Assume that no value contains a line break, so files can be split across tasks.
    """
    df = spark.read.options(**_EXTRACT_CSV_OPTIONS).csv(path, multiLine=not single_line)
    if position_columns(df):
        return df
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    position_exprs = (
        decoded_path,
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    return df.select(
        *[expr.alias(name) for name, expr in zip(CSV_POSITION, position_exprs)], "*"
    )


def read_extract(
    spark: SparkSession, path: str, feed: Feed, single_line_csv: bool = False
) -> DataFrame:
    """Read a feed's extract as CSV with a header if the path ends in '.csv', otherwise as Parquet.

    Types are never inferred from values. CSV columns remain strings. Parquet uses the declared schema,
    omitting missing columns and including unmapped ones. A mapped column with a different source type,
    such as a plain number, keeps that type and is converted during ingestion.
    """
    require_extract_exists(spark, path, feed)
    try:
        if path.endswith(".csv"):
            return read_csv(spark, path, single_line_csv)
        source_schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise FileNotFoundError(
                f"The extract of feed '{feed.name}' at {path} has no files"
            ) from error
        raise
    declared_fields = {
        (field.name, field.dataType.typeName()): field
        for field in build_extract_schema(feed)
    }
    fields = [
        declared_fields.get((field.name, field.dataType.typeName()), field)
        for field in source_schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file metadata under ``path`` to detect added, removed or rewritten files without reading their content."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup="true")
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"
