"""Helpers for human-readable, single-file CSV and Markdown reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.runtime import scratch_folder
from tallyhouse.sources.files import HadoopFileSystem


def write_csv_report(
    report: DataFrame, path: str, order: Sequence[ColumnOrName]
) -> str:
    """Write a report as a single sorted CSV file with a header and return its path.

    Intended for results whose row count is bounded by the number of periods or features. Anything that grows
    with data volume belongs in a :class:`~tallyhouse.sources.tables.Table`.
    """
    spark = report.sparkSession
    fs = HadoopFileSystem(spark)
    temp_dir = scratch_folder(spark, "report")
    report.repartition(1).sortWithinPartitions(*order).write.csv(
        temp_dir, header=True, escape='"'
    )
    fs.copy(f"{temp_dir}/{fs.last_match(f'{temp_dir}/*.csv')}", path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report with the given schema."""
    return spark.read.csv(path, schema=schema, header=True, escape='"')


def format_markdown_table(header: Sequence[str], rows: Iterable[Sequence]) -> str:
    """Format a small set of rows as a Markdown table, rounding floats to six significant digits."""
    formatted_rows = [
        [f"{value:.6g}" if isinstance(value, float) else str(value) for value in row]
        for row in rows
    ]
    return "\n".join(
        f"| {' | '.join(cells)} |"
        for cells in [header, ["---"] * len(header), *formatted_rows]
    )
