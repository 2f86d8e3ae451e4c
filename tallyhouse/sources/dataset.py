"""Access to a retailer's input data folder for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import FEEDS, HR, INVENTORY, SALES, Feed
from tallyhouse.operators.cleanse import coerce_numeric, normalize_feed
from tallyhouse.sources.extracts import fingerprint, read_extract
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.workbooks import WORKBOOK_SCHEMA

# DDL schema of each feed's staged history, with a placeholder for its mapped columns.
_STAGED_SCHEMA_TEMPLATES = {
    SALES.name: "{mapped}, note string",
    INVENTORY.name: "row_no bigint, {mapped}",
    HR.name: "row_no bigint, {mapped}, note string",
}


class Dataset:
    """A folder of Parquet tables.

    * ``staged_<feed>.parquet``: history staged by previous loads.
    * ``raw_<feed>.parquet``: newly delivered extracts.
    * ``workbooks.parquet``: newly delivered spreadsheet files.
    * ``renamed_workbooks.parquet``: spreadsheet files with source-specific column headers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def history(self) -> Staging:
        """Return the staged history as a staging location for jobs."""
        return Staging(self.spark, self.folder, prefix="staged")

    def staged(self, feed: Feed) -> DataFrame:
        """Read a feed's staged history, converting NaN to null."""
        mapped_ddl = ", ".join(
            f"{column} {role.value}" for column, role in feed.roles.items()
        )
        reader = self.spark.read.schema(
            _STAGED_SCHEMA_TEMPLATES[feed.name].format(mapped=mapped_ddl)
        )
        return coerce_numeric(
            reader.parquet(self.path(f"staged_{feed.name}")), feed.measures
        )

    def all_staged(self) -> dict[str, DataFrame]:
        """Return the staged history of every feed, keyed by feed name."""
        return {feed.name: self.staged(feed) for feed in FEEDS}

    def extract_path(self, feed: Feed) -> str:
        return self.path(f"raw_{feed.name}")

    def delivery_name(self, *feeds: Feed) -> str:
        """Build an ID from extract paths and fingerprints, so new files at the same path count as a new delivery."""
        return ", ".join(
            f"{path} ({fingerprint(self.spark, path)})"
            for path in map(self.extract_path, feeds)
        )

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw extract."""
        return read_extract(self.spark, self.extract_path(feed), feed)

    def delivered(self, feed: Feed) -> DataFrame:
        """Read and normalize a feed's extract without deduplicating it."""
        return normalize_feed(self.raw(feed), feed)

    def workbooks(self, table: str = "workbooks") -> DataFrame:
        return self.spark.read.schema(WORKBOOK_SCHEMA).parquet(self.path(table))
