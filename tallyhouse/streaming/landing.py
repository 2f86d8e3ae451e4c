"""Landing zones for incoming files, read as streams with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.feeds import Feed
from tallyhouse.operators.cleanse import normalize_feed
from tallyhouse.sources.extracts import build_extract_schema
from tallyhouse.sources.workbooks import (
    WORKBOOK_GLOB,
    WORKBOOK_SCHEMA,
    binary_files_to_workbooks,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


@dataclass(frozen=True)
class ParquetLandingZone:
    """A landing zone for Parquet data, delivered as files or as subfolders that are moved in once complete.

    Attributes:
        max_bytes_per_batch: Splits a backlog into batches of about this many bytes, oldest files first.
        unmapped_columns: Additional extract columns that distinguish rows, as DDL, such as 'till string'.
    """

    spark: SparkSession
    folder: str
    max_bytes_per_batch: int | None = None
    unmapped_columns: tuple[str, ...] = ()

    def delivered(self, feed: Feed) -> DataFrame:
        """Return a stream of the feed's normalized extract rows."""
        schema = ", ".join([build_extract_schema(feed).toDDL(), *self.unmapped_columns])
        return normalize_feed(self._reader(schema).parquet(str(self.folder)), feed)

    def workbooks(self) -> DataFrame:
        """Return a stream of incoming workbooks."""
        return self._reader(WORKBOOK_SCHEMA).parquet(str(self.folder))

    def _reader(self, schema: str) -> DataStreamReader:
        rate_limit = (
            {"maxBytesPerTrigger": self.max_bytes_per_batch}
            if self.max_bytes_per_batch
            else {}
        )
        # Raise maxFileAge: by default Spark ignores files over a week older than the newest file it has seen.
        return self.spark.readStream.schema(schema).options(
            recursiveFileLookup="true", maxFileAge="36500d", **rate_limit
        )


class XlsxLandingZone(ParquetLandingZone):
    """A landing zone for raw workbook files, each in a folder named after its feed."""

    def workbooks(self) -> DataFrame:
        files = self._reader(_BINARY_FILE_SCHEMA).load(
            str(self.folder), "binaryFile", pathGlobFilter=WORKBOOK_GLOB
        )
        return binary_files_to_workbooks(
            files.withColumn("feed", F.element_at(F.split("path", "/"), -2))
        )
