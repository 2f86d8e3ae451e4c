"""The staging layer: one cleansed table per feed, stored as Parquet with a CSV fallback."""

from __future__ import annotations

import re
import warnings
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from heapq import merge
from operator import itemgetter

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import Feed, ColumnRole
from tallyhouse.functions.dates import month_key, timestamp_literal
from tallyhouse.operators.cleanse import (
    CSV_POSITION,
    EXTRACT_POSITION,
    WORKBOOK_POSITION,
    normalize_feed,
)
from tallyhouse.sources.extracts import read_csv
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.tables import Table, Version

_SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)

# Spark errors that switching file format cannot fix: job cancellation or bad input.
_NON_FORMAT_ERROR_PATTERN = re.compile(
    r"SPARK_JOB_CANCELLED|Job \d+ cancelled|InterruptedException|FAILED_READ_FILE|PythonException|USER_RAISED_EXCEPTION"
)
_MAX_PARQUET_ATTEMPTS = 2


class StagingFallbackWarning(UserWarning):
    """A staging write fell back to CSV, or a read fell back to an older copy."""


class UnreadableStagingError(RuntimeError):
    """A staging table exists, but none of its copies can be read."""


class Staging:
    """A directory of staging tables, named ``<prefix>_<feed>``.

    In addition to its own versioned tables, it reads plain ``<name>.parquet`` and ``<name>.csv`` files or
    directories written by external tools.

    Args:
        parquet_options: Options for Parquet writes, such as the compression codec.
        plain_parquet: Also maintain a plain Parquet copy in ``<base_dir>/<table>/current`` for external tools.
        single_line_csv: Assume that no CSV file read or ingested here has line breaks inside quoted fields.
            Required for Spark to split a large file across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        prefix: str = "stg",
        parquet_options: Mapping[str, str] | None = None,
        plain_parquet: bool = False,
        single_line_csv: bool = False,
    ):
        self.spark = spark
        self.folder = str(base_dir).rstrip("/")
        self._prefix = prefix
        self._parquet_options = parquet_options
        self._plain_parquet = plain_parquet
        self.single_line_csv = single_line_csv

    def table(self, feed: Feed, by_month: bool = False) -> Table:
        """Return a feed's table. With ``by_month``, writes are partitioned by the month of the business date."""
        month = month_key(feed.date_column) if by_month else None
        return Table(
            self.spark,
            f"{self.folder}/{self._prefix}_{feed.name}",
            month,
            plain=self._plain_parquet,
        )

    def quarantine(self, category: str) -> Table:
        """Return the quarantine table for a category of rejected input, such as 'workbooks' or 'cells'."""
        return Table(self.spark, f"{self.folder}/quarantine_{category}")

    def write(
        self, feed: Feed, df: DataFrame, built_from: str | None = None
    ) -> Version:
        """Overwrite a feed's table. If the Parquet write fails twice, warn and fall back to CSV under the same name.

        Job cancellations and input read errors are raised immediately, without a retry.
        """
        table = self.table(feed)
        for _ in range(_MAX_PARQUET_ATTEMPTS):
            try:
                return table.replace(
                    df, built_from=built_from, options=self._parquet_options
                )
            except _SPARK_EXCEPTIONS as error:
                if _NON_FORMAT_ERROR_PATTERN.search(f"{type(error).__name__}: {error}"):
                    raise
                last_error = error
        _warn_fallback(
            f"Could not write {table.name} as Parquet; writing CSV instead", last_error
        )
        return table.replace(df, built_from=built_from, file_format="csv")

    def read(self, feed: Feed) -> DataFrame:
        """Read the latest readable copy of a feed's table, normalized to the feed's schema and free of NaN values.

        Raises:
            FileNotFoundError: The table was never staged.
            UnreadableStagingError: The table exists, but none of its copies can be read.
        """
        table, last_error = self.table(feed), None
        for load in self._copies(table, feed):
            try:
                df = load()
            except _SPARK_EXCEPTIONS as error:
                last_error = error
                continue
            if last_error:
                _warn_fallback(
                    f"The newest copy of {table.name} is unreadable; using an earlier one",
                    last_error,
                )
            return normalize_feed(df, feed)
        if last_error:
            raise UnreadableStagingError(
                f"Staging table {table.name} loads neither as Parquet nor as CSV"
            ) from last_error
        raise FileNotFoundError(
            f"Staging table {table.name} does not exist in {self.folder}"
        )

    def read_if_present(self, feed: Feed) -> DataFrame | None:
        """Like :meth:`read`, but return None if the feed was never staged. A corrupt table still raises."""
        try:
            return self.read(feed)
        except FileNotFoundError:
            return None

    def _copies(self, table: Table, feed: Feed) -> Iterator[Callable[[], DataFrame]]:
        """Return loaders for all retained versions and plain files, most recently written first."""
        fs = HadoopFileSystem(self.spark)
        loaders = {
            f"{table.path}.parquet": self._read_plain_parquet,
            f"{table.path}.csv": self._read_plain_csv,
        }
        plain = [
            (fs.modified_at(path), partial(load, feed, path))
            for path, load in loaders.items()
            if fs.exists(path)
        ]
        plain.sort(key=itemgetter(0), reverse=True)
        versions = (
            (table.published_at(n), partial(self._read_version, table, n))
            for n in table.kept_versions()[::-1]
        )
        return (
            load for _, load in merge(versions, plain, key=itemgetter(0), reverse=True)
        )

    def _read_version(self, table: Table, version_number: int) -> DataFrame:
        version = table.version(version_number)
        paths = table.paths(version)
        if version.file_format == "parquet" and paths:
            return self._read_parquet(*paths)
        return table.read(version=version.number)

    def _read_parquet(self, *paths: str) -> DataFrame:
        """Read with schema merging, which opens every footer, so a truncated file fails here instead of mid-job."""
        return self.spark.read.option("mergeSchema", "true").parquet(*paths)

    def _read_plain_parquet(self, feed: Feed, path: str) -> DataFrame:
        """Read external Parquet, converting a date column of epoch nanoseconds to timestamps.

        Spark reads nanosecond timestamps only with ``spark.sql.legacy.parquet.nanosAsLong``, and then as integers.
        """
        df = self._read_parquet(path)
        if (feed.date_column, "bigint") not in df.dtypes:
            return df
        micros = F.expr(f"{feed.date_column} div 1000")
        epoch = timestamp_literal("1970-01-01")
        return df.withColumn(
            feed.date_column, F.timestamp_add("MICROSECOND", micros, epoch)
        )

    def _read_plain_csv(self, feed: Feed, path: str) -> DataFrame:
        """Read external CSV. Staged values are already cleansed, so they are cast without locale-aware parsing."""
        raw_df = read_csv(self.spark, path, self.single_line_csv)
        roles = {
            **dict.fromkeys(
                [*EXTRACT_POSITION, *WORKBOOK_POSITION, *CSV_POSITION[1:]],
                ColumnRole.ID,
            ),
            **feed.roles,
        }
        typed_columns = {}
        for name in roles.keys() & set(raw_df.columns):
            # Tools without nullable integers export the ID 7 as '7.0'.
            value = (
                F.col(name).try_cast("decimal(38, 9)")
                if roles[name] is ColumnRole.ID
                else F.col(name)
            )
            typed_columns[name] = value.try_cast(roles[name].value)
        return raw_df.withColumns(typed_columns)


def _warn_fallback(message: str, cause: Exception) -> None:
    reason = " ".join(str(cause).splitlines()[:2])
    warnings.warn(f"{message} ({reason})", StagingFallbackWarning, stacklevel=3)
