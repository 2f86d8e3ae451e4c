"""Versioned tables with atomic commits.

Spark's overwrite mode clears the target directory before writing, so a failed job loses the table and a
merge cannot read the data it is replacing. Instead, every write goes to a new directory and is then
committed by a numbered JSON manifest that lists the table's data directories::

    fact_sales/_versions/00000002.json
    fact_sales/data-5f0c.../yyyymm=202401/*.parquet

A job that fails before the commit leaves the table unchanged. Earlier versions remain readable until
retention expires them. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.runtime import empty_frame
from tallyhouse.sources.files import HadoopFileSystem, new_folder
from tallyhouse.sources.plain import PLAIN_FOLDER, refresh_plain_copy

_log = logging.getLogger(__name__)

UNPARTITIONED = "all"
MONTH_COLUMN = "yyyymm"

# CSV options that round-trip leading and trailing whitespace, quotes, backslashes, line breaks and microseconds.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "lineSep": "\n",
    "quoteAll": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": LOSSLESS_CSV_OPTIONS}


class CommitLog:
    """A directory of JSON entries numbered from 1. The highest-numbered entry is the current one."""

    def __init__(self, fs: HadoopFileSystem, log_dir: str):
        self._files = fs
        self.folder = log_dir

    def latest(self) -> int:
        """Return the latest entry number, or 0 if the log is empty."""
        name = self._files.last_match(f"{self.folder}/*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, number: int) -> dict:
        return json.loads(self._files.read_text(self._path(number)))

    def written_at(self, number: int) -> int:
        return self._files.modified_at(self._path(number))

    def add(self, number: int, entry: dict) -> None:
        """Commit an entry. Fails if another writer has already committed the same number."""
        self._files.publish_text(self._path(number), json.dumps(entry, indent=1))

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 represents a table that does not exist yet.

    Attributes:
        folders: Maps each partition to its data directories, relative to the table path.
        rows_written: The number of rows written by this version's commit.
        applied: Maps each source to the last offset (batch ID or version) applied to the table.
        built_from: A fingerprint of the inputs, if the table was built from them in a full refresh.
    """

    number: int = 0
    file_format: str = "parquet"
    schema: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    rows_written: int = 0
    applied: dict[str, int] = field(default_factory=dict)
    built_from: str | None = None

    @property
    def content_id(self) -> str:
        """A hash of the data directory names. It differs between writes because names are never reused."""
        return hashlib.sha256(" ".join(self.folders_of()).encode()).hexdigest()[:16]

    def contains(self, source: str, offset: int) -> bool:
        return self.applied.get(source, -1) >= offset

    def folders_of(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the directories that may contain rows of the given partitions, or all directories by default."""
        selected = (
            self.folders.keys()
            if partitions is None
            else {UNPARTITIONED, *partitions} & self.folders.keys()
        )
        return [
            data_dir
            for partition in sorted(selected)
            for data_dir in self.folders[partition]
        ]


class Table:
    """A versioned table stored in a directory.

    Args:
        month: The yyyymm expression for a table partitioned by month. Rows with a null month go to partition 0.
        bucket: The bucket number expression for a table bucketed by key instead. Must have a small, fixed range.
        plain: Also maintain a plain Parquet copy of the current version in ``plain_location``. Once that copy
            exists, every writer refreshes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month: Column | None = None,
        bucket: Column | None = None,
        plain: bool = False,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]
        self.plain_location = f"{self.path}/{PLAIN_FOLDER}"
        self.partition = bucket if month is None else F.coalesce(month, F.lit(0))
        self._partition_column = "bucket" if month is None else MONTH_COLUMN
        self._plain = plain
        self._files = HadoopFileSystem(spark)
        self._journal = CommitLog(self._files, f"{self.path}/_versions")
        self._retention = CommitLog(self._files, f"{self.path}/_freed")

    def exists(self) -> bool:
        return self._journal.latest() > 0

    def version(self, number: int | None = None) -> Version:
        """Return a committed version, defaulting to the latest."""
        number = self._journal.latest() if number is None else number
        return Version(**self._journal.read(number)) if number else Version()

    def has_applied(self, source: str, offset: int = 0) -> bool:
        """Return whether a delivery, or a stream up to the given batch, has already been applied."""
        return self.version().contains(source, offset)

    def published_at(self, version: int) -> int:
        return self._journal.written_at(version)

    def kept_versions(self) -> range:
        """Return the version numbers that have not expired."""
        return range(self._retention.latest() + 1, self._journal.latest() + 1)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``. There is at most one per calendar month or bucket."""
        return {
            str(partition)
            for (partition,) in rows.select(self.partition).distinct().collect()
        }

    def paths(self, version: Version) -> list[str]:
        """Return a version's data paths, for tools that read the files directly."""
        return [f"{self.path}/{data_dir}" for data_dir in version.folders_of()]

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table. With ``partitions``, other partitions are pruned before file listing."""
        if version and version <= self._retention.latest():
            raise FileNotFoundError(
                f"Version {version} of table {self.name} was freed by retention"
            )
        snapshot = self.version(version)
        return self._scan(snapshot, snapshot.folders_of(partitions))

    def read_with_month(self) -> DataFrame:
        """Read the table, exposing ``yyyymm`` for partition pruning if all data is partitioned by month."""
        snapshot, dirs_by_root = self.version(), {}
        for data_dir in snapshot.folders_of():
            dirs_by_root.setdefault(data_dir.split("/")[0], []).append(data_dir)
        if not dirs_by_root or not all(
            f"/{MONTH_COLUMN}=" in data_dir for data_dir in snapshot.folders_of()
        ):
            return self._scan(snapshot, snapshot.folders_of())
        scans = [
            self._scan(snapshot, dirs, basePath=f"{self.path}/{root}")
            for root, dirs in dirs_by_root.items()
        ]
        return reduce(DataFrame.unionByName, scans)

    def read_appended(self, from_version: int, to_version: int) -> DataFrame:
        """Read the rows appended after ``from_version`` up to ``to_version``. Fails if any data was rewritten."""
        snapshot = self.version(to_version)
        old_dirs = set(self.version(from_version).folders_of())
        new_dirs = set(snapshot.folders_of())
        if not old_dirs <= new_dirs:
            raise ValueError(
                f"Table {self.name} was rewritten after version {from_version}"
            )
        return self._scan(snapshot, sorted(new_dirs - old_dirs))

    def changed_months(self, from_version: int, to_version: int) -> set[str]:
        """Return the partitions that were written or removed between two versions."""
        old_dirs = self.version(from_version).folders
        new_dirs = self.version(to_version).folders
        return {
            month
            for month in old_dirs.keys() | new_dirs.keys()
            if old_dirs.get(month) != new_dirs.get(month)
        }

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the data directories not referenced by the latest versions, for a retention job to clean up."""
        latest = self._journal.latest()
        retained = [
            self.version(number)
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
        ]
        referenced = {
            data_dir.split("/")[0]
            for version in retained
            for data_dir in version.folders_of()
        }
        names = self._files.child_names(self.path)
        return [
            f"{self.path}/{name}"
            for name in sorted(names)
            if name.startswith("data-") and name not in referenced
        ]

    def give_up_versions(self, keep_versions: int) -> list[str]:
        """Expire all but the latest versions and return :meth:`unused_folders`. The current version never expires."""
        keep_versions = max(keep_versions, 1)
        if expired := self.kept_versions()[:-keep_versions]:
            self._retention.add(expired[-1], {"first": expired[0]})
        return self.unused_folders(len(self.kept_versions()))

    def replace(
        self,
        rows: DataFrame,
        *,
        built_from: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> Version:
        """Overwrite the whole table with ``rows`` and reset its applied source offsets."""
        base = Version(self._journal.latest(), file_format)
        return self._publish(
            base, rows, kept={}, applied=None, built_from=built_from, options=options
        )

    def append(
        self, rows: DataFrame, *, applied: Mapping[str, int] | None = None
    ) -> Version:
        """Append rows and record their source offsets in the same commit. Columns are matched by name."""
        base = self.version()
        if base.number:
            rows = self._scan(base, []).unionByName(rows, allowMissingColumns=True)
        return self._publish(base, rows, base.folders, applied)

    def rewrite(
        self,
        rows: DataFrame,
        *,
        partitions: Collection[str] | None = None,
        applied: Mapping[str, int] | None = None,
    ) -> Version:
        """Overwrite the data that ``read(partitions)`` returns with ``rows``. Other partitions are unchanged."""
        base = self.version()
        replaced = (
            base.folders.keys() if partitions is None else {UNPARTITIONED, *partitions}
        )
        retained_dirs = {
            name: data_dirs
            for name, data_dirs in base.folders.items()
            if name not in replaced
        }
        return self._publish(base, rows, retained_dirs, applied)

    def _scan(
        self, version: Version, data_dirs: list[str], **options: str
    ) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"Table {self.name} does not exist at {self.path}")
        schema = StructType.fromJson(version.schema)
        if not data_dirs:
            return empty_frame(self.spark, schema)
        paths = [f"{self.path}/{data_dir}" for data_dir in data_dirs]
        options |= _FORMAT_OPTIONS[version.file_format]
        return self.spark.read.load(paths, version.file_format, schema, **options)

    def _publish(
        self,
        base: Version,
        rows: DataFrame,
        kept: dict[str, list[str]],
        applied: Mapping[str, int] | None,
        built_from: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> Version:
        for source, offset in (applied or {}).items():
            if base.contains(source, offset):
                raise FileExistsError(
                    f"Another writer has already applied {source} to {self.name}"
                )
        with new_folder(self.path, "data") as data_dir:
            new_dirs, row_count = self._write(
                rows, data_dir, base.file_format, options or {}
            )
            version = Version(
                number=base.number + 1,
                file_format=base.file_format,
                schema=rows.schema.jsonValue(),
                folders=kept
                | {
                    name: [*kept.get(name, []), new_dir]
                    for name, new_dir in new_dirs.items()
                },
                rows_written=row_count,
                applied={**base.applied, **(applied or {})},
                built_from=built_from,
            )
            # Refresh the plain copy first, so a failure during the refresh leaves the write uncommitted for a retry.
            if self._plain or self._files.exists(self.plain_location):
                is_plain = (
                    base.file_format == "parquet"
                    and not options
                    and self._partition_column not in rows.columns
                )
                scan = partial(self._scan, version)
                plain_dirs = new_dirs.values() if is_plain else ()
                refresh_plain_copy(
                    self._files, self.path, version.folders_of(), scan, plain_dirs
                )
            self._journal.add(version.number, asdict(version))
        _log.info(
            "Published version %d of %s with %d new rows",
            version.number,
            self.name,
            row_count,
        )
        return version

    def _write(
        self,
        rows: DataFrame,
        data_dir: str,
        file_format: str,
        options: Mapping[str, str],
    ) -> tuple[dict[str, str], int]:
        """Write to a new directory and return the partition-to-directory mapping and the row count."""
        path = f"{self.path}/{data_dir}"
        options = {**_FORMAT_OPTIONS[file_format], **options}
        metrics = Observation()
        if self.partition is None:
            rows.observe(metrics, F.count("*").alias("rows")).write.save(
                path, file_format, **options
            )
            return {UNPARTITIONED: data_dir}, metrics.get["rows"]
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        rebalanced_df = rows.withColumn(self._partition_column, self.partition).hint(
            "rebalance", self._partition_column
        )
        writer = rebalanced_df.observe(metrics, F.count("*").alias("rows")).write
        writer.save(path, file_format, partitionBy=self._partition_column, **options)
        names = [
            name
            for name in self._files.child_names(path)
            if name.startswith(f"{self._partition_column}=")
        ]
        return {
            name.split("=")[1]: f"{data_dir}/{name}" for name in names
        }, metrics.get["rows"]
