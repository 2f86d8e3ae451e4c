"""Versioned rebuilds (write-audit-publish): build a star schema in isolation, validate it and publish it atomically."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds import INVENTORY, SALES, Feed
from tallyhouse.operators.cleanse import union_all
from tallyhouse.operators.dimensions import sold_products
from tallyhouse.plans.control import RunControl
from tallyhouse.plans.star import (
    STAR,
    StagedTables,
    StarTable,
    star_summary,
    store_star,
)
from tallyhouse.runtime import run_concurrently, local_frame
from tallyhouse.sources.files import HadoopFileSystem, new_folder
from tallyhouse.sources.tables import CommitLog
from tallyhouse.sources.warehouse import Warehouse

# The table version written by a rebuild, before any later merges.
_INITIAL_TABLE_VERSION = 1


class ReleaseCheckError(RuntimeError):
    """Raised when a rebuilt warehouse fails reconciliation with staging. The build is not published."""


class VersionedWarehouse:
    """A folder of complete warehouse versions, numbered from 1, one of which is current.

    A single commit log entry lists the versions and points to the current one. Readers resolve it once, in
    :meth:`open`, so they see all seven tables from the same version even if another is published concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._journal = CommitLog(HadoopFileSystem(spark), f"{self.folder}/_releases")

    def current_version(self) -> int:
        """Return the current version number, or 0 before the first release."""
        return self._state()[2]

    def open(self, version: int | None = None) -> Warehouse:
        """Open a published version, defaulting to the current one."""
        _, builds, current = self._state()
        return self._warehouse(builds, current if version is None else version)

    def rebuild(
        self,
        staged: StagedTables,
        control: RunControl = RunControl(),
        unchanged: Collection[Feed] = (),
    ) -> int:
        """Build, validate and publish a new version and return its number. On failure, the current one is unaffected.

        Args:
            unchanged: Feeds the caller guarantees have exactly the rows the current version was built from. Their
                dimension data is copied instead of recomputed. Fact tables are always rebuilt from staging.
        """
        current = self.open() if unchanged else None
        observations = {table.name: Observation() for table in STAR if table.is_fact}
        tables = [
            (
                _with_input_row_count(table, observations[table.name])
                if table.is_fact
                else table
            )
            for table in STAR
        ]
        if current:
            tables = [
                (
                    table
                    if table.is_fact
                    else _with_dimension_reuse(table, current, unchanged)
                )
                for table in tables
            ]
        with new_folder(self.folder, "build") as build:
            candidate = Warehouse(self.spark, f"{self.folder}/{build}")
            store_star(staged, candidate, control, tables=tables)
            check_fact_counts(
                candidate,
                staged,
                {name: obs.get["rows"] for name, obs in observations.items()},
            )
            if current:
                _check_unchanged(candidate, current, unchanged)
            commit_number, builds, _ = self._state()
            self._journal.add(
                commit_number + 1,
                {"builds": [*builds, build], "current": len(builds) + 1},
            )
        return len(builds) + 1

    def restore(self, version: int) -> None:
        """Roll back to an earlier version. Later versions remain readable."""
        commit_number, builds, _ = self._state()
        self._warehouse(builds, version)
        self._journal.add(commit_number + 1, {"builds": builds, "current": version})

    def give_up_versions(self, keep_versions: int) -> list[str]:
        """Expire all but the current version and the latest ``keep_versions``, and return the unreferenced folders."""
        commit_number, builds, current = self._state()
        retained = [
            build if n == current or n > len(builds) - keep_versions else None
            for n, build in enumerate(builds, 1)
        ]
        if retained != builds:
            self._journal.add(
                commit_number + 1, {"builds": retained, "current": current}
            )
        fs = HadoopFileSystem(self.spark)
        names = fs.child_names(self.folder) if fs.exists(self.folder) else []
        return [
            f"{self.folder}/{name}"
            for name in names
            if name.startswith("build-") and name not in retained
        ]

    def summary(self) -> DataFrame:
        """Compute each table's size and control total per version from the stored data; null for expired versions."""
        _, builds, current = self._state()
        expired_summary = local_frame(
            self.spark, [(table.name,) for table in STAR], "table_name string"
        )
        return union_all(
            (
                expired_summary
                if build is None
                else star_summary(self._warehouse(builds, version))
            ).select(
                F.lit(version).alias("version"),
                "*",
                F.lit(version == current).alias("is_current"),
            )
            for version, build in enumerate(builds or [""], 1)
        )

    def _state(self) -> tuple[int, list[str | None], int]:
        """Return the latest commit number, each version's folder (None if expired) and the current version."""
        commit_number = self._journal.latest()
        state = (
            self._journal.read(commit_number)
            if commit_number
            else {"builds": [], "current": 0}
        )
        return commit_number, state["builds"], state["current"]

    def _warehouse(self, builds: list[str | None], version: int) -> Warehouse:
        if not 1 <= version <= len(builds):
            raise FileNotFoundError(
                f"Version {version} of the warehouse in {self.folder} was never published"
            )
        if builds[version - 1] is None:
            raise FileNotFoundError(
                f"Version {version} of the warehouse in {self.folder} was freed by retention"
            )
        return Warehouse(self.spark, f"{self.folder}/{builds[version - 1]}")


def _with_input_row_count(fact: StarTable, observation: Observation) -> StarTable:
    """Return a copy of ``fact`` that records its input row count in the observation's ``rows`` metric."""
    return replace(
        fact,
        operator=lambda df: fact.operator(
            df.observe(observation, F.count("*").alias("rows"))
        ),
    )


def _with_dimension_reuse(
    dimension: StarTable, current: Warehouse, unchanged: Collection[Feed]
) -> StarTable:
    """Return a dimension definition that, where possible, reads its table in ``current`` instead of unchanged feeds."""
    read_existing = partial(
        current.table(dimension.name).read, version=_INITIAL_TABLE_VERSION
    )
    if all(feed in unchanged for feed in dimension.feeds):
        return StarTable(dimension.name, read_existing, ())
    if dimension.name == "dim_product" and SALES in unchanged:
        return StarTable(
            dimension.name,
            partial(dimension.operator, sold_products(read_existing())),
            (INVENTORY,),
        )
    return dimension


def _check_unchanged(
    candidate: Warehouse, current: Warehouse, unchanged: Collection[Feed]
) -> None:
    """Raise if a fact table's row count changed even though its feed was declared unchanged."""
    for fact in (
        table for table in STAR if table.is_fact and table.feeds[0] in unchanged
    ):
        old_count, new_count = (
            warehouse.table(fact.name).version(_INITIAL_TABLE_VERSION).rows_written
            for warehouse in (current, candidate)
        )
        if old_count != new_count:
            raise ReleaseCheckError(
                f"Feed '{fact.feeds[0].name}' is not unchanged: it had {old_count} rows, and has {new_count}"
            )


def check_fact_counts(
    warehouse: Warehouse,
    staged: StagedTables,
    staged_counts: Mapping[str, int] | None = None,
) -> None:
    """Raise if any fact table's row count differs from that of its source staging table.

    Args:
        staged_counts: Optional precomputed staging row counts, keyed by fact table name.
    """
    facts = [table for table in STAR if table.is_fact]
    counts = run_concurrently(
        warehouse.spark, [warehouse.read(fact.name).count for fact in facts]
    )
    for fact, actual in zip(facts, counts):
        expected = (
            staged_counts[fact.name]
            if staged_counts
            else staged[fact.feeds[0].name].count()
        )
        if actual != expected:
            raise ReleaseCheckError(
                f"{fact.name} has {actual} rows, but {expected} were staged"
            )
