"""Reclaim storage from overwritten tables, old versions and abandoned writes.

The library only deletes folders it created in the current process, so run this at the end of a load or periodically
in a long-running job. Unreferenced folders from earlier runs are reported and left for storage-level cleanup.
"""

from __future__ import annotations

from dataclasses import dataclass

from tallyhouse.plans.releases import VersionedWarehouse
from tallyhouse.sources.files import MANAGED_FOLDERS, HadoopFileSystem
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CleanupSummary:
    """Deleted file and byte counts. ``left`` lists unreferenced folders from other runs or in-progress writes."""

    files: int
    bytes: int
    left: list[str]


def expire_versions(
    location: Staging | Warehouse | VersionedWarehouse, keep_versions: int = 1
) -> CleanupSummary:
    """Expire all but the current version and the latest ``keep_versions``, and delete the unreferenced folders.

    Versions are marked as expired before anything is deleted, so an interrupted run is safe to retry.
    """
    if keep_versions < 0:
        raise ValueError("The number of versions to keep cannot be negative")
    # Snapshot first, so a write that finishes later is not deleted even if it was unpublished when versions were read.
    completed_folders = MANAGED_FOLDERS.copy()
    if isinstance(location, VersionedWarehouse):
        unreferenced = location.give_up_versions(keep_versions)
    else:
        tables = Warehouse(location.spark, location.folder).all_tables()
        unreferenced = [
            folder
            for table in tables
            for folder in table.give_up_versions(keep_versions)
        ]

    fs = HadoopFileSystem(location.spark)
    sizes = [
        fs.delete_own(folder) for folder in completed_folders.intersection(unreferenced)
    ]
    return CleanupSummary(
        sum(count for count, _ in sizes),
        sum(size for _, size in sizes),
        sorted(set(unreferenced) - completed_folders),
    )
