"""Export a table's current version as plain Parquet at a fixed path, for tools that cannot read versioned tables.

The copy in ``<table>/current`` has one ``slice`` partition per data folder of the current version, so a merge copies
only the folders it wrote. If the storage supports hard links, a partition shares files with its source folder, so
external tools must not modify them in place. Do not read the copy while a job is writing to the table.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.files import MANAGED_FOLDERS, HadoopFileSystem, new_folder

PLAIN_FOLDER = "current"

_DATA_FOLDER_PATTERN = r"(data-[0-9a-f]{32}(/\w+=-?\d+)?)/[^/]+$"


def refresh_plain_copy(
    fs: HadoopFileSystem,
    table_path: str,
    folders: Sequence[str],
    scan: Callable[[list[str]], DataFrame],
    linkable_folders: Collection[str] = (),
) -> None:
    """Sync the plain Parquet copy to exactly the rows in ``folders``, even after an interrupted refresh.

    Args:
        linkable_folders: Folders that contain plain Parquet with all the table's columns, and so can be hard-linked.
    """
    export_dir = f"{table_path}/{PLAIN_FOLDER}"
    empty_df = scan([])
    # Partition names hash the source folder and table schema, so adding a column rewrites every partition.
    dtypes = str(empty_df.dtypes)
    slices = {
        f"slice=s{hashlib.sha1((folder + dtypes).encode()).hexdigest()}": folder
        for folder in folders or [""]
    }
    fs.make_folder(export_dir)
    existing = {
        name for name in fs.child_names(export_dir) if name.startswith("slice=")
    }
    missing = slices.keys() - existing

    with new_folder(table_path, "data") as temp_name:
        link_dir = f"{table_path}/{temp_name}/links"
        copy_dir = f"{table_path}/{temp_name}/copies"
        linked = set()
        for name in missing:
            if slices[name] in linkable_folders and fs.link_files(
                f"{table_path}/{slices[name]}", f"{link_dir}/{name}"
            ):
                linked.add(name)
        if folders and missing - linked:
            _copy_slices(
                {name: slices[name] for name in missing - linked},
                dtypes,
                scan,
                copy_dir,
            )
        for name in existing - slices.keys():
            obsolete_path = f"{table_path}/data-{uuid.uuid4().hex}"
            fs.move(f"{export_dir}/{name}", obsolete_path)
            if f"{export_dir}/{name}" in MANAGED_FOLDERS:
                MANAGED_FOLDERS.add(obsolete_path)
        for name in missing:
            temp_path = f"{link_dir if name in linked else copy_dir}/{name}"
            if not fs.exists(temp_path):
                empty_df.write.parquet(temp_path)
            fs.move(temp_path, f"{export_dir}/{name}")
            MANAGED_FOLDERS.add(f"{export_dir}/{name}")


def _copy_slices(
    slices: Mapping[str, str],
    dtypes: str,
    scan: Callable[[list[str]], DataFrame],
    target: str,
) -> None:
    """Copy each slice's folder to ``<target>/<slice>``. A single folder skips the partitioned write and its sort."""
    df = scan(list(slices.values()))
    if len(slices) == 1:
        (name,) = slices
        df.write.parquet(f"{target}/{name}")
        return
    source_folder = F.regexp_extract("_metadata.file_path", _DATA_FOLDER_PATTERN, 1)
    partition_value = F.concat(
        F.lit("s"), F.sha1(F.concat(source_folder, F.lit(dtypes)))
    )
    df.withColumn("slice", partition_value).write.parquet(target, partitionBy="slice")
