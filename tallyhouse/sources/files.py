"""File system utilities for any storage Spark is configured to access (HDFS, object stores, local)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

MANAGED_FOLDERS: set[str] = set()
"""Data folders that this process created and is no longer writing to. No other table data is ever deleted."""


@contextmanager
def new_folder(parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique folder name under ``parent`` and register it as managed on exit, even if the block fails."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        MANAGED_FOLDERS.add(f"{parent}/{name}")


class HadoopFileSystem:
    """Wrapper around the session's Hadoop file systems for marker and report files. Data I/O goes through Spark."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def locate(self, path: str):
        """Resolve ``path`` to its Hadoop ``FileSystem`` and ``Path``."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, pattern: str) -> bool:
        """Return whether a path, or anything matching a glob pattern, exists."""
        fs, hadoop_path = self.locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def modified_at(self, path: str) -> int:
        fs, hadoop_path = self.locate(path)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or ``None`` if nothing matches."""
        fs, hadoop_path = self.locate(pattern)
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def child_names(self, folder: str) -> list[str]:
        fs, hadoop_path = self.locate(folder)
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self.locate(folder)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing and renaming a temporary file. Fails if ``path`` exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, text)
        self.move(temp_path, path)

    def copy(self, source: str, target: str) -> None:
        """Copy the file ``source`` to ``target``, overwriting any existing file."""
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(*self.locate(source), *self.locate(target), False, self._conf)

    def link_files(self, source: str, target: str) -> bool:
        """Hard-link the files in ``source`` into the new folder ``target`` without reading their content.

        Returns ``False`` if hard links are unavailable, as on HDFS and object stores. Do not use ``target`` then.
        """
        uris = [
            fs.makeQualified(hadoop_path).toUri()
            for fs, hadoop_path in map(self.locate, (source, target))
        ]
        if any(uri.getScheme() != "file" for uri in uris):
            return False
        source_dir, target_dir = (Path(uri.getPath()) for uri in uris)
        try:
            target_dir.mkdir(parents=True)
            for file in source_dir.iterdir():
                (target_dir / file.name).hardlink_to(file)
        except OSError:
            return False
        return True

    def delete_own(self, folder: str) -> tuple[int, int]:
        """Delete a folder listed in :data:`MANAGED_FOLDERS` and return its file count and size in bytes."""
        if folder not in MANAGED_FOLDERS:
            raise PermissionError(f"{folder} was not made by this process")
        fs, hadoop_path = self.locate(folder)
        summary = fs.getContentSummary(hadoop_path)
        if not fs.delete(hadoop_path, True):
            raise OSError(f"Could not delete {folder}")
        MANAGED_FOLDERS.discard(folder)
        return summary.getFileCount(), summary.getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if ``target`` exists."""
        fs, target_path = self.locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")
