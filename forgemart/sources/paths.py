"""Basic file operations on any file system that the Spark session can write to."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession


class SharedPath:
    """A path accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def physical_uri(self) -> str:
        """Return the fully resolved URI, for readers that don't use the Hadoop configuration.

        Applies the default file system and resolves mount tables. The path need not exist.
        """
        path, missing_segments = self._path, []
        while not self._fs.exists(path) and path.getParent() is not None:
            missing_segments.insert(0, quote(path.getName()))
            path = path.getParent()
        uri = self._fs.resolvePath(path).toUri()
        scheme = "s3" if uri.getScheme() == "s3a" else uri.getScheme()
        resolved = (
            f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath().rstrip('/'))}"
        )
        return "/".join([resolved, *missing_segments])

    def for_arrow(self) -> tuple[FileSystem, str]:
        """Return the Arrow file system and path. Both are serializable for use in tasks."""
        return FileSystem.from_uri(self.physical_uri())

    def age(self) -> timedelta:
        """Return the time since this file was last modified."""
        modified_at = self._fs.getFileStatus(self._path).getModificationTime() / 1000
        return timedelta(seconds=max(0.0, time.time() - modified_at))

    def data_files(self, min_age: timedelta | None = None) -> dict[str, int]:
        """Return the size of each Parquet file at or under this path, keyed by relative path."""
        filesystem, root = self.for_arrow()
        entries = [filesystem.get_file_info(root)]
        if not entries[0].is_file:
            entries = filesystem.get_file_info(
                FileSelector(root, allow_not_found=True, recursive=True)
            )
        return {
            entry.path.removeprefix(root): entry.size
            for entry in entries
            if entry.is_file and entry.extension == "parquet"
            if not min_age
            or time.time() - entry.mtime_ns / 1e9 >= min_age.total_seconds()
        }

    def children(self) -> list[str]:
        """Return the sorted names of the entries in this folder."""
        return [entry.getPath().getName() for entry in self._sorted_entries()]

    def last_child(self) -> str | None:
        """Return the last name in sort order, or ``None`` if this folder is empty or missing."""
        entries = self._sorted_entries()
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create this file and its parent folders; an existing file is never overwritten."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this path. If ``target`` is a non-empty folder, this path is moved into it."""
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path) and not target.exists():
            raise OSError(f"Could not move {self} to {target}")

    @contextmanager
    def temporary_child(self) -> Iterator[SharedPath]:
        """Yield a unique path in this folder and delete it when the ``with`` block exits."""
        child = self / f"staging-{uuid.uuid4().hex}"
        try:
            yield child
        finally:
            self._fs.delete(child._path, True)

    def session_child(self) -> SharedPath:
        """Create a unique subfolder that is deleted when the Spark application exits."""
        child = self / f"table-{uuid.uuid4().hex}"
        self._fs.mkdirs(child._path)
        self._fs.deleteOnExit(child._path)
        return child

    def _sorted_entries(self):
        return self._fs.globStatus((self / "*")._path) or []
