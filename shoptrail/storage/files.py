"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid
from collections.abc import Sequence

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def count(self, pattern: str = "*") -> int:
        """Count the entries that match a glob ``pattern``, or return 0 if this directory does not exist."""
        return len(self._entries(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this directory that match a glob ``pattern``."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def any_name(self, pattern: str = "*") -> str | None:
        """Return an arbitrary name in this directory that matches a glob ``pattern``, or ``None``."""
        return next(
            (entry.getPath().getName() for entry in self._entries(pattern)), None
        )

    def make_folder(self) -> None:
        """Create this directory and its parents."""
        self._file_system.mkdirs(self._path)

    def make_marker(self) -> None:
        """Create a marker file. It is empty, so readers can never see a partial write."""
        self._file_system.create(self._path, False).close()

    def for_tasks(self) -> tuple[arrow_fs.FileSystem, str]:
        """Return a PyArrow file system for use in Python tasks, and this location's path within it."""
        uri = self._file_system.makeQualified(self._path).toUri()
        scheme = re.sub(r"^s3[an]$", "s3", uri.getScheme())
        filesystem, root_path = arrow_fs.FileSystem.from_uri(
            f"{scheme}://{uri.getAuthority() or ''}/"
        )
        return arrow_fs.SubTreeFileSystem(root_path, filesystem), uri.getPath().strip(
            "/"
        )

    def store_uri(self) -> str:
        """Return the file system's root URI. Prepend it to a relative path to get one that Spark can read."""
        uri = self._file_system.getUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}/"

    def _entries(self, pattern: str) -> Sequence:
        if not self.exists():
            return []
        return self._file_system.listStatus(
            self._path, self._hadoop.GlobFilter(pattern)
        )


class ManagedFolder(Location):
    """A directory with a unique, generated name. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Delete this directory recursively."""
        self._file_system.delete(self._path, True)
