"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem, so they access the same storage with the same
credentials as table reads and writes. This is the only module that calls the JVM directly.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*); isDirectory=(true|false)(?:; length=(\d+))?.*?; modification_time=(-?\d+)",
    re.S,
)


class Entry(NamedTuple):
    path: str
    is_folder: bool
    size: int
    modified_millis: int


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class Location:
    """A file or directory on any file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified_name(self) -> str:
        """Return the absolute path with its scheme, as Spark's file sources report it."""
        return self._fs.makeQualified(self._path).toString().rstrip("/")

    def _joined(self, java_array) -> str:
        """Join a JVM array into a NUL-delimited string to avoid a Py4J round trip per element."""
        return self._class("scala.Predef").genericWrapArray(java_array).mkString("\0")

    def entries(self) -> list[Entry]:
        """List the directory's entries in a single call. For a file, list only that file."""
        statuses = filter(
            None, self._joined(self._fs.listStatus(self._path)).split("\0")
        )
        fields = (_FILE_STATUS_PATTERN.search(status).groups(0) for status in statuses)
        return [
            Entry(path, is_dir == "true", int(size), int(mtime_ms))
            for path, is_dir, size, mtime_ms in fields
        ]

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding dotfiles, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        names = (path.rpartition("/")[2] for path in self._joined(paths).split("\0"))
        return sorted(name for name in names if name and not name.startswith("."))

    def ensure_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._class("org.apache.hadoop.fs.Path")(
            self._path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(
                f"{self._path.toString()} was published by another writer"
            )

    def create_folder_until_exit(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        self._create_new_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[None]:
        """Create this directory and delete it when the context exits. It must not already exist."""
        self._create_new_folder()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)

    def _create_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.ensure_folder()
