"""Utilities for small files on any Spark-accessible file system (HDFS, object stores, local)."""

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return spark._jvm.org.apache.hadoop.fs.Path(path)


class FileEntry(NamedTuple):
    folder: str
    name: str | None = None
    size_bytes: int | None = None
    modified: int | None = None


class Location:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = _hadoop_path(spark, self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def walk(self) -> Iterator[FileEntry]:
        """Expand this path as a glob pattern and yield every file at or below the matches.

        An empty folder yields an entry whose `name` is None.
        """
        pending = [*(self._files.globStatus(self._path) or [])]
        if not pending:
            raise FileNotFoundError(self.path)
        while pending:
            status = pending.pop()
            path = status.getPath()
            if not status.isDirectory():
                folder, _, name = path.toString().rpartition("/")
                yield FileEntry(
                    folder, name, status.getLen(), status.getModificationTime()
                )
            elif children := [*self._files.listStatus(path)]:
                pending += children
            else:
                yield FileEntry(path.toString())

    def edition(self) -> str:
        """Return a hash of the file metadata at or below this path, for change detection."""
        return hashlib.sha256(repr(sorted(map(repr, self.walk()))).encode()).hexdigest()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def copy_to(self, target: "Location") -> None:
        """Copy this file to `target`, which must not already exist."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        streams = self._files.open(self._path), target._files.create(
            target._path, False
        )
        self.spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
            *streams, hadoop_conf, True
        )

    def write_new_text(self, text: str) -> None:
        """Write `text` to a new file. Fail without overwriting if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Rename this file to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def make_folder(self) -> None:
        """Create this folder, which must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._made_here = True

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not already exist, and delete it when Spark exits."""
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete this folder recursively. Raise PermissionError unless this instance created it."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not created here")
        self._files.delete(self._path, True)
        self._made_here = False
