"""File system operations not provided by Spark's readers and writers."""

import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system of `path`. Supports local, HDFS and object-store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def children(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted names in `folder` matching a glob, or [] if `folder` doesn't exist."""
        return sorted(
            status.getPath().getName() for status in self._glob(folder, pattern)
        )

    def has_child(self, folder: str, pattern: str) -> bool:
        return len(self._glob(folder, pattern)) > 0

    def descendants(self, folder: str, pattern: str) -> list[str]:
        """Return the full paths under `folder` that match a glob pattern of any depth."""
        return [status.getPath().toString() for status in self._glob(folder, pattern)]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = new_unique_path(path.rpartition("/")[0], "_writing")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, path: str, new_path: str) -> None:
        if not self._fs.rename(self._path(path), self._path(new_path)):
            raise OSError(f"Could not rename {path} to {new_path}.")

    def _glob(self, folder: str, pattern: str) -> Sequence:
        return self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or []


class OwnedDirectory(FileSystem):
    """A uniquely named directory owned by this run, and therefore the only kind safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self.path = new_unique_path(parent, label)
        self.name = self.path.rpartition("/")[2]

    def remove(self) -> None:
        """Recursively delete the directory and everything this run wrote to it."""
        self._fs.delete(self._path(self.path), True)


class JsonSidecar(FileSystem):
    """Small JSON metadata stored alongside a table, with one file per version."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.folder = folder
        self._n_known = 0

    def n_versions(self) -> int:
        """Return the latest version number. Versions are contiguous, so no listing is needed."""
        stride = 1
        while self.exists(self._file(self._n_known + stride)):
            self._n_known, stride = self._n_known + stride, 2 * stride
        while stride := stride // 2:
            self._n_known += stride * self.exists(self._file(self._n_known + stride))
        return self._n_known

    def read(self, default: Any = None) -> Any:
        return self.read_version(version) if (version := self.n_versions()) else default

    def read_version(self, version: int) -> Any:
        return json.loads(self.read_text(self._file(version)))

    def write(self, value: Any) -> None:
        self.write_text(self._file(self.n_versions() + 1), json.dumps(value))

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:09}.json"


def new_unique_path(parent: str, label: str) -> str:
    """Return a unique path under `parent` whose name is prefixed with `label`."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
