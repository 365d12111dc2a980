"""File utilities built on the Hadoop FileSystem API, so they work with any URI Spark can read."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

_temporary_folders: set[str] = set()


class FileInfo(NamedTuple):
    """A file's full path, size in bytes and modification time."""

    path: str
    size: int
    modified: int


def exact_pattern(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path of :meth:`matches`, if any, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def data_files(self, path: str) -> list[FileInfo]:
        """Recursively list the files at or under ``path``, skipping those that Spark treats as hidden."""
        files = []
        for status in self._fs.listStatus(self._path(path)):
            entry_path = status.getPath().toString()
            if entry_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                files += self.data_files(entry_path)
            else:
                files.append(
                    FileInfo(entry_path, status.getLen(), status.getModificationTime())
                )
        return sorted(files)

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes = b"") -> None:
        """Atomically create a small file. An existing file is never overwritten."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/.pending-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by someone else")

    def make_folder(self, path: str) -> str:
        """Create a directory if it does not exist and return its fully qualified URI."""
        self._fs.mkdirs(self._path(path))
        return self.qualified(path)

    def new_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named temporary directory that is deleted when the application exits."""
        temp_dir = self.make_folder(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.deleteOnExit(self._path(temp_dir))
        _temporary_folders.add(temp_dir)
        return temp_dir

    def remove_temporary(self, path: str) -> None:
        """Immediately delete an entry of one of this application's temporary directories. Reject any other path."""
        if self._path(path).getParent().toString() not in _temporary_folders:
            raise PermissionError(
                f"{path} is not in a temporary folder of this application"
            )
        self._fs.delete(self._path(path), True)
