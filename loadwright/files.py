"""File operations through the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


def literal_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder. ``uri`` is the escaped form that Spark reports in ``_metadata``."""

    path: str
    uri: str
    is_folder: bool
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    """Return Hadoop's ``Path`` class and the application's Hadoop configuration."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


class FileSystemClient:
    """Lists and moves files and manages marker files. Only Spark jobs read and write the data itself."""

    def __init__(self, spark: SparkSession, root: str):
        self._path, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._store = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def entry(self, path: str) -> FileEntry:
        if not self.exists(path):
            raise FileNotFoundError(path)
        return self._entry(self._store.getFileStatus(self._path(path)))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._store.getContentSummary(self._path(path)).getLength()

    def set_modified(self, path: str, modified_ms: int) -> None:
        self._store.setTimes(self._path(path), modified_ms, -1)

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._store.listStatus(self._path(folder))
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def glob(self, pattern: str) -> list[FileEntry]:
        statuses = self._store.globStatus(self._path(pattern)) or []
        return [self._entry(statuses[index]) for index in range(len(statuses))]

    def parts(self, path: str) -> list[FileEntry]:
        """Return the file at ``path``, or for a folder, list its files recursively in name order."""
        entry = self.entry(path)
        if not entry.is_folder:
            return [entry]
        return [
            part for name in self.names(path) for part in self.parts(f"{path}/{name}")
        ]

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._store.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._store.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under ``parent`` and delete it when the context exits."""
        temp_folder = f"{parent}/temporary-{uuid.uuid4().hex}"
        self.make_folder(temp_folder)
        try:
            yield temp_folder
        finally:
            self._store.delete(self._path(temp_folder), True)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` if the destination exists."""
        if self.exists(destination):
            raise FileExistsError(destination)
        self._store.mkdirs(self._path(destination).getParent())
        if not self._store.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def _entry(self, status) -> FileEntry:
        path = status.getPath().toString()
        uri = self._path(path).toUri().toString()
        return FileEntry(
            path,
            uri,
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )
