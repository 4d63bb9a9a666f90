"""File system access to shared storage from the driver and from executors."""

from __future__ import annotations

from functools import cached_property

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(self._new_path(path))

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    @cached_property
    def parent(self) -> Folder:
        return Folder(self._spark, self._path.getParent().toString())

    def has(self, name: str) -> bool:
        """Return whether the relative path exists in this folder."""
        return self._files.exists(self._child(name))

    def is_empty(self) -> bool:
        """Return whether the folder is empty or does not exist."""
        if not self._files.exists(self._path):
            return True
        return not self._files.listStatusIterator(self._path).hasNext()

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix>N``, in ascending order."""
        entries = self._files.globStatus(self._child(f"{prefix}[0-9]*")) or ()
        return sorted(
            int(entry.getPath().getName().removeprefix(prefix)) for entry in entries
        )

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent folders."""
        self._files.createNewFile(self._child(name))

    def _child(self, name: str):
        return self._new_path(self._path, name)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop URI to an Arrow file system and a path within it."""
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class RangeReader:
    """Reads byte ranges of files under a folder on executors. I/O errors propagate and fail the task."""

    def __init__(self, uri: str) -> None:
        self._uri = uri

    def __call__(self, path: str, start: int = 0, stop: int | None = None) -> bytes:
        if start == stop:
            return b""
        fs, root = self._storage
        with fs.open_input_file(f"{root}/{path}") as file:
            return file.read_at((file.size() if stop is None else stop) - start, start)

    @cached_property
    def _storage(self) -> tuple[FileSystem, str]:
        return resolve_file_system(self._uri)
