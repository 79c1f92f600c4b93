"""Storage paths accessed through Spark's Hadoop FileSystem client."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A local, HDFS or object-store path, with file system operations that Spark's writers do not provide."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._uri = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._uri}/{name}")

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        parent_uri, separator, _ = self._uri.rpartition("/")
        return StoragePath(self.spark, parent_uri if separator else ".")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def holds(self, pattern: str) -> bool:
        """Return whether this directory contains an entry matching a glob pattern."""
        file_system, path = (self / pattern)._resolve()
        return bool(file_system.globStatus(path))

    def children(self) -> list[StoragePath]:
        """List entries, skipping marker and hidden files as Spark does. A missing directory is treated as empty."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the name and modification time, in milliseconds, of each file under this directory."""
        file_system, path = self._resolve()
        for status in file_system.listStatus(path):
            name = status.getPath().getName()
            yield from (
                (self / name).files()
                if status.isDirectory()
                else [(name, status.getModificationTime())]
            )

    def delete(self) -> None:
        """Recursively delete this directory. Callers must first verify that this process created all its contents."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def make_temporary_folder(self, prefix: str) -> StoragePath:
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        file_system, path = temp_dir._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return temp_dir

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        file_system, path = self._resolve()
        _, destination = target._resolve()
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(path, destination):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self.parent / f".{self.name}.{uuid4().hex}"
        file_system, path = temp_file._resolve()
        stream = file_system.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def _resolve(self) -> tuple:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._uri or "/")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
