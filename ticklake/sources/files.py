"""Directory operations that the DataFrame API does not provide, for any Hadoop file system."""

import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

NAMES_PER_THREAD, MOST_THREADS = 64, 16


@dataclass(frozen=True)
class Location:
    """A file or directory accessible to Spark, given as a local path or a shared storage URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def matches(self) -> bool:
        """Return whether anything exists at this path, which may be a glob pattern."""
        fs, path = self.resolve()
        return bool(fs.globStatus(path))

    def file_count(self) -> int:
        """Count the files under this directory recursively, including hidden and empty ones."""
        fs, path = self.resolve()
        return fs.getContentSummary(path).getFileCount() if fs.exists(path) else 0

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        # Join the paths in the JVM, so that the number of Py4J calls does not grow with the directory.
        paths = _get_jvm_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        joined_paths = (
            _get_jvm_class(self.spark, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        return sorted(
            child.rpartition("/")[2] for child in joined_paths.split("\0") if child
        )

    def data_names(self) -> list[str]:
        """Return the entry names that Spark would read, excluding markers, checksums and staging directories."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def numbers(self) -> list[int]:
        """Return the sorted partition values of a directory that contains only names like ``batch=7``."""
        return sorted(int(name.partition("=")[2]) for name in self.data_names())

    def present(self, names: Collection[str]) -> list[str]:
        """Return the ``names`` found in this directory, sorted. Only the first segment of a nested path is checked."""
        existing_names = set(self.names())
        return sorted(
            name for name in set(names) if name.partition("/")[0] in existing_names
        )

    def pending(self) -> "Location":
        """Return a unique staging location under this directory. Readers ignore it until it is moved into place."""
        return self / "_pending" / uuid.uuid4().hex

    def make_folder(self) -> None:
        fs, path = self.resolve()
        if not fs.mkdirs(path):
            raise OSError(f"Could not create {self.path}")

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. The target must not exist, but its parent directory must."""
        fs, path = self.resolve()
        destination = target._hadoop_path()
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def resolve(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = self._hadoop_path()
        return path.getFileSystem(_get_hadoop_configuration(self.spark)), path

    def _hadoop_path(self) -> Any:
        return _get_jvm_class(self.spark, "org.apache.hadoop.fs.Path")(self.path)


@dataclass(frozen=True)
class AtomicMarker:
    """A short, durable string, stored as the name of a directory's only entry so that updates are atomic."""

    folder: Location

    def get(self) -> str:
        """Return the marker value, or an empty string if it was never set."""
        return next(iter(self.folder.data_names()), "")

    def set(self, value: str) -> None:
        if not (current_value := self.get()):
            (self.folder / value).make_folder()
        elif current_value != value:
            (self.folder / current_value).move_to(self.folder / value)


def for_each_concurrently(
    names: Sequence[str], operation: Callable[[str], None]
) -> None:
    """Apply an I/O-bound operation to each name in no fixed order, using a thread pool for large inputs.

    No operation is still running when this returns or raises.
    """
    num_threads = min(len(names) // NAMES_PER_THREAD, MOST_THREADS)

    def process_chunk(chunk: Sequence[str]) -> None:
        for name in chunk:
            operation(name)

    if num_threads < 2:
        process_chunk(names)
        return
    with ThreadPoolExecutor(num_threads) as pool:
        list(
            pool.map(
                process_chunk,
                [names[offset::num_threads] for offset in range(num_threads)],
            )
        )


@lru_cache(maxsize=16)
def _get_jvm_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)


@lru_cache(maxsize=4)
def _get_hadoop_configuration(spark: SparkSession) -> Any:
    return spark._jsc.hadoopConfiguration()
