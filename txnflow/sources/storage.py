"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any location that Spark can read.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory that matched a glob pattern."""

    name: str
    modified_sec: float


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path with its scheme, so that equivalent paths compare equal."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_matching(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and directories that match a glob pattern."""
    return [
        FileEntry(status.getPath().getName(), status.getModificationTime() / 1000)
        for status in _glob(spark, pattern)
    ]


def count_matching(spark: SparkSession, pattern: str) -> int:
    return len(_glob(spark, pattern))


def list_data_files(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """List the relative paths of Spark part files `depth` subdirectories below `folder`."""
    files = _glob(spark, f"{folder}/{'*/' * depth}part-*")
    return [
        "/".join(file.getPath().toString().split("/")[-depth - 1 :]) for file in files
    ]


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, or overwrite an existing one to update its modification time."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.create(path, True).close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    if file_system.exists(destination_path) or not file_system.rename(
        source_path, destination_path
    ):
        raise OSError(f"cannot rename {source} to {destination}")


class ManagedDir:
    """A directory that this process creates and can therefore safely delete.

    It is deleted when its `with` block ends, or otherwise on application exit. The library deletes
    nothing else; old table data is only removed by Spark's own overwrite.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._spark = spark
        self._file_system, self._path = _resolve_hadoop_path(spark, location)
        if self._file_system.exists(self._path):
            raise FileExistsError(location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def remove_part(self, name: str) -> None:
        """Delete a file or subdirectory of this directory."""
        self._file_system.delete(self._path.suffix(f"/{name}"), True)

    def hand_over(self, name: str, destination: str) -> Callable[[], None]:
        """Move a file or subdirectory to `destination` and return a callback that deletes it."""
        _, destination_path = _resolve_hadoop_path(self._spark, destination)
        self._file_system.mkdirs(destination_path.getParent())
        rename(self._spark, f"{self.location}/{name}", destination)
        return lambda: self._file_system.delete(destination_path, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()


def _glob(spark: SparkSession, pattern: str):
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
