"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the names of immediate subdirectories, or an empty list if the location is missing."""
    filesystem, path = _resolve(spark, location)
    entries = filesystem.listStatus(path) if filesystem.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def count_entries(spark: SparkSession, location: str) -> int:
    """Count a directory's immediate files and subdirectories, or return 0 if it doesn't exist."""
    filesystem, path = _resolve(spark, location)
    return len(filesystem.listStatus(path)) if filesystem.exists(path) else 0


def get_file_states(spark: SparkSession, locations: Iterable[str]) -> dict[str, str]:
    """Map each data file's path to its size and modification time, given files or directories."""
    states = {}
    for location in locations:
        filesystem, path = _resolve(spark, location)
        for entry in filesystem.listStatus(path):
            file_path = entry.getPath().toString()
            if not file_path.rpartition("/")[2].startswith(("_", ".")):
                states[file_path] = (
                    f"{entry.getLen()} bytes at {entry.getModificationTime()}"
                )
    return states


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent directories, unless the file exists."""
    filesystem, path = _resolve(spark, location)
    filesystem.createNewFile(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, creating its parent directories. Fails if the file already exists."""
    filesystem, path = _resolve(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    filesystem, path = _resolve(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes())


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    location = f"{parent.rstrip('/')}/farehouse_{uuid4().hex}"
    filesystem, path = _resolve(spark, location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return location


def _resolve(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
