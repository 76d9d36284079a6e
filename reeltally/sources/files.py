"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import date
from hashlib import sha256
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

# A delimiter that cannot occur in a path.
_SEPARATOR = "\0\0"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        _get_java_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString(_SEPARATOR)
    )
    return sorted(
        path.rpartition("/")[2] for path in joined_paths.split(_SEPARATOR) if path
    )


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, float]:
    """Return each folder entry's modification time in epoch seconds, according to the file system's clock."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in fs.listStatus(hadoop_path)
    }


def list_data_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding the hidden entries that Spark ignores."""
    return [name for name in names(spark, folder) if name[0] not in "._"]


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def get_folder_version(spark: SparkSession, folder: str) -> str:
    """Return a hash of a folder's data file names. Spark generates unique file names, so any write changes it."""
    return sha256("/".join(list_data_names(spark, folder)).encode()).hexdigest()[:32]


def list_day_partitions(
    spark: SparkSession, folder: str, column: str
) -> dict[date, str]:
    """Return the paths of a folder's `column=YYYY-MM-DD` partitions, keyed by date."""
    prefix = f"{column}="
    partitions = (name for name in names(spark, folder) if name.startswith(prefix))
    return {
        date.fromisoformat(name.removeprefix(prefix)): f"{folder}/{name}"
        for name in partitions
    }


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist. It becomes visible atomically, even on object stores."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8, replacing invalid bytes with U+FFFD."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode(errors="replace")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within its file system."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under `parent`. Only that folder is deleted when the application exits."""
    path = f"{parent}/{prefix}-{uuid4().hex}"
    fs, temp_path = _get_fs_and_path(spark, path)
    fs.mkdirs(temp_path)
    fs.deleteOnExit(temp_path)
    return path


@contextmanager
def folder_until_success(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary folder under `parent`. It is deleted if the block succeeds and kept if it fails."""
    path = f"{parent}/{uuid4().hex}"
    fs, temp_path = _get_fs_and_path(spark, path)
    fs.mkdirs(temp_path)
    yield path
    fs.delete(temp_path, True)


@contextmanager
def marker_until_done(spark: SparkSession, folder: str) -> Iterator[str]:
    """Create a uniquely named empty marker file in `folder`, yield its name, and delete it when the block exits."""
    name = uuid4().hex
    fs, marker_path = _get_raw_fs_and_path(spark, f"{folder}/{name}")
    fs.create(marker_path, False).close()
    try:
        yield name
    finally:
        fs.delete(marker_path, False)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_fs_and_path(spark: SparkSession, path: str):
    """Bypass Hadoop's local checksum layer, which fails on names from which it cannot derive a checksum file path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    is_checksum_fs = is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    )
    return fs.getRawFileSystem() if is_checksum_fs else fs, hadoop_path


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
