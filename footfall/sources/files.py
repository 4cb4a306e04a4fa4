"""Helpers for directory listings, moves and small marker files on any Hadoop-compatible file system.

This module never reads or writes table data and never deletes files.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system rather than a distributed one or an object store."""
    return qualify_path(spark, path).startswith("file:")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the direct children of ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def measure(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``directory``."""
    fs, hadoop_path = resolve_path(spark, directory)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. Raises ``FileExistsError`` rather than overwriting ``destination``."""
    fs, source_path = resolve_path(spark, source)
    _, destination_path = resolve_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting it if it exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file. Returns an empty string if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
