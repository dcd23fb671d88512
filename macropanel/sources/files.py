"""Hadoop FileSystem helpers for small control files on local disk, HDFS or object stores."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in `folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise FileExistsError(target)


def delete_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Only use on a randomly named folder the caller just created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
