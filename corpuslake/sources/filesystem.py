"""Small-file I/O and directory listing on any file system Spark is configured for."""

from __future__ import annotations

import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a :func:`qualify_path` URI, for use within tasks.

    Translates the URI schemes that differ between Hadoop and Arrow.
    """
    if uri.startswith("file:"):
        return FileSystem.from_uri(unquote(re.sub("^file:/*", "/", uri)))
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def is_arrow_accessible(uri: str) -> bool:
    """Return whether :func:`open_folder` can access a Spark-created directory. Arrow supports fewer file systems."""
    try:
        fs, path = open_folder(uri)
        return fs.get_file_info(path).type == FileType.Directory
    except (ArrowException, OSError):
        return False


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating parent directories as needed. Fails if the file already exists."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
