"""File utilities built on the Hadoop FileSystem API, which supports local, HDFS and object store paths."""

from __future__ import annotations

import hashlib
import json
import uuid
from contextlib import closing
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class PathSignature(NamedTuple):
    """Metadata for detecting that a path was overwritten or appended to, without reading its contents."""

    path: str
    n_bytes: int
    n_files: int
    modified: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def find_first_file(
    spark: SparkSession, path: str, suffix: str | tuple[str, ...]
) -> str | None:
    """Return the first file found at or under ``path`` that ends in ``suffix``, or None. Files are listed lazily."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    file_iterator = fs.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        if (file_path := str(file_iterator.next().getPath())).endswith(suffix):
            return file_path
    return None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent``. Only that folder is deleted when the application exits."""
    folder = f"{parent}/staycast-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme, as required by non-Spark libraries."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document to a new file."""
    write_bytes(spark, path, json.dumps(content, ensure_ascii=False, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(size))


def get_path_signature(spark: SparkSession, path: str) -> PathSignature:
    """Return a path's signature. For a folder, the size and file count are recursive."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return PathSignature(
        str(status.getPath()),
        summary.getLength(),
        summary.getFileCount(),
        status.getModificationTime(),
    )


def fingerprint(*parts: Any) -> str:
    """Return a short, deterministic hash of the given inputs and settings."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
