"""Utilities for any file system that Spark can read: local, HDFS or an object store."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Hadoop URI schemes that have a different name in PyArrow.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as reported by Spark's file sources."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        hadoop_fs.exists(hadoop_path) and hadoop_fs.getFileStatus(hadoop_path).isFile()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str, starting_with: str) -> Iterator[str]:
    """Iterate over the names in a folder that have the given prefix, in descending order.

    A missing folder yields nothing. Hadoop filters and sorts the names, which are fetched lazily from the JVM.
    """
    hadoop_fs, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{starting_with}*"
    )
    matches = hadoop_fs.globStatus(pattern) or []
    return (
        matches[index].getPath().getName() for index in reversed(range(len(matches)))
    )


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class _JvmStream(io.RawIOBase):
    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = self._stream.readNBytes(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def close(self) -> None:
        self._stream.close()
        super().close()


def open_uncompressed(spark: SparkSession, path: str) -> BinaryIO:
    """Open a file for sequential reading, decompressing it if its extension matches a codec."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = hadoop_fs.open(hadoop_path)
    return io.BufferedReader(
        _JvmStream(stream if codec is None else codec.createInputStream(stream))
    )


def to_arrow_uri(path: str) -> str:
    """Convert a path from :func:`qualify_path` to a PyArrow URI."""
    scheme, authority, file_path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(file_path)}"


def arrow_location(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from :func:`qualify_path` to a PyArrow file system and path for use in tasks."""
    return fs.FileSystem.from_uri(to_arrow_uri(path))


def is_arrow_accessible(path: str) -> bool:
    """Return whether PyArrow can access a path from :func:`qualify_path`.

    PyArrow does not support every Hadoop file system and does not share Hadoop's configuration.
    """
    try:
        arrow_fs, file_path = arrow_location(path)
        return arrow_fs.get_file_info(file_path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique subfolder of ``parent``. Only the subfolder is deleted on application exit."""
    folder = f"{parent.rstrip('/')}/rinkbook-{uuid.uuid4().hex}"
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)
    hadoop_fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique subfolder of ``parent``. Only the subfolder is deleted when the context exits."""
    folder = make_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        hadoop_fs.delete(hadoop_path, True)
        hadoop_fs.cancelDeleteOnExit(hadoop_path)
