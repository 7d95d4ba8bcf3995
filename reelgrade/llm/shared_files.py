"""Single-file I/O on shared storage, for the driver and for Python workers.

The driver uses the Hadoop FileSystem API. Workers use PyArrow, so any directory they read or write
must be mounted on every node or be on HDFS, S3, GCS or Azure storage.
"""

import hashlib
import os
import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from reelgrade.sources.storage import hadoop_path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Qualify a path with Spark's default scheme and directory so that workers can resolve it."""
    file_system, path = hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _arrow(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_file_atomically(uri: str, content: bytes | pa.Buffer) -> None:
    """Write a file atomically from a task. Task retries never expose a partial file."""
    file_system, path = _arrow(uri)
    file_system.create_dir(posixpath.dirname(path))
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def mmap_file(uri: str) -> pa.Buffer:
    """Memory-map an immutable file. The mapping stays valid for the lifetime of the buffer.

    A remote file is first downloaded to the executor's local Spark directory, where all of its
    workers share it. The local copy is only a cache: a new executor downloads its own.
    """
    file_system, path = _arrow(uri)
    if not isinstance(file_system, fs.LocalFileSystem):
        cache_path = os.path.join(
            SparkFiles.getRootDirectory(), hashlib.sha256(uri.encode()).hexdigest()
        )
        if not os.path.exists(cache_path):
            temp_path = os.path.abspath(f"{cache_path}.{uuid.uuid4().hex}")
            fs.copy_files(path, temp_path, source_filesystem=file_system)
            os.replace(temp_path, cache_path)
        path = cache_path
    with pa.memory_map(path) as mapped_file:
        return mapped_file.read_buffer()
