"""I/O helpers for individual small files on any file system that Spark can access."""

import io
import json
from contextlib import closing
from typing import Any
from urllib.parse import quote

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def locate_in_task(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from `qualify_path` to an Arrow file system and path, since Python tasks cannot use Hadoop's."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in `folder` that match a glob, or an empty list if `folder` does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        entry.getPath().getName() for entry in file_system.globStatus(hadoop_path) or []
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file with `content`, creating parent directories as needed."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value as JSON, which round-trips doubles exactly."""
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by `write_json`."""
    return json.loads(read_bytes(spark, path))


def write_arrays(spark: SparkSession, path: str, **arrays: np.ndarray | float) -> None:
    """Write named arrays and scalars, such as model parameters, in NumPy's `.npz` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    write_bytes(spark, path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray | float]:
    """Read the arrays and scalars written by `write_arrays`."""
    archive = np.load(io.BytesIO(read_bytes(spark, path)))
    return {
        name: array if array.ndim else array.item() for name, array in archive.items()
    }


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file. Raise OSError if `target` already exists or the rename fails."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        source_path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"cannot rename {source} to {target}")
