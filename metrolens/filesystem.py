"""Path lookup and marker file utilities for any Hadoop file system that Spark is configured to use.

These helpers never read or write table data, and never delete files.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_fs_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    return fs.exists(hadoop_path)


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_fs_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    fs.mkdirs(hadoop_path)


def set_marker(spark: SparkSession, path: str, raised: bool = True) -> None:
    """Set or clear a marker file. The file contains one byte when set and is empty otherwise."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        if raised:
            stream.write(1)
    finally:
        stream.close()


def is_marker_set(spark: SparkSession, path: str) -> bool:
    """Return whether the marker is set. A missing or partially written marker counts as unset."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() > 0


def is_within_size_limit(spark: SparkSession, path: str, limit: int) -> bool:
    """Return whether the files at or under ``path`` total at most ``limit`` bytes. Listing stops once exceeded."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    files = fs.listFiles(hadoop_path, True)
    while limit >= 0 and files.hasNext():
        limit -= files.next().getLen()
    return limit >= 0


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_fs_path(
        spark, source
    ), _resolve_fs_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in ``path``, counted from the file system root."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_last_file_number(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Binary search for the highest file number (0 if none) without listing. Numbers must be contiguous from 1."""
    low, high = 0, 1
    while exists(spark, path_of(high)):
        low, high = high, 2 * high
    return low + bisect_left(
        range(low + 1, high),
        True,
        key=lambda number: not exists(spark, path_of(number)),
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's last modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_whole(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file atomically by renaming a temporary file. Return False if ``path`` already exists."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    _, temp_path = _resolve_fs_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path):
        return False
    if not (renamed := fs.rename(temp_path, hadoop_path)) and not fs.exists(
        hadoop_path
    ):
        raise OSError(f"Could not create {path}")
    return renamed


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path if ``path`` is on a local or mounted disk, otherwise None."""
    fs, hadoop_path = _resolve_fs_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None
