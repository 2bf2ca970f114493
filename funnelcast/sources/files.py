"""Small-file I/O and directory listings, using the Hadoop FileSystem API to support any URI."""

import json
import re
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from funnelcast.errors import MissingInputError, SettingsError

# Matches the entries that a Spark write creates: part files, partition directories and marker files.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-\d+.*|\w+=.*|[_.].*")


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} not found at {path}")
    return path


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> str:
    """Return ``folder``, or raise ``SettingsError`` if overwriting it would delete anything other than Spark output."""
    if exists(spark, folder):
        if not is_folder(spark, folder) or not all(
            map(_SPARK_OUTPUT_PATTERN.fullmatch, children(spark, folder))
        ):
            raise SettingsError(
                f"{folder} holds something that no job wrote; choose another output folder"
            )
    return folder


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def last_modified(spark: SparkSession, path: str) -> int:
    """Return the modification time in epoch milliseconds. For a directory, this is when its listing last changed."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so the catalog does not resolve it against the warehouse directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def rename_to_new(spark: SparkSession, path: str, new_path: str) -> bool:
    """Atomically rename a completed file unless ``new_path`` already exists. Returns whether it was renamed."""
    (fs, source), (_, target) = _resolve(spark, path), _resolve(spark, new_path)
    return (
        fs.mkdirs(target.getParent())
        and not fs.exists(target)
        and fs.rename(source, target)
    )


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths that the caller named and created."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def glob_folders(spark: SparkSession, folder: str, levels: Sequence[str]) -> list[str]:
    """Return sorted relative paths of subdirectories matching one glob per level, or ``[""]`` if ``levels`` is empty."""
    if not levels:
        return [""]
    fs, pattern = _resolve(
        spark, "/".join([re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder), *levels])
    )
    paths = (
        status.getPath().toString()
        for status in fs.globStatus(pattern) or ()
        if status.isDirectory()
    )
    return sorted("/".join(path.split("/")[-len(levels) :]) for path in paths)


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a ``_SUCCESS`` marker."""
    fs, pattern = _resolve(spark, f"{folder}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName() for marker in fs.globStatus(pattern)
    )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a single JSON document, overwriting any existing file."""
    content = json.dumps(value, indent=2, ensure_ascii=False).encode()
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str, what: str) -> Any:
    """Read a single JSON document."""
    fs, hadoop_path = _resolve(spark, require_path(spark, path, what))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
