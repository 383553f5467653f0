"""Folder operations for any Hadoop-compatible file system.

Data from previous runs is never deleted. A replaced folder is archived in a sibling ``_retired``
folder, so a bad refresh can be rolled back with ``restore``.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import SparkSession

from starcart.concurrency import check_deadline

ARCHIVE_FOLDER = "_retired"


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    is_folder: bool
    size: int
    modified: float  # seconds since the epoch


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return posixpath.join(folder, *parts)


def parent(path: str) -> str:
    """Return the parent folder of ``path``."""
    return posixpath.dirname(path.rstrip("/"))


def unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_matching_files(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether a folder contains a file matching a glob pattern such as ``*.csv``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, join(folder, pattern))
    return bool(fs.globStatus(hadoop_path))


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder's entries sorted by name, or a single file. Return [] for a missing path.

    Like Spark, this skips names that start with an underscore or a dot.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        FileEntry(
            name,
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime() / 1000,
        )
        for status in fs.listStatus(hadoop_path)
        if not (name := status.getPath().getName()).startswith(("_", "."))
    )


def find_empty_files(spark: SparkSession, pattern: str) -> dict[str, float]:
    """Map each zero-byte file matching a glob pattern to its modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return {
        status.getPath().toString(): status.getModificationTime() / 1000
        for status in fs.globStatus(hadoop_path) or []
        if status.getLen() == 0 and status.isFile()
    }


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    return [entry.name for entry in list_entries(spark, folder) if entry.is_folder]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty marker file, updating its modification time if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    # If the target already exists, Hadoop would move the source inside it.
    can_move = fs.exists(source_path) and not fs.exists(target_path)
    if not (can_move and fs.rename(source_path, target_path)):
        raise OSError(f"cannot move {source} to {target}")


def _archive_path(folder: str) -> str:
    name = posixpath.basename(folder.rstrip("/"))
    if (
        "=" in name
    ):  # Archive partitions outside the table so readers never discover them
        return f"{_archive_path(parent(folder))}.{name}"
    return join(parent(folder), ARCHIVE_FOLDER, name)


def archive(spark: SparkSession, folder: str) -> str | None:
    """Move a folder to the archive and return its new path, or None if it does not exist."""
    if not exists(spark, folder):
        return None
    archived_path = join(_archive_path(folder), unique_name())
    _move(spark, folder, archived_path)
    return archived_path


def swap_in(spark: SparkSession, source: str, target: str) -> None:
    """Move the ``source`` folder to ``target``, archiving any existing target first."""
    archived_path = archive(spark, target)
    try:
        _move(spark, source, target)
    except BaseException:
        if archived_path:
            _move(spark, archived_path, target)
        raise


def restore(spark: SparkSession, folder: str) -> str:
    """Swap a folder with its latest archived version and return that version's former path.

    A second restore therefore undoes the first.
    """
    versions = list_subfolders(spark, _archive_path(folder))
    if not versions:
        raise FileNotFoundError(f"there is no earlier copy of {folder}")
    latest = join(_archive_path(folder), versions[-1])
    swap_in(spark, latest, folder)
    return latest


@contextmanager
def temporary_folder(
    spark: SparkSession, root: str, prefix: str = "_staging"
) -> Iterator[str]:
    """Create a temporary folder under ``root`` and delete it recursively on exit."""
    folder = join(root, f"{prefix}-{unique_name()}")
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def create_session_folder(spark: SparkSession, root: str, prefix: str) -> str:
    """Create a folder under ``root`` that is deleted when the application exits."""
    folder = join(root, f"{prefix}-{unique_name()}")
    make_folder(spark, folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def staged(spark: SparkSession, target: str, *, replace: bool = True) -> Iterator[str]:
    """Yield a staging path that is moved to ``target`` only if the block succeeds.

    Readers never see a partial write, and a failure leaves ``target`` unchanged. If ``replace``
    is false, an existing ``target`` raises an error.
    """
    with temporary_folder(spark, parent(target)) as temp_dir:
        staging_path = join(temp_dir, "draft")
        yield staging_path
        check_deadline(spark)
        (swap_in if replace else _move)(spark, staging_path, target)
