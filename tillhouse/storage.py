"""File system utilities that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A lock file that has not been renewed for this long is stale, and its owner is assumed dead.
_LEASE_SECONDS = 120


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def move_files(
    spark: SparkSession,
    source: str,
    target: str,
    levels: int = 0,
    kept_levels: int = 0,
    min_bytes: int = 0,
) -> None:
    """Move the data files ``levels`` partition directories below ``source`` to the matching partitions of ``target``.

    Partition values beyond the first ``kept_levels`` are flattened into the file name. Files smaller than
    ``min_bytes`` are skipped. An interrupted move can be completed by running it again.
    """
    fs, pattern = _get_filesystem_and_path(spark, f"{source}/{'*=*/' * levels}part-*")
    for status in fs.globStatus(pattern) or []:
        if status.getLen() < min_bytes:
            continue
        *partition_dirs, file_name = (
            status.getPath().toString().split("/")[-levels - 1 :]
        )
        partition_values = "".join(
            f"{folder.partition('=')[2]}-" for folder in partition_dirs[kept_levels:]
        )
        _, target_path = _get_filesystem_and_path(
            spark,
            "/".join(
                [
                    target,
                    *partition_dirs[:kept_levels],
                    file_name.replace("-", f"-{partition_values}", 1),
                ]
            ),
        )
        if not (
            fs.mkdirs(target_path.getParent())
            and fs.rename(status.getPath(), target_path)
        ):
            raise OSError(f"Could not move {status.getPath()} to {target_path}.")


@contextmanager
def exclusive(spark: SparkSession, folder: str) -> Iterator[None]:
    """Hold an exclusive lock on ``folder`` across threads and processes, blocking until it is available.

    Each caller creates a lock file there and acquires the lock only if it then finds no other unexpired lock file.
    """
    fs, lock_path = _get_filesystem_and_path(spark, f"{folder}/{uuid.uuid4().hex}")
    released = threading.Event()

    def try_acquire() -> bool:
        fs.create(lock_path, True).close()
        lock_files = fs.listStatus(lock_path.getParent())
        mtimes = {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in lock_files
        }
        now = mtimes.pop(lock_path.getName())
        return all(now - mtime > _LEASE_SECONDS for mtime in mtimes.values())

    def renew_lease() -> None:
        while not released.wait(_LEASE_SECONDS / 6):
            fs.create(lock_path, True).close()

    while not try_acquire():
        fs.delete(lock_path, False)
        time.sleep(random.uniform(0.05, 0.5))
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        fs.delete(lock_path, False)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` that is deleted on success and retained on failure."""
    path = f"{parent}/{uuid.uuid4().hex}"
    yield path
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
