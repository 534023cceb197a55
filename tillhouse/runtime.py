"""Job runtime utilities: shared scratch storage, checkpointing, caching and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a temporary folder for local-mode sessions that lasts for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data, which must be accessible to all executors.

    Uses the session's ``spark.checkpoint.dir``, which may be left unset only in local mode.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = f"file:{_get_process_temp_folder().name}"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint_rows`, but as Parquet: compact, columnar and of known size."""
    path = new_scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs can use the cores that large ones leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, built in the JVM to avoid starting a Python worker."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
