"""Helpers for running NumPy code on executors over Arrow batches of bounded size."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import run_start_mask
from tillhouse.runtime import new_scratch_folder
from tillhouse.storage import write_bytes

Columns = Mapping[str, object]

# Intermediate arrays use tens of bytes of memory per byte of text.
_CHUNK_BYTES = 2 * 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ship_lock = threading.Lock()
_shipped_targets = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip file so they can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext in _shipped_targets or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_folder(spark, _PACKAGE_DIR.name)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_targets.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield mappings keyed by the column names in ``schema``."""
    ship_package(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # Python workers are reused across tasks and would otherwise hold Arrow's peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_task, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk from :func:`split_batches`, passing through any ``schema`` columns it omits."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in split_batches(batches, sized_by, chunk_bytes):
            yield {**dict(zip(chunk.column_names, chunk.columns)), **func(chunk)}

    return map_partitions(df, process_chunks, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to one group at a time. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)
    groups = repartition_by_keys(df, keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: pa.Table.from_batches(
            [_to_record_batch(func(group), arrow_schema)]
        ),
        schema,
    )


def map_small_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the numeric ``key``. Group sizes must be bounded."""

    def process_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield func(batch.slice(0, last_group_start))
            pending = [batch.slice(last_group_start)]
        yield from map(func, pending)

    return map_partitions(
        df.repartition(key).sortWithinPartitions(key), process_complete_groups, schema
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that column ``sized_by`` exceeds ``chunk_bytes`` by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            run_start_mask((np.cumsum(sizes) - sizes) // chunk_bytes)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.RecordBatch.from_arrays(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
