"""Lifecycle helpers for streaming queries."""

from __future__ import annotations

import json
import signal
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse import storage
from tillhouse.pace import TriggerConfig
from tillhouse.sinks.shared import StagedChange, SharedTable

POLL_SECONDS = 1

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint only each batch's changes, and skip the extra per-key lookup needed to track the row count.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# A cluster may have only a few of its executors when a stream first starts.
_MIN_CLUSTER_STATE_PARTITIONS = 200


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    pace: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch is replayed after a failure."""
    return (
        pace.writer(stream_df, checkpoint_path)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def commit_batch_once(
    spark: SparkSession,
    table_path: str,
    checkpoint_path: str,
    batch_id: int,
    stage_batch: Callable[[StagedChange, dict[str, int]], dict[str, int]],
) -> None:
    """Commit the change staged by ``stage_batch`` to the shared table, unless the batch is already committed.

    ``stage_batch`` receives running totals of the counts it returned for earlier batches. The totals and batch ID are
    written to the checkpoint directory as part of the same change, so they do not depend on the table's files.
    """
    commit_marker_path = f"{checkpoint_path}/stored.json"
    with SharedTable(spark, table_path).change() as change:
        last_commit = (
            json.loads(storage.read_text(spark, commit_marker_path))
            if storage.exists(spark, commit_marker_path)
            else {}
        )
        if batch_id > last_commit.pop("batch_id", -1):
            totals = {
                name: last_commit.get(name, 0) + count
                for name, count in stage_batch(change, last_commit).items()
            }
            change.note(commit_marker_path, {"batch_id": batch_id, **totals})


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails or the wait is interrupted, stop them all."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def stopped_by_signals(
    spark: SparkSession, grace_seconds: float = 25
) -> Iterator[None]:
    """Within this context, gracefully stop active queries on SIGINT or SIGTERM instead of exiting the process.

    An in-flight batch has ``grace_seconds`` to finish. Otherwise, it is replayed on restart.
    """

    def stop_queries() -> None:
        deadline = time.monotonic() + grace_seconds
        for query in spark.streams.active:
            while query.status["isTriggerActive"] and time.monotonic() < deadline:
                time.sleep(POLL_SECONDS)
            query.stop()

    def handle_signal(_signum: int, _frame: object) -> None:
        # Use a separate thread: the interrupted one may be in the middle of a Spark call and unable to make another.
        Thread(target=stop_queries).start()

    previous_handlers = {
        signum: signal.signal(signum, handle_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use off-heap RocksDB state, with at least one state partition per core, for queries started in this context.

    Explicit session settings take precedence. The number of state partitions is fixed for the life of a checkpoint.
    """
    sc = spark.sparkContext
    min_partitions = (
        1 if sc.master.startswith("local") else _MIN_CLUSTER_STATE_PARTITIONS
    )
    default_conf = {
        **_ROCKSDB_STATE_STORE_CONFIG,
        "spark.sql.shuffle.partitions": str(max(sc.defaultParallelism, min_partitions)),
    }
    applied_conf = {
        key: value
        for key, value in default_conf.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in applied_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_conf:
            spark.conf.unset(key)
