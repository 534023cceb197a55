"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``.

    These settings do not affect results: the library works in any session, regardless of its time zone.
    """
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with ``cores`` threads and defaults tuned for a single machine."""
    local_defaults = {
        "spark.sql.shuffle.partitions": str(cores),
        # With many small partitions, write time scales with partition count rather than data size.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Listing local folders on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # Each stream runs in a cloned session; disabling isolation lets the clones share compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return build_session(f"local[{cores}]", {**local_defaults, **(settings or {})})
