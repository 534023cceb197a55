"""Per-batch operational metrics for clickstream delivery, committed together with each batch."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.lake import Lake
from tillhouse.sinks.shared import StagedChange
from tillhouse.sources.folders import JSON, read_folder

TABLE = "delivery_metrics"
_METRICS_SCHEMA = "batch_id bigint, started_at timestamp, duration_ms bigint, records bigint, payload_bytes bigint"


def record(
    change: StagedChange,
    lake: Lake,
    batch_id: int,
    started_at: datetime,
    **extra_metrics: int | None,
) -> None:
    """Stage a batch's metrics in ``change``, measuring its duration from ``started_at`` to now."""
    duration_ms = (datetime.now(timezone.utc) - started_at) // timedelta(milliseconds=1)
    started_at_iso = started_at.isoformat(timespec="microseconds")
    metrics = {
        "batch_id": batch_id,
        "started_at": started_at_iso,
        "duration_ms": duration_ms,
        **extra_metrics,
    }
    change.note(f"{lake.curated_path(TABLE)}/batch-{batch_id}.json", metrics)


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each batch's size, duration, throughput and remaining backlog."""
    metrics_df = read_folder(
        spark,
        lake.curated_path(TABLE),
        f"{_METRICS_SCHEMA}, backlog_records bigint",
        JSON,
    )
    throughput = F.try_divide(F.col("records") * 1000, F.col("duration_ms")).alias(
        "records_per_second"
    )
    return metrics_df.select(
        *metrics_df.drop("backlog_records").columns, throughput, "backlog_records"
    )
