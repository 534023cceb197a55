"""Ingest the clickstream into the raw zone unmodified, as JSON Lines in ``date=yyyy-MM-dd`` partitions.

Each batch's files are staged, then committed with its metrics once all are written. The partitions therefore contain
every record exactly once and can be read by any tool.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import CLICKS
from tillhouse.functions.times import utc_date
from tillhouse.lake import Lake
from tillhouse.operators.parsing import parse_payloads
from tillhouse.pace import EVERY_MINUTE, TriggerConfig
from tillhouse.sinks.shared import StagedChange
from tillhouse.sources.folders import TIMESTAMP_OPTIONS, JSON
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.raw_files import read_landed_records, stream_landed_records
from tillhouse.sources.raw_zone import get_stream_path
from tillhouse.streaming import monitoring
from tillhouse.streaming.control import start_foreach_batch, commit_batch_once

MAX_FILE_BYTES = 5 * 2**20


def start(
    records_df: DataFrame,
    lake: Lake,
    pace: TriggerConfig = EVERY_MINUTE,
    file_bytes: int = MAX_FILE_BYTES,
    count_arrived: Callable[[], int] | None = None,
) -> StreamingQuery:
    """Append every record, including malformed and duplicate ones, to the partition for its UTC arrival date.

    Files roll over at ``file_bytes`` or at the end of the trigger interval, whichever comes first, so a busy interval
    produces more files instead of falling behind. ``count_arrived`` returns the total number of records the source
    has received; without it, no backlog is recorded.
    """
    checkpoint_path = lake.checkpoint_path("delivery")
    output_path = get_stream_path(lake.raw)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def stage_batch(change: StagedChange, totals: dict[str, int]) -> dict[str, int]:
            started_at = datetime.now(timezone.utc)
            observation = Observation()
            payload_bytes = F.zeroifnull(F.sum(F.octet_length("payload"))).alias(
                "payload_bytes"
            )
            output_df = _assign_output_files(batch_df, file_bytes).observe(
                observation, F.count("*").alias("records"), payload_bytes
            )
            change.add(output_df, output_path, ["date"], JSON, file_by=["task", "file"])
            delivered_count = totals.get("records", 0) + observation.get["records"]
            backlog = (
                max(count_arrived() - delivered_count, 0) if count_arrived else None
            )
            monitoring.record(
                change,
                lake,
                batch_id,
                started_at,
                backlog_records=backlog,
                **observation.get,
            )
            return observation.get

        commit_batch_once(
            batch_df.sparkSession, output_path, checkpoint_path, batch_id, stage_batch
        )

    return start_foreach_batch(records_df, write_batch, checkpoint_path, pace)


def follow(
    arriving: LandingZone,
    lake: Lake,
    pace: TriggerConfig = EVERY_MINUTE,
    file_bytes: int = MAX_FILE_BYTES,
) -> StreamingQuery:
    """Run :func:`start` on the landing table of stream records, using its file footers to count arrivals."""
    records_df = LandingZone(arriving.spark, arriving.folder, pace).stream_records()
    static_source = LandingZone(arriving.spark, arriving.folder)
    return start(
        records_df,
        lake,
        pace,
        file_bytes,
        lambda: static_source.stream_records().count(),
    )


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the ingested records, with their partition date as ``landing_date``."""
    records_df = read_landed_records(spark, get_stream_path(lake.raw))
    return records_df.drop("file_path").withColumnRenamed("date", "landing_date")


def stream_clicks(
    spark: SparkSession, lake: Lake, pace: TriggerConfig = EVERY_MINUTE
) -> DataFrame:
    """Read the ingested files as a stream and parse them with :func:`to_raw_clicks`."""
    return to_raw_clicks(
        stream_landed_records(spark, get_stream_path(lake.raw), pace), "file_path"
    )


def to_raw_clicks(records_df: DataFrame, *metadata_columns: str) -> DataFrame:
    """Parse stream records into raw clicks, ready for validation."""
    return parse_payloads(records_df).select(
        *CLICKS.columns, F.col("arrived_at").alias("landed_at"), *metadata_columns
    )


def _assign_output_files(records_df: DataFrame, file_bytes: int) -> DataFrame:
    """Add ``date``, ``task`` and ``file`` columns, splitting each date and task into files by cumulative byte size.

    Headroom is reserved for the longest line, so only a line over half of ``file_bytes`` can cause an oversized file.
    """
    line_bytes = (
        F.octet_length(F.to_json(F.struct(*records_df.columns), TIMESTAMP_OPTIONS)) + 1
    )
    sized_df = records_df.withColumns(
        {
            "date": utc_date("arrived_at"),
            "task": F.spark_partition_id(),
            "bytes": line_bytes,
        }
    )
    window_spec = Window.partitionBy("date", "task").orderBy("sequence_number")
    byte_offset = F.zeroifnull(
        F.sum("bytes").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
    )
    max_line_bytes = F.max("bytes").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    split_bytes = F.greatest(
        file_bytes + 1 - max_line_bytes, F.lit(file_bytes // 2 + 1)
    )
    return sized_df.withColumn("file", F.floor(byte_offset / split_bytes)).drop("bytes")
