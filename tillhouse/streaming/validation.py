"""Validating clicks as they arrive: valid ones join the click table, the rest go to its quarantine.

A batch's clicks, rejects and counts are stored together and only once, so the table may be compacted, and the daily
job may run, while the stream is running or stopped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, TimestampType

from tillhouse.datasets import CLICKS
from tillhouse.functions.times import run_day, utc_date
from tillhouse.lake import Lake, IngestionRoute
from tillhouse.pace import EVERY_MINUTE, TriggerConfig
from tillhouse.sinks import arrivals, catalog, taken_files
from tillhouse.sinks.shared import StagedChange
from tillhouse.sources.folders import JSON, read_folder
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming.control import start_foreach_batch, commit_batch_once

log = logging.getLogger(__name__)


def start(
    raw: DataFrame,
    lake: Lake,
    pace: TriggerConfig = EVERY_MINUTE,
    route: IngestionRoute = IngestionRoute.LIVE,
) -> StreamingQuery:
    """Split a stream of the declared columns and ``landed_at``. Further columns are kept as notes on each row.

    Rows with a ``file_path`` that the daily job or a backfill has already taken are left out.
    """
    checkpoint = lake.checkpoint_path(f"{CLICKS.name}_{route}")

    def split(batch: DataFrame, batch_id: int) -> None:
        def prepare(change: StagedChange, _totals: dict[str, int]) -> dict[str, int]:
            new = taken_files.left_for(route, batch, CLICKS, lake)
            counts = arrivals.add(
                change, new, CLICKS, lake, route, run_day("landed_at")
            )
            change.note(
                f"{_counts_path(lake, route)}/batch-{batch_id}.json",
                {"batch_id": batch_id, **counts},
            )
            log.info("Batch %d of the %s clicks: %s", batch_id, route, counts)
            return counts

        commit_batch_once(
            batch.sparkSession, lake.dataset_path(CLICKS), checkpoint, batch_id, prepare
        )
        catalog.refresh_table(raw.sparkSession, lake, CLICKS)

    return start_foreach_batch(raw, split, checkpoint, pace)


def landed_clicks(arriving: LandingZone) -> DataFrame:
    """The raw clicks of the landing tables, named so that none that a backfill has stored is stored again."""
    return arriving.raw(CLICKS).select(
        "*", taken_files.landed_day(CLICKS, run_day("landed_at"))
    )


def read(
    spark: SparkSession, lake: Lake, route: IngestionRoute = IngestionRoute.LIVE
) -> DataFrame:
    """Per landing day, a route's valid rows, different rejects across all batches, and invalid rows with repeats."""
    valid, invalid = (
        stored(spark, lake, CLICKS, landed_at=TimestampType(), route=StringType())
        .filter(F.col("route") == route.value)
        .groupBy(utc_date("landed_at").alias("landing_date"))
        for stored in (arrivals.read_valid, arrivals.read_quarantine)
    )
    different = F.count_distinct(F.struct(*CLICKS.columns)).alias("invalid_count")
    rejected = invalid.agg(different, F.sum("copies").alias("invalid_rows"))
    return (
        valid.agg(F.count("*").alias("valid_count"))
        .join(rejected, "landing_date", "full")
        .fillna(0)
    )


def read_batch_counts(
    spark: SparkSession, lake: Lake, route: IngestionRoute = IngestionRoute.LIVE
) -> DataFrame:
    """The valid and invalid rows of every batch so far."""
    schema = "batch_id bigint, valid_count bigint, invalid_rows bigint"
    return read_folder(spark, _counts_path(lake, route), schema, JSON)


def _counts_path(lake: Lake, route: IngestionRoute) -> str:
    return lake.processed_path(f"batch_counts/{route}")
