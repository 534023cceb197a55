"""Reprocess quarantined click lines without rereading the raw files.

Click files are parsed strictly, so producer lines that name their time field ``timestamp`` are quarantined. A replay
parses the quarantined text as a stream payload, where that field name is supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse import storage
from tillhouse.datasets import CLICKS
from tillhouse.functions.times import DAY
from tillhouse.functions.values import null_as_false
from tillhouse.jobs.backfill import DayRange
from tillhouse.lake import RUN_DAY_COLUMNS, Lake, IngestionRoute, day_partition_path
from tillhouse.operators.columns import union_all
from tillhouse.operators.parsing import parse_payloads
from tillhouse.operators.validation import is_valid, to_processed_rows
from tillhouse.runtime import cached
from tillhouse.sinks import arrivals, catalog
from tillhouse.sinks.folders import rebalance_by_partition
from tillhouse.sinks.processed import collect_run_dates
from tillhouse.sinks.shared import StagedChange, SharedTable
from tillhouse.sources.processed import stored_run_date

log = logging.getLogger(__name__)

# Parses the ``payload`` column into the declared click columns.
LineParser = Callable[[DataFrame], DataFrame]

_COPIES_PER_BLOCK = 100_000


def replay(
    spark: SparkSession,
    lake: Lake,
    days: DayRange | None = None,
    parser: LineParser = parse_payloads,
) -> None:
    """Reparse quarantined lines with ``parser`` and move valid ones to their run date partition of the clicks table.

    Only run dates in the inclusive range ``days`` are read, and only partitions with recovered lines are rewritten.
    Both tables are committed together, so an interrupted or repeated replay neither loses nor duplicates clicks.
    """
    root = lake.quarantine_path(CLICKS)
    partition_paths = [f"{root}/{RUN_DAY_COLUMNS[0]}=*/*/*"]
    if days:
        partition_paths = [
            day_partition_path(root, days[0] + offset * DAY)
            for offset in range((days[1] - days[0]).days + 1)
        ]
    with SharedTable(spark, lake.dataset_path(CLICKS)).change() as change:
        if existing_paths := [
            path
            for path in partition_paths
            if storage.glob_exists(spark, f"{path}/part-*")
        ]:
            quarantined_df = spark.read.options(
                basePath=root, mergeSchema=True
            ).parquet(*existing_paths)
            if "line_text" in quarantined_df.columns:
                _recover_valid_rows(change, quarantined_df, lake, parser)
    catalog.refresh_table(spark, lake, CLICKS)


def summarize_replays(spark: SparkSession, lake: Lake) -> DataFrame:
    """Summarize stored rows per run date: clicks before and after replays, quarantined lines, and distinct users."""
    clicks_df = arrivals.read_valid(spark, lake, CLICKS, route=StringType()).select(
        *RUN_DAY_COLUMNS, "user_id", "route"
    )
    quarantined_df = arrivals.read_quarantine(spark, lake, CLICKS).select(
        *RUN_DAY_COLUMNS, "copies"
    )
    valid_count = F.count("user_id")
    recovered_count = F.count_if(
        null_as_false(F.col("route") == IngestionRoute.REPLAY.value)
    )
    return (
        union_all([clicks_df, quarantined_df])
        .groupBy(stored_run_date().alias("run_date"))
        .agg(
            (valid_count - recovered_count).alias("valid_before"),
            valid_count.alias("valid_after"),
            recovered_count.alias("recovered_count"),
            F.zeroifnull(F.sum("copies")).alias("invalid_rows"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def _recover_valid_rows(
    change: StagedChange, quarantined_df: DataFrame, lake: Lake, parser: LineParser
) -> None:
    payloads_df = quarantined_df.withColumns(
        {"as_stored": F.struct("*"), "payload": F.col("line_text")}
    )
    with cached(parser(payloads_df.drop(*CLICKS.columns))) as reparsed_df:
        recovered_df = to_processed_rows(reparsed_df, CLICKS).select(
            *quarantined_df.drop("line_text").columns
        )
        if changed_days := collect_run_dates(recovered_df, stored_run_date()):
            clicks_df = _explode_copies(
                recovered_df.withColumn("route", F.lit(IngestionRoute.REPLAY.value))
            )
            change.add(
                rebalance_by_partition(clicks_df, RUN_DAY_COLUMNS),
                lake.dataset_path(CLICKS),
                RUN_DAY_COLUMNS,
            )
            invalid_df = reparsed_df.filter(
                ~is_valid(CLICKS) & stored_run_date().isin(changed_days)
            )
            invalid_df = rebalance_by_partition(
                invalid_df.select("as_stored.*"), RUN_DAY_COLUMNS
            )
            change.replace_days(invalid_df, lake.quarantine_path(CLICKS), changed_days)
            log.info(
                "Recovering clicks of the run days %s.",
                ", ".join(map(str, changed_days)),
            )


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Large counts are split into blocks and spread across tasks to avoid skew."""
    blocks_df = df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_BLOCK)))
    )
    repartitioned_df = blocks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *CLICKS.columns, "first"
    )
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + _COPIES_PER_BLOCK - 1, "copies")
    )
    return repartitioned_df.withColumn("copy", F.explode(copy_indices)).drop(
        "copies", "first", "copy"
    )
