"""Backfill the daily job's outputs for multiple run dates in two passes over the landed rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.datasets import DATASETS, Dataset
from tillhouse.functions.aggregates import sum_if
from tillhouse.functions.times import DAY, utc_midnight, run_day
from tillhouse.jobs.raw_to_processed import SUMMARY_FOLDER, SUMMARY_SCHEMA, Counts
from tillhouse.lake import Lake, IngestionRoute, day_partition_path
from tillhouse.operators.columns import union_all
from tillhouse.operators.validation import is_valid
from tillhouse.runtime import checkpoint_rows, run_in_parallel
from tillhouse.sinks import taken_files
from tillhouse.sinks.catalog import create_database
from tillhouse.sinks.folders import overwrite_folder
from tillhouse.sinks.processed import store_day, store_landed, write_by_run_date
from tillhouse.sinks.shared import SharedTable
from tillhouse.sources.folders import CSV, create_empty_df
from tillhouse.sources.processed import read_all_days, read_rejects, stored_run_date

log = logging.getLogger(__name__)

DayRange = tuple[date, date]


def run(
    spark: SparkSession,
    landed_dfs: Mapping[Dataset, DataFrame],
    lake: Lake,
    days: DayRange | None = None,
) -> DataFrame:
    """Backfill the inclusive range ``days``, or every run date with data, and return the daily summaries.

    For each processed date, existing rows from the daily job and the live stream are replaced, and the live stream
    stops appending to it. Rows from file ingestion and the delivery stream are preserved, as are all other dates.
    """
    count_dfs = run_in_parallel(
        spark,
        lambda dataset: _process_dataset(
            filter_by_run_days(landed_dfs[dataset], days), dataset, lake
        ),
        landed_dfs,
    )
    summary_df = checkpoint_rows(union_all(count_dfs))
    write_by_run_date(summary_df, lake.processed_path(SUMMARY_FOLDER), CSV)

    counts = {
        (row.run_date, row.dataset): Counts(*row[1:]) for row in summary_df.collect()
    }
    for (day, _), day_counts in sorted(counts.items()):
        log.info("Run day %s: %s", day, day_counts)
    _clear_stale_partitions(spark, lake, list(landed_dfs), counts, days)
    create_database(spark, lake)
    return summary_df


def filter_by_run_days(landed_df: DataFrame, days: DayRange | None) -> DataFrame:
    """Filter to the run dates in ``days``, using a ``landed_at`` range that supports predicate pushdown."""
    if days is None:
        return landed_df
    start_date, end_date = days
    return landed_df.filter(
        (F.col("landed_at") >= utc_midnight(start_date - DAY))
        & (F.col("landed_at") < utc_midnight(end_date))
    )


def stored_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count the valid and rejected rows actually stored in the processed zone, per dataset and run date."""
    readers = {"valid_count": read_all_days, "invalid_count": read_rejects}
    counts_df = union_all(
        read(spark, lake, dataset)
        .groupBy(
            F.lit(dataset.name).alias("dataset"), stored_run_date().alias("run_date")
        )
        .agg(F.count("*").alias(name))
        for dataset in DATASETS
        for name, read in readers.items()
    )
    return counts_df.groupBy("dataset", "run_date").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in readers)
    )


def _process_dataset(landed_df: DataFrame, dataset: Dataset, lake: Lake) -> DataFrame:
    """Write a dataset's valid and rejected rows, and return ``run_date`` followed by the :class:`Counts` columns."""
    # All valid rows for a date share one group, so the shuffle is little larger than the distinct rejects.
    reject = F.when(~is_valid(dataset), F.struct(*dataset.columns)).alias("reject")
    grouped_df = checkpoint_rows(
        landed_df.groupBy(run_day("landed_at").alias("run_date"), reject).count()
    )
    with SharedTable(landed_df.sparkSession, lake.dataset_path(dataset)).held():
        landed_days_df = taken_files.names_of(
            grouped_df.select(taken_files.landed_day(dataset, F.col("run_date")))
        )
        landed_days_df.write.parquet(
            lake.taken_files_path(dataset, IngestionRoute.BACKFILL), mode="append"
        )
        store_landed(landed_df, dataset, lake)
    is_reject = F.col("reject").isNotNull()
    write_by_run_date(
        grouped_df.filter(is_reject).select("reject.*", "run_date"),
        lake.error_path(dataset),
        CSV,
    )
    return grouped_df.groupBy("run_date", F.lit(dataset.name).alias("dataset")).agg(
        sum_if(~is_reject, "count").alias("valid_count"),
        F.count("reject").alias("invalid_count"),
        sum_if(is_reject, "count").alias("invalid_rows"),
    )


def _clear_stale_partitions(
    spark: SparkSession,
    lake: Lake,
    datasets: list[Dataset],
    counts: Mapping[tuple[date, str], Counts],
    days: DayRange | None,
) -> None:
    """Clear partitions from earlier runs that were not overwritten because this run had no rows for them."""

    def clear_partition(root: str, day: date, schema: StructType | str) -> None:
        if storage.exists(spark, day_partition_path(root, day)):
            overwrite_folder(
                create_empty_df(spark, schema), day_partition_path(root, day), CSV
            )

    days_with_data = {day for day, _ in counts}
    backfill_days = (
        {days[0] + offset * DAY for offset in range((days[1] - days[0]).days + 1)}
        if days
        else days_with_data
    )
    for day in backfill_days:
        for dataset in datasets:
            day_counts = counts.get((day, dataset.name), Counts(dataset.name, 0, 0, 0))
            if not day_counts.valid_count and storage.exists(
                spark, day_partition_path(lake.dataset_path(dataset), day)
            ):
                store_day(create_empty_df(spark, dataset.schema), dataset, lake, day)
            if not day_counts.invalid_count:
                clear_partition(lake.error_path(dataset), day, dataset.schema)
        if day not in days_with_data:
            clear_partition(lake.processed_path(SUMMARY_FOLDER), day, SUMMARY_SCHEMA)
