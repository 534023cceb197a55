"""Processed-zone writers: valid rows as Parquet and rejects as CSV, both partitioned by run day."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.datasets import Dataset
from tillhouse.functions.times import run_day
from tillhouse.lake import RUN_DAY_COLUMNS, Lake, IngestionRoute, day_partition_path
from tillhouse.operators.columns import union_all
from tillhouse.operators.validation import to_processed_rows
from tillhouse.sinks import catalog
from tillhouse.sinks.folders import (
    rebalance_by_partition,
    overwrite_partitions,
    collect_partition_values,
    publish,
)
from tillhouse.sinks.shared import SharedTable
from tillhouse.sources.folders import CSV, PARQUET, FileFormat, read_folder


def with_run_day(df: DataFrame, run_date: Column) -> DataFrame:
    """Add the processed zone's year, month and day partition columns."""
    date_parts = (F.year(run_date), F.month(run_date), F.dayofmonth(run_date))
    return df.withColumns(dict(zip(RUN_DAY_COLUMNS, date_parts)))


def collect_run_dates(df: DataFrame, run_date: Column) -> list[date]:
    """Collect the distinct values of ``run_date`` in ascending order."""
    return sorted(map(date.fromisoformat, collect_partition_values(df, run_date)))


def write_by_run_date(
    df: DataFrame, path: str, file_format: FileFormat = PARQUET
) -> None:
    """Write ``df`` partitioned by ``run_date``, overwriting only the days it contains."""
    partitioned_df = with_run_day(df, F.col("run_date")).drop("run_date")
    overwrite_partitions(
        rebalance_by_partition(partitioned_df, RUN_DAY_COLUMNS),
        path,
        RUN_DAY_COLUMNS,
        file_format,
    )


def store_day(raw_df: DataFrame, dataset: Dataset, lake: Lake, run_date: date) -> int:
    """Replace one run day's daily batch rows with the valid rows of ``raw_df`` and return the valid row count.

    Rows from other ingestion routes are preserved. No shuffle is required.
    """
    observation = Observation()
    valid_df = (
        to_processed_rows(raw_df, dataset)
        .select(*dataset.columns)
        .observe(observation, F.count("*").alias("rows"))
    )
    _replace_days(
        with_run_day(valid_df, F.lit(run_date)),
        dataset,
        lake,
        lambda: [run_date],
        keeping=IngestionRoute,
    )
    return observation.get["rows"]


def store_landed(raw_df: DataFrame, dataset: Dataset, lake: Lake) -> None:
    """Write a landing table's valid rows to the run-day partitions derived from ``landed_at``.

    Replaces those days' daily batch rows, and also their live rows, which come from the same table. Landing tables
    are appended in time order, so the rows are written without repartitioning.
    """
    valid_df = with_run_day(
        to_processed_rows(raw_df, dataset), run_day("landed_at")
    ).select(*dataset.columns, *RUN_DAY_COLUMNS)
    _replace_days(
        valid_df,
        dataset,
        lake,
        lambda: collect_run_dates(raw_df, run_day("landed_at")),
        set(IngestionRoute) - {IngestionRoute.LIVE},
    )


def store_rejects(
    rejects_df: DataFrame, dataset: Dataset, lake: Lake, run_date: date
) -> DataFrame:
    """Overwrite the dataset's error partition for one run day and read the rejects back.

    Declared columns are written first, so one schema can read all error partitions despite differing metadata columns.
    """
    metadata_cols = [name for name in rejects_df.columns if name not in dataset.columns]
    stored_df = publish(
        rejects_df.select(*dataset.columns, *metadata_cols),
        day_partition_path(lake.error_path(dataset), run_date),
        CSV,
    )
    return stored_df.select(*rejects_df.columns)


def _replace_days(
    df: DataFrame,
    dataset: Dataset,
    lake: Lake,
    find_days: Callable[[], list[date]],
    keeping: Iterable[IngestionRoute],
) -> None:
    """Overwrite day partitions with ``df``, preserving rows whose route is in ``keeping``. Daily rows have no route."""
    spark = df.sparkSession
    path = lake.dataset_path(dataset)
    with SharedTable(spark, path).change() as change:
        days = find_days() if storage.exists(spark, path) else []
        existing_partitions = {
            day: folder
            for day in days
            if storage.exists(spark, folder := day_partition_path(path, day))
        }
        if not existing_partitions:
            overwrite_partitions(df, path, RUN_DAY_COLUMNS)
        else:
            is_preserved = F.col("route").isin([route.value for route in keeping])
            if (
                not read_folder(
                    spark, path, "route string", only=list(existing_partitions.values())
                )
                .filter(is_preserved)
                .isEmpty()
            ):
                existing_df = spark.read.options(
                    basePath=path, mergeSchema=True
                ).parquet(*existing_partitions.values())
                df = union_all([df, existing_df.filter(is_preserved)])
            change.replace_days(df, path, existing_partitions)
    catalog.refresh_table(spark, lake, dataset)
