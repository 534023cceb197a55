"""Readers for the processed zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tillhouse import storage
from tillhouse.datasets import DATASETS, Dataset, build_schema
from tillhouse.lake import RUN_DAY_COLUMNS, Lake, day_partition_path
from tillhouse.sources.folders import CSV, read_folder


def with_run_day_fields(schema: StructType) -> StructType:
    """Return ``schema`` with the processed zone's year, month and day partition columns appended."""
    return build_schema(*schema, **dict.fromkeys(RUN_DAY_COLUMNS, IntegerType()))


def stored_run_date() -> Column:
    """Derive a row's run date from its partition columns."""
    return F.make_date(*RUN_DAY_COLUMNS)


def has_day(spark: SparkSession, lake: Lake, run_date: date) -> bool:
    """Return whether any dataset has a partition for ``run_date``."""
    return any(
        storage.exists(spark, day_partition_path(lake.dataset_path(dataset), run_date))
        for dataset in DATASETS
    )


def read_all_days(spark: SparkSession, lake: Lake, dataset: Dataset) -> DataFrame:
    """Read all run-day partitions of a dataset."""
    return read_folder(
        spark, lake.dataset_path(dataset), with_run_day_fields(dataset.processed_schema)
    )


def read_day(
    spark: SparkSession, lake: Lake, dataset: Dataset, run_date: date
) -> DataFrame:
    """Read one run day of a dataset, including its partition columns, without listing files in other partitions."""
    base_path = lake.dataset_path(dataset)
    return read_folder(
        spark,
        base_path,
        with_run_day_fields(dataset.processed_schema),
        only=[day_partition_path(base_path, run_date)],
    )


def read_rejects(spark: SparkSession, lake: Lake, dataset: Dataset) -> DataFrame:
    """Read the declared and partition columns of a dataset's rejects across all run days."""
    return read_folder(
        spark, lake.error_path(dataset), with_run_day_fields(dataset.schema), CSV
    )
