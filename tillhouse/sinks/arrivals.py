"""Incremental appends to processed datasets between runs of the daily job.

Valid rows are tagged with their ingestion route and appended to the same table and run-day partitions as the daily
job's. Invalid rows go to the dataset's quarantine table with all their metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType

from tillhouse.datasets import Dataset, build_schema
from tillhouse.lake import RUN_DAY_COLUMNS, Lake, IngestionRoute
from tillhouse.operators.validation import is_valid, to_processed_rows, build_rejects
from tillhouse.runtime import cached, run_in_parallel
from tillhouse.sinks import taken_files
from tillhouse.sinks.folders import rebalance_by_partition
from tillhouse.sinks.processed import with_run_day
from tillhouse.sinks.shared import StagedChange
from tillhouse.sources.folders import read_folder
from tillhouse.sources.processed import with_run_day_fields


def add(
    change: StagedChange,
    raw_df: DataFrame,
    dataset: Dataset,
    lake: Lake,
    route: IngestionRoute,
    run_date: Column,
) -> dict[str, int]:
    """Stage an append of ``raw_df`` in ``change`` and return the ``valid_count`` and ``invalid_rows`` metrics.

    Columns outside the declared schema are retained as metadata, though ``line_text`` is kept only for invalid rows.
    Source files named in ``file_path`` are treated as ingested.
    """
    observation = Observation()
    valid_condition = is_valid(dataset)
    with cached(
        with_run_day(raw_df.withColumn("route", F.lit(route.value)), run_date)
    ) as df:
        observed_df = df.observe(
            observation,
            F.count_if(valid_condition).alias("valid_count"),
            F.count_if(~valid_condition).alias("invalid_rows"),
        )
        invalid_df = rebalance_by_partition(
            build_rejects(df, dataset, *df.drop(*dataset.columns).columns),
            RUN_DAY_COLUMNS,
        )
        appends = [
            (
                to_processed_rows(observed_df, dataset).drop("line_text"),
                lake.dataset_path(dataset),
                RUN_DAY_COLUMNS,
            ),
            (invalid_df, lake.quarantine_path(dataset), RUN_DAY_COLUMNS),
        ]
        if taken_files.must_list(df, route):
            appends.append(
                (taken_files.names_of(df), lake.taken_files_path(dataset, route), ())
            )
        run_in_parallel(raw_df.sparkSession, lambda args: change.add(*args), appends)
    return observation.get


def read_valid(
    spark: SparkSession, lake: Lake, dataset: Dataset, **notes: DataType
) -> DataFrame:
    """Read valid rows with the metadata columns in ``notes``, which are null if a row's route does not set them."""
    schema = with_run_day_fields(build_schema(*dataset.processed_schema, **notes))
    return read_folder(spark, lake.dataset_path(dataset), schema)


def read_quarantine(
    spark: SparkSession, lake: Lake, dataset: Dataset, **notes: DataType
) -> DataFrame:
    """Read quarantined rows with the metadata columns in ``notes`` and ``copies``, the occurrence count per batch."""
    schema = with_run_day_fields(
        build_schema(*dataset.schema, **notes, copies=LongType())
    )
    return read_folder(spark, lake.quarantine_path(dataset), schema)
