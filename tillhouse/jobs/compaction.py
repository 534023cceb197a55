"""Compact the small files that frequent appends create in each run date partition of a processed dataset."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.datasets import Dataset
from tillhouse.functions.aggregates import sum_if
from tillhouse.lake import RUN_DAY_COLUMNS, Lake, day_partition_path
from tillhouse.runtime import checkpoint_rows
from tillhouse.sinks import catalog
from tillhouse.sinks.shared import SharedTable
from tillhouse.sources.folders import create_empty_df
from tillhouse.sources.processed import stored_run_date

TARGET_FILE_BYTES = 128 * 2**20
# Files that reach this fraction of the target size are not worth rewriting.
_FULL_FILE_RATIO = 0.75


def compact_dataset(
    spark: SparkSession,
    lake: Lake,
    dataset: Dataset,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Run :func:`compact` on a processed dataset, across all ingestion routes, and refresh its catalog table."""
    report_df = compact(spark, lake.dataset_path(dataset), target_bytes)
    catalog.refresh_table(spark, lake, dataset)
    return report_df


def compact(
    spark: SparkSession,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    beside: str | None = None,
) -> DataFrame:
    """Rewrite partitions with too many files for their size; return ``files_before`` and ``files_after`` per run date.

    Already compact partitions are skipped, as are files near ``target_bytes`` unless the whole partition fits in one
    file. Other writers block during compaction, so streams can keep running, and the next writer completes an
    interrupted run. For a table committed together with another, such as a quarantine table, ``beside`` is the path
    of that other table.
    """
    small_file_threshold = math.ceil(_FULL_FILE_RATIO * target_bytes)
    with SharedTable(spark, beside or path).change() as change:
        before_df = checkpoint_rows(
            file_stats_by_day(spark, path, small_file_threshold)
        )
        target_file_counts, size_thresholds = {}, {}
        for stats in before_df.collect():
            fits_one_file = stats.bytes <= target_bytes
            file_count, total_bytes = (
                (stats.files, stats.bytes)
                if fits_one_file
                else (stats.small_files, stats.small_bytes)
            )
            if file_count > (
                target_count := max(1, math.ceil(total_bytes / target_bytes))
            ):
                target_file_counts[stats.run_date] = target_count
                if file_count < stats.files:
                    size_thresholds[stats.run_date] = small_file_threshold
        if target_file_counts:
            # Merge the file schemas to preserve columns that exist in only some files.
            reader = spark.read.options(basePath=path, mergeSchema=True)
            df = reader.parquet(
                *(day_partition_path(path, day) for day in target_file_counts)
            )
            df = df.withColumn(
                "_place", F.hash("_metadata.file_name") + F.col("_metadata.row_index")
            )
            is_partial_rewrite = stored_run_date().isin(list(size_thresholds))
            small_files_df = df.filter(
                is_partial_rewrite
                & (F.col("_metadata.file_size") < small_file_threshold)
            )
            change.replace_days(
                _repartition_into_files(
                    df.filter(~is_partial_rewrite).union(small_files_df),
                    target_file_counts,
                ),
                path,
                target_file_counts,
                size_thresholds,
            )
    after_df = file_stats_by_day(spark, path, small_file_threshold).select(
        "run_date", F.col("files").alias("files_after")
    )
    return before_df.select("run_date", F.col("files").alias("files_before")).join(
        checkpoint_rows(after_df), "run_date"
    )


def file_stats_by_day(
    spark: SparkSession, path: str, small_file_threshold: int
) -> DataFrame:
    """Return file counts and sizes per ``run_date``, using only the file listing.

    Totals are reported for all files and for those smaller than ``small_file_threshold`` bytes.
    """
    if storage.glob_exists(spark, f"{path}/{RUN_DAY_COLUMNS[0]}=*/*/*/[^_.]*"):
        files_df = (
            spark.read.format("binaryFile")
            .load(path)
            .withColumn("run_date", stored_run_date())
        )
    else:
        files_df = create_empty_df(spark, "run_date date, length bigint")
    is_small = F.col("length") < small_file_threshold
    return files_df.groupBy("run_date").agg(
        F.count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.count_if(is_small).alias("small_files"),
        sum_if(is_small, "length").alias("small_bytes"),
    )


def _repartition_into_files(
    df: DataFrame, files_per_day: Mapping[date, int]
) -> DataFrame:
    """Distribute each day's rows evenly across its target number of files, with one task per file.

    Rows are assigned by source file position (``_place``) rather than by value, so duplicates do not cause skew.
    """

    def lookup_by_run_date(values: Iterable[int]) -> Column:
        return F.map_from_arrays(F.lit(list(files_per_day)), F.lit(list(values)))[
            stored_run_date()
        ]

    partition_id = (
        lookup_by_run_date(accumulate(files_per_day.values()))
        - 1
        - F.pmod("_place", lookup_by_run_date(files_per_day.values()))
    )
    assigned_df = df.withColumn("_task", partition_id.cast("int")).drop("_place")
    return assigned_df.repartitionById(sum(files_per_day.values()), "_task").drop(
        "_task"
    )
