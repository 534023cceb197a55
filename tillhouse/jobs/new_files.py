"""Incremental ingestion of raw files not yet processed by an earlier run or by the daily job.

Ingested files are tracked by name in a table that is committed together with their rows. Late-arriving files in old
folders are therefore still picked up, and each file is ingested atomically even if a run is interrupted.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from tillhouse import storage
from tillhouse.datasets import DATASETS, Dataset
from tillhouse.functions.times import run_day
from tillhouse.lake import Lake, IngestionRoute
from tillhouse.operators.columns import union_all
from tillhouse.operators.parsing import parse_json_lines, parse_uploads
from tillhouse.runtime import checkpoint_rows, run_in_parallel
from tillhouse.sinks import arrivals, catalog
from tillhouse.sinks.shared import SharedTable
from tillhouse.sinks.taken_files import left_for
from tillhouse.sources import raw_files
from tillhouse.sources.raw_zone import build_upload_glob

log = logging.getLogger(__name__)

# Larger backlogs are processed in batches to limit the number of file paths held in memory.
_FILES_PER_BATCH = 20_000
_LINEAGE_COLUMNS = {
    "file_path": StringType(),
    "dialect": StringType(),
    "run_no": IntegerType(),
}


def run(
    spark: SparkSession,
    lake: Lake,
    run_no: int,
    run_date: date | None = None,
    datasets: Sequence[Dataset] = DATASETS,
) -> None:
    """Run :func:`ingest` on new files in the raw zone. Previously ingested files are listed but not opened."""

    def ingest_new_files(dataset: Dataset) -> None:
        upload_glob = build_upload_glob(lake.raw, dataset)
        if not storage.glob_exists(spark, upload_glob):
            return
        read = (
            raw_files.read_numbered_lines
            if dataset.csv_folder
            else raw_files.read_lines
        )
        with SharedTable(spark, lake.dataset_path(dataset)).held():
            all_files_df = raw_files.list_files(spark, upload_glob)
            new_files_df = checkpoint_rows(
                left_for(IngestionRoute.FILES, all_files_df, dataset, lake).hint(
                    "rebalance"
                )
            )
        escaped_paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path)
            for row in new_files_df.toLocalIterator()
        )
        while batch_paths := list(islice(escaped_paths, _FILES_PER_BATCH)):
            ingest(read(spark, batch_paths), dataset, lake, run_no, run_date)

    run_in_parallel(spark, ingest_new_files, datasets)


def ingest(
    lines_df: DataFrame,
    dataset: Dataset,
    lake: Lake,
    run_no: int,
    run_date: date | None = None,
) -> None:
    """Parse and write the records from new files in ``lines_df``. Each CSV file is parsed in its own dialect.

    Rows are written to the ``run_date`` partition, which defaults to the day after their file landed. Each row
    records its source file and ``run_no``; invalid rows also keep their raw text.
    """
    with SharedTable(
        lines_df.sparkSession, lake.dataset_path(dataset)
    ).change() as change:
        parse = parse_uploads if dataset.csv_folder else parse_json_lines
        records_df = parse(
            left_for(IngestionRoute.FILES, lines_df, dataset, lake), dataset
        ).drop("line_no", "damaged")
        partition_date = F.lit(run_date) if run_date else run_day("landed_at")
        counts = arrivals.add(
            change,
            records_df.withColumn("run_no", F.lit(run_no)),
            dataset,
            lake,
            IngestionRoute.FILES,
            partition_date,
        )
    catalog.refresh_table(lines_df.sparkSession, lake, dataset)
    log.info("Run %d of %s: %s", run_no, dataset.name, counts)


def processed_files(spark: SparkSession, lake: Lake, dataset: Dataset) -> DataFrame:
    """Summarize stored rows per source file: dialect, run number, valid and invalid counts, and distinct users."""
    valid_df = arrivals.read_valid(spark, lake, dataset, **_LINEAGE_COLUMNS).select(
        *_LINEAGE_COLUMNS, "user_id"
    )
    invalid_df = arrivals.read_quarantine(
        spark, lake, dataset, **_LINEAGE_COLUMNS
    ).select(*_LINEAGE_COLUMNS, "copies")
    return (
        union_all([valid_df, invalid_df])
        .filter(F.col("run_no").isNotNull())
        .groupBy(F.lit(dataset.name).alias("dataset"), *_LINEAGE_COLUMNS)
        .agg(
            F.count_if(F.isnull("copies")).alias("valid_count"),
            F.zeroifnull(F.sum("copies")).alias("invalid_rows"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
