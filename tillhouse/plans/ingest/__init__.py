"""Plans that ingest raw text into the processed zone and load it into the relational database."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import click_files
from tillhouse.datasets import CLICKS, DATASETS, TRANSACTIONS, USERS, Dataset
from tillhouse.functions.csv_fields import TAB_EXPORT
from tillhouse.functions.times import DAY, utc_midnight
from tillhouse.jobs import backfill, new_files, quarantine
from tillhouse.lake import Lake
from tillhouse.operators import parsing
from tillhouse.operators.columns import union_all
from tillhouse.operators.validation import (
    first_failed_rule,
    is_valid,
    build_rejects,
    parse_time_column,
)
from tillhouse.plans.defaults import PREVIOUS_RUN_DATE, RAW_DAY, RUN_DATE
from tillhouse.runtime import checkpoint_rows, run_in_parallel
from tillhouse.sinks.processed import store_landed, store_rejects
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.processed import read_day

_LOAD_TIME = timedelta(hours=6, minutes=30)


def daily_backfill_with_rerun(
    spark: SparkSession, data_dir: str, rerun_date: date = PREVIOUS_RUN_DATE
) -> DataFrame:
    """Backfill all run dates, rerun one of them, and return the processed zone's row counts.

    Covers both the initial load of a lake and reprocessing a single date without affecting the others.
    """
    raw_datasets = LandingZone(spark, data_dir).all_raw()
    lake = Lake.scratch(spark)
    backfill.run(spark, raw_datasets, lake)
    backfill.run(spark, raw_datasets, lake, days=(rerun_date, rerun_date))
    return backfill.stored_counts(spark, lake)


def incremental_csv_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest user and transaction uploads in three incremental runs and report which run processed each file.

    The first run, on the previous day, sees only the comma-separated files that had landed by then. The second picks
    up the tab-separated exports and the later files, and the third finds no new files.
    """
    landing = LandingZone(spark, data_dir)
    lake = Lake.scratch(spark)

    def ingest_incrementally(dataset: Dataset) -> DataFrame:
        lines = landing.lines(dataset)
        is_export_header = (F.col("line_no") == 1) & F.col("line_text").startswith(
            TAB_EXPORT.separator
        )
        deferred_files = lines.filter(
            is_export_header | (F.col("landed_at") >= utc_midnight(run_date - DAY))
        ).select("file_path")
        initial_lines = lines.join(
            checkpoint_rows(deferred_files.distinct()), "file_path", "left_anti"
        )
        for run_no, (available_lines, ingest_date) in enumerate(
            [(initial_lines, run_date - DAY), (lines, run_date), (lines, run_date)], 1
        ):
            new_files.ingest(available_lines, dataset, lake, run_no, ingest_date)
        return new_files.processed_files(spark, lake, dataset)

    return union_all(
        run_in_parallel(spark, ingest_incrementally, [USERS, TRANSACTIONS])
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest click files, replay quarantined lines with ``timestamp`` as a fallback for ``ts``, and return counts.

    After a parsing rule is fixed, a replay recovers the clicks it rejected without rereading the raw files.
    """
    lake = Lake.scratch(spark)
    new_files.ingest(LandingZone(spark, data_dir).lines(CLICKS), CLICKS, lake, run_no=1)
    quarantine.replay(spark, lake)
    return quarantine.summarize_replays(spark, lake)


def users_rejects(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store the distinct user rows that fail validation as rejects.

    Deduplication lets the sender fix each error once, no matter how often it was uploaded.
    """
    rejects = build_rejects(LandingZone(spark, data_dir).raw(USERS), USERS).drop(
        "copies"
    )
    return store_rejects(rejects, USERS, Lake.scratch(spark), run_date)


def transactions_rejects(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store the distinct invalid transactions as rejects, each with its first failed validation rule.

    The rule distinguishes refunds and free items from mismatched totals.
    """
    rejects = build_rejects(
        LandingZone(spark, data_dir).raw(TRANSACTIONS), TRANSACTIONS
    ).drop("copies")
    rejects_with_rule = rejects.withColumn(
        "failed_rule", first_failed_rule(TRANSACTIONS)
    )
    return store_rejects(rejects_with_rule, TRANSACTIONS, Lake.scratch(spark), run_date)


def clickstream_rejects_with_source(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store invalid and malformed click lines as rejects, with the corrupt text, source file and line number.

    A malformed line has no parsed fields, so its text and location are the only way to trace the sender.
    """
    rejects = click_files.rejects_with_source(
        LandingZone(spark, data_dir).lines(CLICKS)
    )
    return store_rejects(rejects, CLICKS, Lake.scratch(spark), run_date)


def day_folder_scan(
    spark: SparkSession, data_dir: str, day: date = RAW_DAY
) -> DataFrame:
    """Summarize each hourly partition for one day of raw clicks.

    Run before the daily job to detect missing hours and late-arriving clicks from an earlier day.
    """
    return click_files.summarize_hour_folders(
        LandingZone(spark, data_dir).lines(CLICKS), day
    )


def tab_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tab-separated transaction exports that have an index column, and validate each row.

    Parsing these files as comma-separated would reject every line.
    """
    export_lines = parsing.filter_by_header_prefix(
        LandingZone(spark, data_dir).lines(TRANSACTIONS), TAB_EXPORT.separator
    )
    return parsing.parse_csv_lines(export_lines, TRANSACTIONS, TAB_EXPORT).withColumn(
        "is_valid", is_valid(TRANSACTIONS)
    )


def glued_json_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all events from delivery files that contain concatenated JSON records with no delimiter.

    A JSON Lines reader would silently keep only the first event in each file.
    """
    return parsing.parse_delivery_files(LandingZone(spark, data_dir).delivery_files())


def producer_event_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform stream records from all sender types to the typed click schema and add a validity flag.

    Producer events name their time field ``timestamp`` instead of ``ts`` and would otherwise all fail validation.
    """
    return parsing.parse_payloads(LandingZone(spark, data_dir).stream_records()).select(
        "sequence_number",
        *(
            (
                parse_time_column(CLICKS).alias(name)
                if name == CLICKS.time_column
                else F.col(name)
            )
            for name in CLICKS.columns
        ),
        "time_field",
        is_valid(CLICKS).alias("is_valid"),
    )
