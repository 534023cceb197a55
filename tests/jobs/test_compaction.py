"""Tests that compaction rewrites files without changing the rows."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    click,
    list_data_files,
    make_landing_df,
    collect_rows,
    run_reference_sql,
)
from tillhouse.datasets import CLICKS
from tillhouse.jobs.compaction import compact
from tillhouse.lake import RUN_DAY_COLUMNS
from tillhouse.plans.tables import compact_click_partitions
from tillhouse.sinks.processed import store_day, with_run_day
from tillhouse.sources.folders import read_folder
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.processed import read_day

CROWDED = date(2025, 11, 1)
TIDY = date(2025, 11, 2)


@pytest.fixture
def clicks(spark, odd_folder):
    return LandingZone(spark, str(odd_folder)).raw(CLICKS).drop("landed_at")


@pytest.fixture
def table(clicks, lake):
    """Write the same clicks to a twelve-file and a single-file day partition, and return the table path."""
    path = lake.dataset_path(CLICKS)
    for day, num_files in [(CROWDED, 12), (TIDY, 1)]:
        with_run_day(clicks.repartition(num_files), F.lit(day)).write.parquet(
            path, "append", list(RUN_DAY_COLUMNS)
        )
    return path


def test_merges_small_files_and_skips_single_file_partition(spark, clicks, table):
    files_before = list_data_files(table)
    assert_same_rows(compact(spark, table), [(CROWDED, 12, 1), (TIDY, 1, 1)])
    assert len(files_before & list_data_files(table)) == 1
    assert len(list_data_files(Path(table).parent)) == 2
    assert_same_rows(read_folder(spark, table, CLICKS.schema), clicks.union(clicks))


def test_splits_large_partition_by_target_file_size(spark, clicks, table):
    partition_bytes = sum(
        Path(table, name).stat().st_size
        for name in list_data_files(table)
        if "day=1/" in name
    )
    report_df = compact(spark, table, target_bytes=partition_bytes // 4 + 1)
    assert_same_rows(report_df, [(CROWDED, 12, 4), (TIDY, 1, 1)])
    assert_same_rows(read_folder(spark, table, CLICKS.schema), clicks.union(clicks))


def test_skips_file_near_target_size(spark, clicks, table):
    (large_file,) = (name for name in list_data_files(table) if "day=2/" in name)
    small_df = make_landing_df(spark, CLICKS, [click("E1")]).drop("landed_at")
    for _ in range(2):
        with_run_day(small_df, F.lit(TIDY)).write.parquet(
            table, "append", list(RUN_DAY_COLUMNS)
        )
    assert (TIDY, 3, 2) in collect_rows(
        compact(spark, table, target_bytes=Path(table, large_file).stat().st_size)
    )
    assert large_file in list_data_files(table)
    assert_same_rows(
        read_folder(spark, table, CLICKS.schema),
        2 * (collect_rows(clicks) + collect_rows(small_df)),
    )


def test_preserves_column_added_by_schema_evolution(spark, clicks, table):
    evolved_df = with_run_day(
        clicks.limit(1).withColumn("device", F.lit("phone")), F.lit(CROWDED)
    )
    evolved_df.write.parquet(table, "append", list(RUN_DAY_COLUMNS))
    compact(spark, table)
    assert collect_rows(read_folder(spark, table, "device string").dropna()) == [
        ("phone",)
    ]


def test_recovers_from_repeated_crashes_without_data_loss(
    spark, clicks, table, dying_with_days_vacated, dying_mid_change
):
    for inject_crash in (dying_with_days_vacated, dying_mid_change):
        with inject_crash():
            compact(spark, table)
    assert collect_rows(compact(spark, table).select("files_after")) == [(1,), (1,)]
    assert_same_rows(read_folder(spark, table, CLICKS.schema), clicks.union(clicks))


def test_retry_does_not_revert_partition_overwritten_after_crash(
    spark, lake, table, dying_with_days_vacated
):
    with dying_with_days_vacated():
        compact(spark, table)
    store_day(make_landing_df(spark, CLICKS, [click("rerun")]), CLICKS, lake, CROWDED)
    compact(spark, table)
    assert collect_rows(read_day(spark, lake, CLICKS, CROWDED).select("event_id")) == [
        ("rerun",)
    ]


def test_plan_compacts_all_valid_clicks_into_one_file_per_day(spark, odd_folder):
    report_df = compact_click_partitions(spark, str(odd_folder))
    expected = run_reference_sql(
        compact_click_partitions, odd_folder, "clicks_per_run_day"
    )
    assert_same_rows(report_df.drop("files_before"), [(*row, 1) for row in expected])
    assert report_df.agg(F.max("files_before")).first()[0] > 1
