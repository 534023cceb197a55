"""Tests for column pruning and predicate pushdown in report plans."""

import re
from datetime import date

from tests.support import physical_plan
from tillhouse.datasets import CLICKS
from tillhouse.jobs.backfill import filter_by_run_days
from tillhouse.plans import ingest, traffic
from tillhouse.sources.landing import LandingZone


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return sorted(re.findall(r"(\w+):", schema) for schema in schemas)


def get_pushed_filters(df):
    return " ".join(re.findall(r"PushedFilters: (.*)", physical_plan(df)))


def test_peak_hour_activity_prunes_unused_columns(spark, odd_folder):
    assert get_scanned_columns(traffic.peak_hour_activity(spark, str(odd_folder))) == [
        ["event_id", "user_id", "ts"]
    ]


def test_day_folder_scan_pushes_down_path_filter(spark, odd_folder):
    report_df = ingest.day_folder_scan(spark, str(odd_folder), date(2026, 1, 2))
    assert "StringStartsWith(file_path,2026/01/02/)" in get_pushed_filters(report_df)


def test_backfill_pushes_down_date_range_filter(spark, odd_folder):
    filtered_df = filter_by_run_days(
        LandingZone(spark, str(odd_folder)).raw(CLICKS),
        (date(2026, 1, 2), date(2026, 1, 3)),
    )
    assert "GreaterThanOrEqual(landed_at" in get_pushed_filters(filtered_df)
    assert "LessThan(landed_at" in get_pushed_filters(filtered_df)


def test_payload_is_parsed_once_for_all_columns(spark, odd_folder):
    plan = physical_plan(
        ingest.producer_event_conform(spark, str(odd_folder)).filter("is_valid")
    )
    assert plan.count("json_tuple(") == plan.count("from_json(") == 1
