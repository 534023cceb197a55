"""Tests for the click table partitioned by event date and action."""

from datetime import date
from pathlib import Path

from tests.support import assert_same_rows, at, click, list_data_files, make_landing_df
from tillhouse.datasets import CLICKS
from tillhouse.jobs import clicks_by_event
from tillhouse.operators.validation import to_processed_rows


def write_click_rows(spark, lake, rows):
    clicks_by_event.overwrite_table(
        to_processed_rows(make_landing_df(spark, CLICKS, rows), CLICKS), lake
    )


def test_arbitrary_actions_round_trip_as_partition_values(spark, lake):
    actions = [
        "click",
        "CLICK",
        "007",
        "1.50",
        "a/../b",
        "100%",
        " ",
        "é" * 500,
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    write_click_rows(
        spark, lake, [click("E1", action=action) for action in [*actions, ""]]
    )
    assert_same_rows(
        clicks_by_event.read(spark, lake).select("action"), zip([*actions, None])
    )
    assert_same_rows(
        clicks_by_event.read(spark, lake, action="a/../b").select("action"),
        [("a/../b",)],
    )


def test_date_and_action_filters_prune_partitions(spark, lake):
    write_click_rows(
        spark,
        lake,
        [
            click(f"E{day}", action=action, ts=at(days=day))
            for day in (0, 1)
            for action in ("a", "b")
        ],
    )
    for name in list_data_files(lake.processed):
        if "event_date=2025-11-04/action=b" not in name:
            Path(lake.processed, name).write_text("made unreadable for the test")
    assert_same_rows(
        clicks_by_event.read(spark, lake, date(2025, 11, 4), "b").select("event_id"),
        [("E1",)],
    )
