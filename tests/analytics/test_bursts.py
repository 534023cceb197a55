"""Tests that burst detection counts each distinct click once. The edge-case clicks are synthetic."""

from tests.support import START, assert_same_rows, at, click, make_landing_df
from tillhouse.analytics.traffic import detect_bursts
from tillhouse.datasets import CLICKS
from tillhouse.operators.validation import filter_valid_rows


def run_burst_detection(spark, rows):
    return detect_bursts(
        filter_valid_rows(make_landing_df(spark, CLICKS, rows), CLICKS)
    )


def make_edge_case_clicks(user_id):
    """Return four distinct simultaneous clicks, one on each side of the one-minute cutoff and one with an invalid timestamp."""
    return [
        *[click("E1", user_id)] * 2,
        *[click("E1", user_id, action=None)] * 2,
        click("E1", user_id, action=""),
        ("E1", user_id, "/home", "page_view", "2025-11-03T01:00:00+01:00", START),
        click("E1", user_id, ts=at(1, microseconds=-1)),
        click("E1", user_id, ts=at(1)),
        ("E1", user_id, "/home", "page_view", "2025-11-31T00:00:00Z", START),
    ]


def test_edge_case_clicks_count_consistently_for_low_and_high_volume_users(strained):
    low_volume_users = ["", *(f"U{i}" for i in range(200))]
    rows = [
        row
        for user_id in [*low_volume_users, "busy", None]
        for row in make_edge_case_clicks(user_id)
    ]
    rows += [click("E2", "busy", ts=at(5, seconds=6 * step)) for step in range(300)]
    expected = [
        ("busy", 306, 10, at(5), True),
        *((user_id, 6, 5, START, False) for user_id in low_volume_users),
    ]
    assert_same_rows(run_burst_detection(strained, rows), expected)


def test_ignores_clicks_with_invalid_timestamps(spark):
    assert_same_rows(run_burst_detection(spark, make_edge_case_clicks("U1")[-1:]), [])
