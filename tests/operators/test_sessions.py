"""Tests that a session ends if and only if inactivity exceeds the session gap."""

from tests.support import assert_same_rows, at, frame
from tillhouse.operators.sessions import SESSION_GAP, build_click_spans, merge_spans


def compute_click_spans(spark, timestamps):
    return build_click_spans(
        frame(spark, [("U1", ts) for ts in timestamps], "user_id string, ts timestamp"),
        SESSION_GAP,
    )


def test_session_ends_only_when_gap_is_exceeded(spark):
    after_gap = at(60, microseconds=1)
    sessions_df = merge_spans(
        compute_click_spans(spark, [at(0), at(0), at(30), after_gap]), SESSION_GAP
    )
    assert_same_rows(
        sessions_df, [("U1", 1, at(0), at(30), 3), ("U1", 2, after_gap, after_gap, 1)]
    )


def test_session_can_span_multiple_days(spark):
    timestamps = [at(29 * step) for step in range(200)]
    assert_same_rows(
        merge_spans(compute_click_spans(spark, timestamps), SESSION_GAP),
        [("U1", 1, timestamps[0], timestamps[-1], 200)],
    )


def test_late_clicks_merge_existing_sessions_or_fall_within_them(spark):
    existing_df = merge_spans(
        compute_click_spans(spark, [at(0), at(30), at(60), at(110)]), SESSION_GAP
    ).drop("session_no")
    merged_df = merge_spans(
        existing_df.unionByName(compute_click_spans(spark, [at(5), at(85)])),
        SESSION_GAP,
    )
    assert_same_rows(merged_df, [("U1", 1, at(0), at(110), 6)])
