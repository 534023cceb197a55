"""Tests that a backfill overwrites exactly the requested run days."""

from datetime import date

from tests.support import assert_same_rows, at, list_data_files, make_landing_df, user
from tillhouse.datasets import USERS
from tillhouse.jobs import backfill

TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 11, day) for day in (4, 5, 6))
THREE_DAY_USER_ROWS = [
    user("U1", age=age, landed_at=at(days=day))
    for day in range(3)
    for age in (30, 0, 0)
]


def run(spark, lake, rows, days=None):
    return backfill.run(spark, {USERS: make_landing_df(spark, USERS, rows)}, lake, days)


def test_run_day_processes_rows_landed_on_previous_utc_day(strained, lake):
    boundary_timestamps = [
        at(days=day, microseconds=offset) for day in (1, 2) for offset in (-1, 0)
    ]
    summary_df = run(
        strained,
        lake,
        [user("U1", landed_at=ts) for ts in boundary_timestamps],
        (WEDNESDAY, WEDNESDAY),
    )
    assert_same_rows(summary_df, [(WEDNESDAY, "users_sample", 2, 0, 0)])


def test_rerun_leaves_other_partitions_untouched(spark, lake):
    run(spark, lake, THREE_DAY_USER_ROWS)
    files_before = list_data_files(lake.processed)
    run(spark, lake, THREE_DAY_USER_ROWS, (WEDNESDAY, WEDNESDAY))

    assert files_before & list_data_files(lake.processed) == {
        name for name in files_before if "processed_time_day=5" not in name
    }
    expected = [("users_sample", day, 1, 1) for day in (TUESDAY, WEDNESDAY, THURSDAY)]
    assert_same_rows(backfill.stored_counts(spark, lake), expected)


def test_rerun_propagates_source_deletes_to_requested_days(spark, lake):
    run(spark, lake, THREE_DAY_USER_ROWS)
    run(spark, lake, [user("U1", landed_at=at(days=1))], (WEDNESDAY, THURSDAY))
    expected = [("users_sample", TUESDAY, 1, 1), ("users_sample", WEDNESDAY, 1, 0)]
    assert_same_rows(backfill.stored_counts(spark, lake), expected)
