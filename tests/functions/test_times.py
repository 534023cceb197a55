"""Tests that date and timestamp parsing is strict and that date arithmetic ignores the session time zone."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tests.support import frame, collect_rows
from tillhouse.functions import times

VALID_TIMESTAMPS = {
    "2025-10-03T18:22:07Z": datetime(2025, 10, 3, 18, 22, 7),
    "2025-10-03T18:22:07": datetime(2025, 10, 3, 18, 22, 7),
    "2025-10-03T18:22:07.5Z": datetime(2025, 10, 3, 18, 22, 7, 500_000),
    "2025-10-03T18:22:07.123456": datetime(2025, 10, 3, 18, 22, 7, 123_456),
    "2025-10-03T02:00:00+05:30": datetime(2025, 10, 2, 20, 30),
    "2024-02-29T20:00:00.25-08:00": datetime(2024, 3, 1, 4, 0, 0, 250_000),
    "0001-01-01T00:00:00Z": datetime(1, 1, 1),
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-10-03",
    "2025-10-03 18:22:07Z",
    "2025-10-03T18:22Z",
    "2025-10-3T18:22:07Z",
    "2025-02-29T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "2025-10-03T24:00:00Z",
    "2025-10-03T18:22:60Z",
    "2025-10-03T18:22:07.Z",
    "2025-10-03T18:22:07.1234567Z",
    "2025-10-03T18:22:07z",
    "2025-10-03T18:22:07+0530",
    "2025-10-03T18:22:07+05:60",
    " 2025-10-03T18:22:07Z",
    "2025-10-03T18:22:07Z\n",
    "２０２５-10-03T18:22:07Z",
    "1759515727000",
]


def test_parse_instant_accepts_only_valid_timestamps_in_expected_format(strained):
    expected = {**VALID_TIMESTAMPS, **dict.fromkeys(INVALID_TIMESTAMPS)}
    input_df = frame(strained, zip(expected), "text string")
    assert (
        dict(
            collect_rows(
                input_df.withColumn("instant", times.parse_instant(F.col("text")))
            )
        )
        == expected
    )


def test_parse_date_accepts_only_valid_dates_in_expected_format(spark):
    invalid_dates = [
        None,
        "2023-02-29",
        "2024-2-9",
        "2024-02-09T",
        " 2024-02-9",
        "09/02/2024",
        "0000-01-01",
        "abcdefghij",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    input_df = frame(spark, zip(expected), "text string")
    assert (
        dict(collect_rows(input_df.withColumn("day", times.parse_date(F.col("text")))))
        == expected
    )


def test_dates_and_hours_use_utc_before_and_after_epoch(strained):
    input_df = frame(
        strained,
        zip([datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(2025, 12, 31)]),
        "t timestamp",
    )
    time_columns = [
        times.utc_date("t"),
        times.utc_hour("t"),
        times.time_bucket_start("t", times.HOUR),
        times.run_day("t"),
    ]
    assert collect_rows(input_df.select(time_columns)) == [
        (date(1969, 12, 31), 23, datetime(1969, 12, 31, 23), date(1970, 1, 1)),
        (date(2025, 12, 31), 0, datetime(2025, 12, 31), date(2026, 1, 1)),
    ]


def test_adding_one_day_adds_24_hours_across_dst_transition(strained):
    before_dst_df = frame(strained, [(datetime(2025, 9, 27),)], "t timestamp")
    assert collect_rows(before_dst_df.select(times.add_duration("t", times.DAY))) == [
        (datetime(2025, 9, 28),)
    ]


def test_floor_division_is_exact_beyond_double_precision(spark):
    numbers = [-1_000_001, -1_000_000, -1, 0, 999_999, 2**62 + 999_999]
    quotients_df = frame(spark, zip(numbers), "n bigint").select(
        times.floor_div(F.col("n"), 1_000_000)
    )
    assert collect_rows(quotients_df) == [(number // 1_000_000,) for number in numbers]
