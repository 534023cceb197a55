"""Tests that each raw file is processed exactly once. The malformed lines are synthetic."""

import os
from datetime import date

from pyspark.sql import functions as F

from tests.support import assert_same_rows, list_data_files, write_lines
from tillhouse.datasets import CLICKS, USERS
from tillhouse.jobs import new_files
from tillhouse.sources.processed import read_all_days

VALID_CLICK_LINE = '{"event_id": "E1", "user_id": "U1", "ts": "2025-11-03T10:00:00Z"}'


def processed(spark, lake, dataset=CLICKS):
    files_df = new_files.processed_files(spark, lake, dataset)
    return files_df.select(
        F.substring_index("file_path", "/", -1), "run_no", "valid_count", "invalid_rows"
    )


def test_ingests_only_unprocessed_files_including_late_arrivals(spark, lake):
    new_files.run(spark, lake, run_no=0)
    write_lines(
        f"{lake.raw}/2025/11/03/10/first [1].json",
        VALID_CLICK_LINE,
        VALID_CLICK_LINE,
        "",
        "junk",
        "junk",
    )
    new_files.run(spark, lake, run_no=1)
    write_lines(f"{lake.raw}/2020/01/01/00/late.json", VALID_CLICK_LINE)
    os.utime(f"{lake.raw}/2020/01/01/00/late.json", (1e9, 1e9))
    new_files.run(spark, lake, run_no=2)
    files_before = list_data_files(lake.processed)
    new_files.run(spark, lake, run_no=3)
    assert_same_rows(
        processed(spark, lake),
        [("first%20%5B1%5D.json", 1, 2, 2), ("late.json", 2, 1, 0)],
    )
    assert list_data_files(lake.processed) == files_before


def test_counts_files_once_after_crash_during_write(spark, lake, dying_mid_change):
    write_lines(f"{lake.raw}/2025/11/03/10/first.json", VALID_CLICK_LINE, "junk")
    with dying_mid_change():
        new_files.run(spark, lake, run_no=1)
    new_files.run(spark, lake, run_no=2)
    assert_same_rows(processed(spark, lake), [("first.json", 1, 1, 1)])


def test_loads_csv_and_tsv_files_from_one_directory_into_same_table(spark, lake):
    raw_dir = f"{lake.raw}/users/2025-11-03"
    write_lines(
        f"{raw_dir}/a.csv",
        "user_id,signup_date",
        'U1,2024-01-01,"F\tR",30,web',
        "U2,2024-01-01,FR,0,web",
    )
    write_lines(
        f"{raw_dir}/b.csv", "\tuser_id\tsignup_date", "1\tU3\t2024-01-02\tJ,P\t40\tapp"
    )
    new_files.run(spark, lake, run_no=1, run_date=date(2025, 11, 4))
    write_lines(f"{raw_dir}/late.csv", "", "U4,2024-01-03,DE,50,web")
    new_files.run(spark, lake, run_no=2, run_date=date(2025, 11, 9))

    assert_same_rows(
        processed(spark, lake, USERS),
        [("a.csv", 1, 1, 1), ("b.csv", 1, 1, 0), ("late.csv", 2, 1, 0)],
    )
    assert_same_rows(
        read_all_days(spark, lake, USERS).select(
            "user_id", "signup_date", "country", "processed_time_day"
        ),
        [
            ("U1", date(2024, 1, 1), "F\tR", 4),
            ("U3", date(2024, 1, 2), "J,P", 4),
            ("U4", date(2024, 1, 3), "DE", 9),
        ],
    )
