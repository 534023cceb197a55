"""Tests for reading raw zone files from disk. Malformed lines are synthetic."""

from datetime import date

import pytest

from tests.odd_tables import odd_tables
from tests.support import (
    add_landing_file,
    make_arrow_table,
    assert_same_rows,
    at,
    collect_rows,
    create_session_with_conf,
    write_lines,
)
from tillhouse.datasets import (
    CLICKS,
    DATASETS,
    STREAM_RECORDS_SCHEMA,
    TRANSACTIONS,
    USERS,
)
from tillhouse.functions.csv_fields import TAB_EXPORT
from tillhouse.pace import CATCH_UP
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.raw_files import read_numbered_lines, read_records
from tillhouse.sources.raw_zone import read_raw_zone
from tillhouse.streaming.index import STREAM_JOBS

DAY = date(2025, 11, 3)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_raw_files_and_lines_table_yield_same_records(spark, lake, odd_folder, dataset):
    lines = sorted(collect_rows(odd_tables()[dataset.lines_table]))
    for path in {line[0] for line in lines}:
        write_lines(
            f"{lake.raw}/{path}",
            *(text for file_path, _, text, _ in lines if file_path == path),
        )
    expected_df = LandingZone(spark, str(odd_folder)).parsed_files([dataset])[dataset]
    assert_same_rows(
        read_raw_zone(spark, lake.raw)[dataset].drop("file_path"),
        expected_df.drop("file_path"),
    )


def test_blank_first_line_is_treated_as_header(spark, tmp_path):
    write_lines(tmp_path / "upload.csv", "", "U1", "U2")
    assert_same_rows(
        read_records(spark, str(tmp_path), USERS).select("user_id"), [("U1",), ("U2",)]
    )


def test_reads_all_deliveries_for_requested_day_only(spark, lake, tmp_path):
    records = []
    for offset, day in enumerate(("03", "04")):
        write_lines(
            f"{lake.raw}/users/2025-11-{day}/upload.csv", "header", f"user {day}"
        )
        write_lines(
            f"{lake.raw}/2025/11/{day}/00/a.json", f'{{"event_id": "night {day}"}}'
        )
        write_lines(
            f"{lake.raw}/2025/11/{day}/12/a.json",
            f'{{"event_id": "noon {day}"}}\r',
            "\r",
        )
        write_lines(
            f"{lake.raw}/clickstream/2025-11-{day}/part",
            f'{{"event_id": "glued {day}"}}' * 2,
        )
        records.append(
            (offset, "1", f'{{"event_id": "landed {day}"}}', at(days=offset))
        )
    add_landing_file(
        tmp_path, "stream_records", make_arrow_table(records, STREAM_RECORDS_SCHEMA)
    )
    STREAM_JOBS["delivery"].run(LandingZone(spark, str(tmp_path), CATCH_UP), lake)

    raw_dfs = read_raw_zone(spark, lake.raw, DAY)
    assert_same_rows(raw_dfs[USERS].select("user_id"), [("user 03",)])
    assert_same_rows(
        raw_dfs[CLICKS].select("event_id"),
        zip(["night 03", "noon 03", "glued 03", "glued 03", "landed 03"]),
    )
    assert raw_dfs[TRANSACTIONS].isEmpty()
    assert read_raw_zone(spark, lake.raw)[CLICKS].count() == 10


def test_day_without_files_raises_file_not_found(spark, lake):
    write_lines(f"{lake.raw}/users/2025-11-04/upload.csv", "header", "U1")
    with pytest.raises(FileNotFoundError, match="2025-11-03"):
        read_raw_zone(spark, lake.raw, DAY)


def test_csv_reader_supports_separator_and_index_column_options(spark, tmp_path):
    write_lines(
        tmp_path / "export.csv",
        "\tuser_id\tsignup_date",
        "1\tU1\t2024-01-01\tFR\t30\tweb",
    )
    records_df = read_records(spark, str(tmp_path), USERS, TAB_EXPORT).drop("file_path")
    assert collect_rows(records_df) == [("U1", "2024-01-01", "FR", 30, "web")]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = ["" if line_no % 7 == 0 else f"line {line_no}" for line_no in range(1, 301)]
    for name in ("a", "b"):
        write_lines(tmp_path / name, *lines)
    small_split_session = create_session_with_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "500"}
    )
    lines_df = read_numbered_lines(small_split_session, str(tmp_path))
    assert_same_rows(
        lines_df.select("line_no", "line_text"), 2 * list(enumerate(lines, 1))
    )
