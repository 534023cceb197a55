"""Tests that each click is stored exactly once across all ingestion paths. The malformed lines are synthetic."""

import json
import os
from datetime import timezone

import pytest

from tests.support import (
    START,
    add_landing_file,
    make_arrow_table,
    assert_same_rows,
    at,
    click,
    list_data_files,
    delete_last_commit,
    to_iso,
    collect_rows,
    write_lines,
)
from tillhouse.datasets import CLICKS
from tillhouse.jobs import backfill, compaction, new_files, quarantine
from tillhouse.pace import CATCH_UP
from tillhouse.sinks import catalog
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming.index import STREAM_JOBS

RUN_DAY = at(days=1).date()
NEXT_RUN_DAY = at(days=2).date()


def make_click_line(event_id, time_key="ts"):
    return json.dumps({"event_id": event_id, "user_id": "U1", time_key: to_iso(START)})


def write_raw_file(lake, file_name, *lines, landed_at=START):
    path = f"{lake.raw}/{START:%Y/%m/%d}/00/{file_name}"
    write_lines(path, *lines)
    os.utime(path, (landed_at.replace(tzinfo=timezone.utc).timestamp(),) * 2)


@pytest.fixture
def events(spark, lake):
    """Register the tables while still empty and return a function that queries the sorted click event IDs."""
    catalog.declare_tables(spark, lake)
    return lambda: sorted(
        row[0]
        for row in collect_rows(spark.table(catalog.qualified_table_name(lake, CLICKS)))
    )


@pytest.fixture
def stream(spark, lake, tmp_path):
    def ingest_clicks(*clicks):
        add_landing_file(
            tmp_path,
            CLICKS.landing_table,
            make_arrow_table(clicks, CLICKS.landed_schema),
        )
        STREAM_JOBS["validation"].run(LandingZone(spark, str(tmp_path), CATCH_UP), lake)

    return ingest_clicks


def test_batch_replay_after_compaction_creates_no_duplicates(
    spark, lake, stream, events
):
    stream(click("a"))
    stream(click("b"))
    assert events() == ["a", "b"]
    assert collect_rows(compaction.compact_dataset(spark, lake, CLICKS)) == [
        (RUN_DAY, 2, 1)
    ]
    delete_last_commit(lake.checkpoint_path("clickstream_live"))
    stream(click("c"))
    assert events() == ["a", "b", "c"]


def test_backfill_and_stream_from_same_source_create_no_duplicates(
    spark, lake, tmp_path, stream, events
):
    stream(click("a"))
    add_landing_file(
        tmp_path,
        CLICKS.landing_table,
        make_arrow_table([click("b")], CLICKS.landed_schema),
    )
    backfill.run(spark, {CLICKS: LandingZone(spark, str(tmp_path)).raw(CLICKS)}, lake)
    stream(click("c", landed_at=at(days=1)))
    assert events() == ["a", "b", "c"]


def test_quarantine_replay_recovers_newly_valid_lines_despite_crash(
    spark, lake, events, dying_mid_change
):
    write_raw_file(
        lake,
        "a.json",
        make_click_line("fine"),
        *[make_click_line("twice", "timestamp")] * 2,
        "junk",
    )
    write_raw_file(
        lake, "b.json", make_click_line("only", "timestamp"), landed_at=at(days=1)
    )
    new_files.run(spark, lake, run_no=1)
    quarantine.replay(spark, lake, (NEXT_RUN_DAY, NEXT_RUN_DAY))
    assert events() == ["fine", "only"]

    with dying_mid_change():
        quarantine.replay(spark, lake)
    quarantine.replay(spark, lake)
    files_before = list_data_files(lake.processed)
    quarantine.replay(spark, lake)
    assert list_data_files(lake.processed) == files_before
    assert events() == ["fine", "only", "twice", "twice"]
    assert_same_rows(
        quarantine.summarize_replays(spark, lake),
        [(RUN_DAY, 1, 3, 2, 1, 1), (NEXT_RUN_DAY, 0, 1, 1, 0, 1)],
    )
