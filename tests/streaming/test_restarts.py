"""Tests that streaming output is independent of batch boundaries, arrival order and failures."""

from pathlib import Path

import pytest

from tests.odd_tables import odd_tables
from tests.support import (
    STRESS_CONF,
    add_landing_file,
    assert_matches_sql,
    delete_last_commit,
    get_selected_params,
    create_session_with_conf,
    run_concurrently,
)
from tillhouse.datasets import CLICKS, TRANSACTIONS, USERS
from tillhouse.lake import Lake
from tillhouse.pace import TriggerConfig
from tillhouse.plans import streams
from tillhouse.plans.expected import load_expected_sql
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming.index import STREAM_JOBS

ONE_FILE_PER_BATCH = TriggerConfig(max_bytes=1, drain=True)
# Row ranges (in percent) of each streamed table to write before each of the three runs, one file per range.
ARRIVAL_RANGES = [[(0, 40)], [(40, 70), (70, 70), (70, 99)], [(99, 100)]]
SINGLE_RUN_PLANS = {
    "delivery": streams.click_stream_landing,
    "validation": streams.stream_validate_split,
    "deduplication": streams.stream_redelivery_dedup,
    "hourly-activity": streams.stream_hourly_activity,
    "page-windows": streams.stream_page_windows_with_late,
    "key-state": streams.stream_user_state,
    "sessions": streams.stream_sessions,
    "country-revenue": streams.stream_country_revenue,
    "purchase-match": streams.stream_purchase_match,
    "abandoned-carts": streams.stream_abandoned_carts,
}


def write_landing_files(folder, row_ranges):
    for table in (CLICKS.landing_table, TRANSACTIONS.landing_table, "stream_records"):
        rows = odd_tables()[table]
        for start_pct, end_pct in row_ranges:
            add_landing_file(
                folder,
                table,
                rows[len(rows) * start_pct // 100 : len(rows) * end_pct // 100],
            )


@pytest.fixture(scope="module")
def stored(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("arriving")

    def run_with_restarts(name):
        session = create_session_with_conf(spark, STRESS_CONF)
        lake = Lake.scratch(spark)
        job = STREAM_JOBS[name]
        add_landing_file(
            root / name, USERS.landing_table, odd_tables()[USERS.landing_table]
        )
        for row_ranges in ARRIVAL_RANGES:
            for checkpoint in Path(lake.checkpoint_path("")).glob("*"):
                delete_last_commit(checkpoint)
            write_landing_files(root / name, row_ranges)
            job.run(LandingZone(session, str(root / name), ONE_FILE_PER_BATCH), lake)
        return job.read(session, lake).drop("arrived_at").toArrow()

    return run_concurrently(
        spark, run_with_restarts, get_selected_params(request, "name")
    )


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_out_of_order_and_replayed_batches_match_single_run_result(
    stored, odd_folder, name
):
    assert_matches_sql(
        stored[name].result(), load_expected_sql(SINGLE_RUN_PLANS[name]), odd_folder
    )
