"""Tests that late events update stored results or go to a side output, and are never silently dropped."""

from datetime import timezone

import pyarrow.parquet as pq
import pytest

from tests.support import (
    add_landing_file,
    make_arrow_table,
    assert_same_rows,
    at,
    click,
    list_data_files,
    delete_last_commit,
    to_iso,
    sale,
    user,
)
from tillhouse.datasets import (
    ADD_TO_CART,
    CLICKS,
    PURCHASE,
    STREAM_RECORDS_SCHEMA,
    TRANSACTIONS,
    USERS,
)
from tillhouse.pace import CATCH_UP
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.processed import read_day
from tillhouse.streaming import (
    abandoned_carts,
    country_revenue,
    page_windows,
    validation,
)
from tillhouse.streaming.index import STREAM_JOBS


@pytest.fixture
def feed(spark, lake, tmp_path):
    """Return a helper that appends landing rows, runs a job on all available data and reads its output."""

    def run_job(name, clicks=(), sales=(), records=(), users=()):
        add_landing_file(
            tmp_path, USERS.landing_table, make_arrow_table(users, USERS.landed_schema)
        )
        add_landing_file(
            tmp_path,
            CLICKS.landing_table,
            make_arrow_table(clicks, CLICKS.landed_schema),
        )
        add_landing_file(
            tmp_path,
            TRANSACTIONS.landing_table,
            make_arrow_table(sales, TRANSACTIONS.landed_schema),
        )
        add_landing_file(
            tmp_path, "stream_records", make_arrow_table(records, STREAM_RECORDS_SCHEMA)
        )
        STREAM_JOBS[name].run(LandingZone(spark, str(tmp_path), CATCH_UP), lake)
        return STREAM_JOBS[name].read(spark, lake)

    return run_job


def make_stream_record(minute, key=1):
    return (
        minute,
        str(key),
        f'{{"event_id": "E1", "user_id": {key}, "timestamp": "{to_iso(at(minute))}"}}',
        at(days=9),
    )


@pytest.mark.parametrize(
    "name", ["key-state", "sessions", "purchase-match", "abandoned-carts"]
)
def test_rows_written_scale_with_batch_size_not_table_size(lake, feed, name):
    def process_batch(user_count, minute, action):
        clicks = [
            click("E1", str(key), action, at(minute)) for key in range(user_count)
        ]
        feed(
            name,
            clicks,
            records=[make_stream_record(minute, key) for key in range(user_count)],
        )

    process_batch(3000, 5, PURCHASE)
    existing_files = list_data_files(lake.curated)
    process_batch(100, 1, ADD_TO_CART if name == "abandoned-carts" else PURCHASE)
    new_files = list_data_files(lake.curated) - existing_files
    assert (
        100
        <= sum(
            pq.read_metadata(f"{lake.curated}/{file}").num_rows for file in new_files
        )
        <= 200
    )


def test_late_purchase_clears_abandoned_cart_across_midnight(spark, lake, feed):
    cart_events = [
        click("E1", action=ADD_TO_CART, ts=at(minute)) for minute in (-11, -10, 20)
    ]
    assert feed("abandoned-carts", cart_events).count() == 3
    abandoned = feed("abandoned-carts", [click("E2", action=PURCHASE, ts=at(20))])
    assert_same_rows(abandoned, [("U1", at(-11), at(19)), ("U1", at(20), at(50))])
    overdue = abandoned_carts.read(spark, lake, now=at(30).replace(tzinfo=timezone.utc))
    assert_same_rows(overdue, [("U1", at(-11), at(19))])


def test_purchase_is_unmatched_until_transactions_arrive(feed):
    assert_same_rows(
        feed("purchase-match", [click("E1", action=PURCHASE)]), [("U1", at(0), 0, 0.0)]
    )
    times = [at(microseconds=-1), at(0), at(15), at(15, microseconds=1)]
    assert_same_rows(
        feed("purchase-match", sales=[sale("T1", created_at=t) for t in times]),
        [("U1", at(0), 2, 20.0)],
    )


def test_late_click_merges_sessions_across_days(feed):
    assert (
        feed(
            "sessions", records=[make_stream_record(-20), make_stream_record(40)]
        ).count()
        == 2
    )
    assert_same_rows(
        feed("sessions", records=[make_stream_record(10)]), [("1", at(-20), at(40), 3)]
    )


def test_replayed_sale_counts_once_after_buyer_changes_country(lake, feed):
    feed("country-revenue", sales=[sale("T1")], users=[user("U1", "FR")])
    delete_last_commit(lake.checkpoint_path(country_revenue.TABLE))
    totals = feed(
        "country-revenue",
        sales=[sale("T2", total=5.0)],
        users=[user("U1", "JP", landed_at=at(1))],
    )
    assert_same_rows(totals.select("country", "revenue"), [("FR", 10.0), ("JP", 5.0)])


def test_click_beyond_allowed_lateness_goes_only_to_side_output(spark, lake, feed):
    clicks = [
        click("punctual", landed_at=at(10)),
        click("late", landed_at=at(10, microseconds=1)),
    ]
    assert_same_rows(
        feed("page-windows", clicks), [(at(-30), "/home", 1), (at(0), "/home", 1)]
    )
    assert_same_rows(
        page_windows.read_late_clicks(spark, lake).select("event_id"), [("late",)]
    )


def test_validation_records_counts_per_batch(spark, lake, feed):
    feed("validation", [click("E1"), click(None), click(None)])
    assert_same_rows(feed("validation", [click(None)]), [(at().date(), 1, 1, 3)])
    assert_same_rows(validation.read_batch_counts(spark, lake), [(0, 1, 2), (1, 0, 1)])


def test_streamed_clicks_are_readable_by_run_date(spark, lake, feed):
    feed("validation", [click("first"), click("next day", landed_at=at(days=1))])
    feed("validation", [click("second")])
    daily_clicks = read_day(spark, lake, CLICKS, at(days=1).date())
    assert_same_rows(daily_clicks.select("event_id"), [("first",), ("second",)])
