"""Boundary tests for the analytics reports, with hand-computed expected results."""

from datetime import date

from tests.support import assert_same_rows, at, frame, make_landing_df, sale, user
from tillhouse.analytics import customers, journeys, shards
from tillhouse.datasets import (
    ADD_TO_CART,
    PAGE_VIEW,
    PURCHASE,
    STREAM_RECORDS_SCHEMA,
    TRANSACTIONS,
)
from tillhouse.operators.validation import to_processed_rows

MONDAY = date(2025, 11, 3)


def make_sales_df(spark, rows):
    return to_processed_rows(make_landing_df(spark, TRANSACTIONS, rows), TRANSACTIONS)


def test_funnel_requires_strictly_ordered_steps_on_same_day(spark):
    minutes_by_user = {
        "buyer": (1, 2, 3),
        "cart at once": (1, 1, 3),
        "paid at once": (1, 2, 2),
        "overnight": (1, 2, 1440),
    }
    steps = (PAGE_VIEW, ADD_TO_CART, PURCHASE)
    rows = [
        (user_id, step, at(minute))
        for user_id, minutes in minutes_by_user.items()
        for step, minute in zip(steps, minutes)
    ]
    funnel_df = journeys.funnel(
        frame(spark, rows * 2, "user_id string, action string, ts timestamp")
    )
    assert_same_rows(funnel_df, [(MONDAY, 4, 4, 3, 1), (date(2025, 11, 4), 1, 0, 0, 0)])


def test_last_click_attribution_uses_inclusive_one_day_lookback(spark):
    rows = [
        ("edge", "/home?a", at(days=-1)),
        ("stale", "/home", at(days=-1, microseconds=-1)),
    ]
    rows += [("tied", page, at()) for page in ("/search", "/product", "/cart")] + [
        ("tied", "/a", at(microseconds=1))
    ]
    sales_df = make_sales_df(
        spark,
        [
            sale("T1", "edge", 1.0),
            sale("T2", "stale", 2.0),
            sale("T3", "tied"),
            sale("T4", None),
        ],
    )
    attribution_df = journeys.last_click_attribution(
        sales_df, frame(spark, rows, "user_id string, page string, ts timestamp")
    )
    assert_same_rows(
        attribution_df,
        [
            ("/home", "USD", 1, 1.0),
            ("/product", "USD", 1, 10.0),
            (None, "USD", 2, 12.0),
        ],
    )


def test_rfm_scores_count_only_strictly_lower_ranked_customers(spark):
    purchases = [
        ("a", 1.0, -9),
        ("b", 1.0, -9),
        ("c", 2.0, -9),
        ("d", 3.0, 0),
        ("e", 2.0, 1),
        ("e", 2.0, -30),
    ]
    sales_df = make_sales_df(
        spark,
        [sale("T", user_id, total, at(days=day)) for user_id, total, day in purchases],
    )
    expected = [
        ("a", 9, 1, 1.0, 1, 1, 1),
        ("b", 9, 1, 1.0, 1, 1, 1),
        ("c", 9, 1, 2.0, 1, 1, 3),
    ]
    expected += [("d", 0, 1, 3.0, 4, 1, 4), ("e", -1, 2, 4.0, 5, 5, 5)]
    assert_same_rows(customers.rfm_scores(sales_df, MONDAY), expected)


def test_cohort_starts_on_monday_of_earliest_valid_signup_week(spark):
    signups = [
        ("a", "2025-11-09"),
        ("a", "2025-11-10"),
        ("idle", "2025-11-03"),
        ("undated", "2025-02-30"),
    ]
    timestamps = [at(microseconds=-1), at(), at(days=7, microseconds=-1), at(days=14)]
    clicks_df = frame(
        spark,
        [(user_id, ts) for user_id in ("a", "undated") for ts in timestamps],
        "user_id string, ts timestamp",
    )
    cohorts_df = customers.cohort_retention(
        frame(spark, signups, "user_id string, signup_date string"), clicks_df
    )
    assert_same_rows(cohorts_df, [(MONDAY, 0, 1, 2, 0.5), (MONDAY, 2, 1, 2, 0.5)])


def test_shard_load_includes_empty_shards(spark):
    load_df = shards.shard_load(
        frame(spark, [(1, "a", "é", at())], STREAM_RECORDS_SCHEMA), 2
    )
    assert_same_rows(load_df, [(0, 1, 2, 1, 1.0, 1), (1, 0, 0, 0, 0.0, 0)])
