"""Tests that validation classifies every raw row as either valid or rejected."""

import math

import pytest

from tests.support import (
    START,
    assert_same_rows,
    frame,
    make_landing_df,
    collect_rows,
    user,
)
from tillhouse.datasets import CLICKS, DATASETS, TRANSACTIONS, USERS
from tillhouse.operators import validation
from tillhouse.sources.landing import LandingZone


def test_tolerance_is_inclusive_and_relative_to_total(spark):
    cases = [
        ((95.0, 1, 100.0), None),
        ((105.0, 1, 100.0), None),
        ((94.0, 1, 100.0), "total"),
        ((100.0, 1, 95.0), "total"),
        ((1.0, 1, -1.0), "total"),
        ((1.0, 1, None), "total"),
        ((math.inf, 1, math.inf), "total"),
        ((math.nan, 1, 1.0), "total"),
        ((1.0, 1, math.nan), None),
        ((1.0, None, 1.0), "quantity"),
        ((None, 0, 1.0), "price"),
    ]
    amounts_df = frame(
        spark,
        [amounts for amounts, _ in cases],
        "price double, quantity int, total double",
    )
    result = amounts_df.select(
        validation.is_valid(TRANSACTIONS), validation.first_failed_rule(TRANSACTIONS)
    )
    assert collect_rows(result) == [(rule is None, rule) for _, rule in cases]


def test_valid_rows_keep_duplicates_and_rejects_are_deduplicated_with_counts(spark):
    valid_user = user("U1")
    null_age_user = user("U2", age=None)
    raw_df = make_landing_df(
        spark, USERS, [valid_user, valid_user, null_age_user, null_age_user]
    )
    assert collect_rows(validation.filter_valid_rows(raw_df, USERS)) == [
        valid_user,
        valid_user,
    ]
    assert collect_rows(validation.build_rejects(raw_df, USERS)) == [
        (*null_age_user[:-1], 2)
    ]


def test_unparseable_timestamp_is_valid_if_it_meets_minimum_length(spark):
    raw_df = make_landing_df(
        spark,
        CLICKS,
        [
            ("", "", None, None, "é" * 20, START),
            ("E1", "U1", None, None, "é" * 19, START),
        ],
    )
    assert collect_rows(validation.to_processed_rows(raw_df, CLICKS)) == [
        ("", "", None, None, None, START)
    ]
    assert validation.to_timestamped_rows(raw_df, CLICKS).isEmpty()


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_rejects_equal_set_difference_of_raw_and_valid_rows(spark, odd_folder, dataset):
    raw_df = LandingZone(spark, str(odd_folder)).raw(dataset).drop("landed_at")
    assert_same_rows(
        validation.build_rejects(raw_df, dataset).drop("copies"),
        raw_df.subtract(validation.filter_valid_rows(raw_df, dataset)),
    )
