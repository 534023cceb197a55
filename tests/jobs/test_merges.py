"""Tests that merges are independent of upload order, idempotent and safe to retry after a crash."""

import math
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_landing_df,
    sale,
    user,
)
from tillhouse.datasets import TRANSACTIONS, USERS
from tillhouse.jobs import merges
from tillhouse.sources.processed import read_rejects

RUN_DATE = date(2025, 11, 10)
MONDAY = at(days=0)
TUESDAY = at(days=1)
FRIDAY = at(days=4)
UPLOADS = {
    "early": [
        user("moves", "FR", landed_at=MONDAY),
        user("stays", "DE", landed_at=TUESDAY),
    ],
    "late": [
        user("moves", "JP", landed_at=FRIDAY),
        user("stays", "XX", 0, FRIDAY),
        user("joins", landed_at=FRIDAY),
    ],
}
EXPECTED_MERGED_ROWS = [
    ("moves", "JP", FRIDAY, MONDAY),
    ("stays", "DE", TUESDAY, TUESDAY),
    ("joins", "FR", FRIDAY, FRIDAY),
]


def merge(spark, lake, *upload_names):
    for name in upload_names:
        merges.merge_users(make_landing_df(spark, USERS, UPLOADS[name]), lake, RUN_DATE)
    return merges.read_users(spark, lake).select(
        "user_id", "country", "landed_at", "first_landed_at"
    )


@pytest.mark.parametrize("order", [("early", "late", "late"), ("late", "early")])
def test_merge_is_idempotent_and_order_independent(spark, lake, order):
    assert_same_rows(merge(spark, lake, *order), EXPECTED_MERGED_ROWS)


def test_merge_rewrites_only_partitions_with_upserted_keys(spark, lake):
    merge(spark, lake, "early")
    files_before = list_data_files(lake.curated)
    merge(spark, lake, "late")
    assert [
        name.split("/")[1] for name in files_before & list_data_files(lake.curated)
    ] == ["filed_on=2025-11-04"]


def test_merge_can_be_retried_after_crash(spark, lake, dying_mid_swap):
    merge(spark, lake, "early")
    with dying_mid_swap():
        merge(spark, lake, "late")
    assert_same_rows(merge(spark, lake, "late"), EXPECTED_MERGED_ROWS)


def test_merge_updates_amounts_and_rejects_invalid_rows(spark, lake):
    updated_row = sale("T1", total=8.0, landed_at=FRIDAY)
    invalid_rows = [
        sale(None),
        sale("T2", total=-1.0, landed_at=FRIDAY),
        sale("T2", total=math.nan, landed_at=FRIDAY),
    ]
    for upload in ([sale("T1"), sale("T2")], [updated_row, *invalid_rows]):
        merges.merge_transactions(
            make_landing_df(spark, TRANSACTIONS, upload), lake, RUN_DATE
        )

    assert_same_rows(merges.read_transactions(spark, lake), [updated_row, sale("T2")])
    rejected_df = read_rejects(spark, lake, merges.CURRENT_TRANSACTIONS).select(
        *TRANSACTIONS.columns
    )
    assert_same_rows(rejected_df, [row[:-1] for row in invalid_rows])
