"""Tests for the curated tables used by dashboards."""

from datetime import date

from tests.support import (
    assert_same_rows,
    at,
    click,
    list_data_files,
    make_landing_df,
    collect_rows,
    sale,
    user,
)
from tillhouse.datasets import TRANSACTIONS
from tillhouse.jobs import curated, sales_mart
from tillhouse.operators.validation import to_processed_rows

MONDAY = date(2025, 11, 3)
TUESDAY = date(2025, 11, 4)


def test_refresh_rewrites_only_affected_partitions_and_counts_distinct_buyers(
    spark, lake
):
    def refresh(*rows):
        sales_mart.refresh(
            to_processed_rows(make_landing_df(spark, TRANSACTIONS, rows), TRANSACTIONS),
            lake,
        )

    refresh(sale("T1"), sale("T2", created_at=at(days=1)))
    files_before = list_data_files(lake.curated)
    for _ in range(2):
        refresh(
            sale("T3", total=5.0, landed_at=at(days=5)),
            sale("T4", "U2", landed_at=at(days=5)),
        )

    expected = [
        (MONDAY, "books", "USD", 3, 3, 25.0, 2),
        (TUESDAY, "books", "USD", 1, 1, 10.0, 1),
    ]
    assert_same_rows(sales_mart.read(spark, lake), expected)
    assert [
        name.split("/")[1] for name in files_before & list_data_files(lake.curated)
    ] == ["sale_date=2025-11-04"]


def test_overlapping_refreshes_in_any_order_match_full_build(spark, lake):
    rows = [sale(f"T{day}", total=2.0**day, landed_at=at(days=day)) for day in range(3)]
    for batch in (rows, rows[2:], rows[:1], rows[:2]):
        sales_mart.refresh(
            to_processed_rows(
                make_landing_df(spark, TRANSACTIONS, batch), TRANSACTIONS
            ),
            lake,
        )
        assert collect_rows(sales_mart.read(spark, lake)) == [
            (MONDAY, "books", "USD", 3, 3, 7.0, 1)
        ]
