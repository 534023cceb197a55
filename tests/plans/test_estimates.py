"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import get_test_data_dir, collect_rows, run_reference_sql
from tillhouse.analytics import sketches
from tillhouse.plans import revenue, traffic


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return get_test_data_dir("sf0.1") if request.param == "sample" else str(odd_folder)


def index_by_key(rows, num_key_columns):
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_visitor_estimates_are_within_five_percent_at_every_grain(spark, folder):
    exact = index_by_key(
        run_reference_sql(traffic.approx_visitor_rollup, folder, "exact_visitors"), 3
    )
    estimates = collect_rows(traffic.approx_visitor_rollup(spark, folder))
    assert len(estimates) == len(exact)
    for *period, click_count, approx_users in estimates:
        exact_clicks, exact_users = exact[tuple(period)]
        assert click_count == exact_clicks
        assert abs(approx_users - exact_users) <= max(2, 0.05 * exact_users)


def test_visitor_sketch_size_is_bounded_at_high_cardinality(spark):
    clicks_df = spark.range(500_000).selectExpr(
        "string(id) AS user_id", "timestamp_seconds(0) AS ts", "'click' AS action"
    )
    sketches_df = sketches.daily_visitor_sketches(clicks_df)
    sketch_bytes, approx_users = sketches_df.select(
        F.length("visitors"), F.hll_sketch_estimate("visitors")
    ).first()
    assert sketch_bytes < 20_000
    assert approx_users == pytest.approx(500_000, rel=0.05)


def test_quantiles_are_observed_totals_within_half_percent_rank_error(spark, folder):
    exact = index_by_key(
        run_reference_sql(revenue.approx_total_quantiles, folder, "sorted_totals"), 2
    )
    estimates = collect_rows(revenue.approx_total_quantiles(spark, folder))
    assert len(estimates) == len(exact)
    for category, currency, count, *quantiles in estimates:
        (totals,) = exact[category, currency]
        assert count == len(totals) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert estimate in totals
            assert bisect_left(totals, estimate) <= (probability + 0.005) * count + 1
            assert bisect_right(totals, estimate) >= (probability - 0.005) * count - 1


def test_heavy_hitters_include_all_above_two_percent_and_none_below_one(spark, folder):
    exact = index_by_key(
        run_reference_sql(traffic.approx_heavy_users, folder, "daily_user_clicks"), 2
    )
    estimates = index_by_key(collect_rows(traffic.approx_heavy_users(spark, folder)), 2)
    assert {
        key for key, (clicks, total) in exact.items() if clicks >= 0.02 * total
    } <= set(estimates)
    for key, (approx_clicks, day_clicks) in estimates.items():
        clicks, total = exact[key]
        assert day_clicks == total and clicks >= 0.01 * total
        assert abs(approx_clicks - clicks) <= 0.005 * total


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 50 = 0 THEN 'heavy' WHEN id % 110 = 1 THEN 'light' ELSE string(id) END AS user_id"
    clicks_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        user_id_expr, "timestamp_seconds(0) AS landed_at"
    )
    assert collect_rows(
        sketches.heavy_hitter_users(clicks_df).select("user_id", "approx_clicks")
    ) == [("heavy", pytest.approx(6_000, abs=1_500))]
