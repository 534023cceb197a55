"""Approximate aggregations using mergeable sketches. Only bounded-size summaries are shuffled, regardless of skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_date, week_start

# 2**14 HyperLogLog registers take 8 KB and have a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The error of a frequent-items sketch with m counters is at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5


def daily_visitor_sketches(timed_clicks: DataFrame) -> DataFrame:
    """Return the exact click count and a HyperLogLog sketch of the user ids per day and action."""
    # The ids are hashed first because the sketch would ignore an empty string.
    visitor_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K).alias(
        "visitors"
    )
    return timed_clicks.groupBy(utc_date("ts").alias("day"), "action").agg(
        F.count("*").alias("click_count"), visitor_sketch
    )


def visitor_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into click counts and estimated visitors per action by day, by week and overall."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    exploded = daily_sketches.select(
        F.inline(F.array(*periods)), "action", "click_count", "visitors"
    )
    return exploded.groupBy("grain", "period_start", "action").agg(
        F.sum("click_count").alias("click_count"),
        F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("approx_users"),
    )


def sale_total_quantiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p50, p90 and p99 of sale totals per category and currency, within ``rank_error``."""
    quantiles = F.percentile_approx(
        "total", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return sales.groupBy("item_category", "currency").agg(
        F.count("*").alias("transaction_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def heavy_hitter_users(
    clicks: DataFrame, min_share: float = 0.02, max_error: float = 0.0025
) -> DataFrame:
    """Return every user with at least ``min_share`` of a landing date's clicks.

    Users up to twice ``max_error`` below that share may also be included.
    The error in ``approx_clicks`` is at most ``max_error`` times the day's click count.
    """
    threshold = min_share - max_error
    top_k = math.ceil(1 / (threshold - max_error))
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    daily_top_k = clicks.groupBy(utc_date("landed_at").alias("landing_date")).agg(
        F.count("*").alias("day_clicks"),
        F.call_function(
            "approx_top_k", F.col("user_id"), F.lit(top_k), F.lit(max_items_tracked)
        ).alias("leaders"),
    )
    top_users = daily_top_k.select(
        "landing_date",
        F.inline("leaders").alias("user_id", "approx_clicks"),
        "day_clicks",
    )
    return top_users.filter(F.col("approx_clicks") >= threshold * F.col("day_clicks"))
