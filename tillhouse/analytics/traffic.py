"""Traffic analytics: hourly activity, active users, click bursts and ingestion lag."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import CLICKS
from tillhouse.functions.aggregates import sum_if
from tillhouse.functions.times import floor_div, parse_instant, utc_date, utc_hour
from tillhouse.operators.columns import with_column_evaluated_once
from tillhouse.operators.lookahead import with_forward_sums
from tillhouse.operators.running import exact_percentile, compute_value_ranks
from tillhouse.runtime import checkpoint_rows

_ACTIVE_WINDOW_DAYS = {"daily_users": 1, "users_7d": 7, "users_28d": 28}


def sort_by_recency(clicks: DataFrame) -> DataFrame:
    """Sort clicks by descending timestamp, with nulls last.

    Spark range-partitions the sort. Breaking ties by input partition id avoids skew when many clicks share a timestamp.
    """
    return clicks.select(*CLICKS.columns).orderBy(F.desc("ts"), F.spark_partition_id())


def activity_by_hour(clicks: DataFrame) -> DataFrame:
    """Count clicks per UTC hour of day across all dates, busiest first. Null timestamps are grouped under a null hour."""
    hourly_counts = clicks.groupBy(utc_hour("ts").alias("activity_hour")).agg(
        F.count("*").alias("event_count")
    )
    return hourly_counts.orderBy(F.desc("event_count"))


def active_users(timed_clicks: DataFrame) -> DataFrame:
    """Return exact counts of daily, trailing 7-day and 28-day active users, and new users, for each date with clicks.

    On each date, a user is counted once, through their latest visit on or before it. Visits are therefore
    pre-aggregated by how many days they remain the latest, and only that small aggregate is exploded across dates.
    """
    max_window_days = max(_ACTIVE_WINDOW_DAYS.values())
    user_days = timed_clicks.select("user_id", utc_date("ts").alias("day")).distinct()
    user_window = Window.partitionBy("user_id").orderBy("day")
    visit_intervals = user_days.select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window_days)
        ).alias("latest_for"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )
    exploded = (
        visit_intervals.groupBy(*visit_intervals.columns)
        .count()
        .withColumn("age", F.explode(F.expr("sequence(0, latest_for - 1)")))
    )
    metric_conditions = {
        name: F.col("age") < window_days
        for name, window_days in _ACTIVE_WINDOW_DAYS.items()
    }
    metric_conditions["new_users"] = metric_conditions["daily_users"] & F.col(
        "is_first"
    )
    daily_counts = exploded.groupBy(
        F.date_add("day", "age").alias("activity_date")
    ).agg(
        *(
            sum_if(condition, "count").alias(name)
            for name, condition in metric_conditions.items()
        )
    )
    return daily_counts.filter(F.col("daily_users") > 0)


def detect_bursts(
    unparsed_clicks: DataFrame,
    window_duration: timedelta = timedelta(seconds=60),
    suspect_threshold: int = 10,
) -> DataFrame:
    """Return each user's peak click count in a sliding window, and the start of the earliest window with that count.

    Expects valid clicks with ``ts`` still a string. Redelivered clicks are deduplicated on all schema columns.
    """
    deduplicated = unparsed_clicks.select(*CLICKS.columns).distinct()
    timed_clicks = with_column_evaluated_once(
        deduplicated, "ts", parse_instant(F.col("ts"))
    ).dropna(subset="ts")
    timestamp_counts = timed_clicks.groupBy("user_id", "ts").agg(
        F.count("*").alias("clicks")
    )
    window_counts = with_forward_sums(
        checkpoint_rows(timestamp_counts),
        "user_id",
        "ts",
        window_duration,
        burst="clicks",
    )
    peak = F.min(F.struct((-F.col("burst")).alias("negated"), "ts"))
    user_peaks = window_counts.groupBy("user_id").agg(
        F.sum("clicks").alias("click_count"),
        (-peak["negated"]).alias("peak_clicks"),
        peak["ts"].alias("peak_start"),
    )
    return user_peaks.withColumn("suspect", F.col("peak_clicks") >= suspect_threshold)


def arrival_lag(timed_clicks: DataFrame) -> DataFrame:
    """Return exact ingestion lag percentiles (seconds) and counts of earlier-day and future clicks per landing date."""
    lags = timed_clicks.select(
        utc_date("landed_at").alias("landing_date"),
        floor_div(F.unix_micros("landed_at") - F.unix_micros("ts"), 1_000_000).alias(
            "lag"
        ),
        (utc_date("ts") < utc_date("landed_at")).alias("is_earlier"),
    )
    ranks = compute_value_ranks(
        lags, ["landing_date"], "lag", earlier=F.col("is_earlier")
    )
    return ranks.groupBy("landing_date").agg(
        F.sum("copies").alias("click_count"),
        exact_percentile("lag", 50).alias("lag_p50"),
        exact_percentile("lag", 99).alias("lag_p99"),
        F.max("lag").alias("lag_max"),
        F.sum("earlier").alias("earlier_day_clicks"),
        sum_if(F.col("lag") < 0, "copies").alias("future_clicks"),
    )
