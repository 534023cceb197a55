"""Plans for clickstream analytics: traffic volume, timing and user journeys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import journeys, shards, sketches, traffic
from tillhouse.jobs import curated
from tillhouse.lake import Lake
from tillhouse.models import forecast
from tillhouse.plans.defaults import FORECAST_CUTOFF
from tillhouse.sources.landing import LandingZone


def recent_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid clicks, newest first.

    Used by support staff and engineers to inspect recent site activity.
    """
    return traffic.sort_by_recency(LandingZone(spark, data_dir).clicks())


def peak_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks by hour of day, busiest first.

    Useful for planning capacity and choosing low-traffic maintenance windows. Hours are in UTC.
    """
    return traffic.activity_by_hour(LandingZone(spark, data_dir).clicks())


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, rolling 7-day and rolling 28-day active users, and of new users.

    Daily counts cannot be summed over longer periods because returning users would be double-counted.
    """
    return traffic.active_users(LandingZone(spark, data_dir).timed_clicks())


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's peak click count in a one-minute window to detect bots and shared accounts.

    Ten or more clicks are flagged as suspicious. Clicks are deduplicated first, so retries cause no false positives.
    """
    return traffic.detect_bursts(LandingZone(spark, data_dir).clicks_as_sent())


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from click event time to landing time, which indicates when daily reports are complete.

    A negative lag indicates clock skew: the sender's clock is running ahead.
    """
    return traffic.arrival_lag(LandingZone(spark, data_dir).timed_clicks())


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks using a 30-minute inactivity gap.

    Entry pages, time on site and conversion are measured per session rather than per click.
    """
    return journeys.sessions(LandingZone(spark, data_dir).timed_clicks())


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per day at each step of the view, add-to-cart and purchase funnel.

    The largest drop-off between steps shows where the shop loses the most visitors.
    """
    return journeys.funnel(LandingZone(spark, data_dir).timed_clicks())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-page transitions and exits for each page.

    A high exit rate identifies pages where users tend to leave the site.
    """
    return journeys.page_transitions(LandingZone(spark, data_dir).timed_clicks())


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, for each page, the probability that a visitor on that page eventually makes a purchase.

    The probability accounts for all subsequent transitions, not just the next click.
    """
    return journeys.purchase_probability(LandingZone(spark, data_dir).timed_clicks())


def approx_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily visitor sketches and use them to estimate distinct visitors per action by day, week and overall.

    Unlike distinct counts, sketches are mergeable, so longer periods do not require rescanning the clicks.
    """
    daily_sketches = curated.publish_visitor_sketches(
        LandingZone(spark, data_dir).timed_clicks(), Lake.scratch(spark)
    )
    return sketches.visitor_rollup(daily_sketches)


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: user IDs that account for at least 2% of a day's clicks.

    These are the stream's hot keys, which skew joins and overload individual shards.
    """
    return sketches.heavy_hitter_users(LandingZone(spark, data_dir).clicks())


def stream_shard_load(
    spark: SparkSession, data_dir: str, shard_count: int = 4
) -> DataFrame:
    """Report how evenly stream records, keyed by user, would be distributed across ``shard_count`` shards.

    Run before adding shards to check whether they would reduce the load on the busiest shard.
    """
    return shards.shard_load(LandingZone(spark, data_dir).stream_records(), shard_count)


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly click counts per action for the week starting at the cutoff.

    Use the forecast to provision capacity for upcoming peaks.
    """
    return forecast.forecast_next_week(
        LandingZone(spark, data_dir).timed_clicks(), cutoff
    )
