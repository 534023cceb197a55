"""Publish the curated zone's full-refresh tables. Each run overwrites the previous output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, revenue, sketches, traffic
from tillhouse.datasets import CLICKS, TRANSACTIONS, USERS
from tillhouse.lake import Lake
from tillhouse.operators.validation import filter_sales
from tillhouse.operators.versions import build_profile_history
from tillhouse.runtime import run_in_parallel
from tillhouse.sinks.folders import publish
from tillhouse.sources.processed import read_all_days


def publish_dashboards(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """Publish activity by hour and revenue by country from the processed zone; return the stored tables by name."""
    sales_df = filter_sales(read_all_days(spark, lake, TRANSACTIONS))
    marts = {
        "peak_hour_activity": traffic.activity_by_hour(
            read_all_days(spark, lake, CLICKS)
        ),
        "revenue_by_country": revenue.by_country(
            sales_df, read_all_days(spark, lake, USERS)
        ),
    }
    return dict(
        zip(
            marts,
            run_in_parallel(
                spark, lambda name: publish(marts[name], lake.curated_path(name)), marts
            ),
        )
    )


def publish_customers(
    users_df: DataFrame, sales_df: DataFrame, clicks_df: DataFrame, lake: Lake
) -> DataFrame:
    """Publish one row per user with profile attributes and browsing and spending metrics."""
    return publish(
        customers.summarize_customers(users_df, sales_df, clicks_df),
        lake.curated_path("customer_summary"),
    )


def publish_user_history(users_df: DataFrame, lake: Lake) -> DataFrame:
    """Publish every version of each user profile with its validity period (SCD Type 2)."""
    return publish(build_profile_history(users_df), lake.curated_path("user_history"))


def publish_visitor_sketches(timestamped_clicks_df: DataFrame, lake: Lake) -> DataFrame:
    """Publish a sketch of a few kilobytes per day and action, for estimating distinct visitors over any period."""
    return publish(
        sketches.daily_visitor_sketches(timestamped_clicks_df),
        lake.curated_path("visitor_sketches"),
    )
