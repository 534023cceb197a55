"""Clickstream sessionisation without sorting individual clicks.

A user's clicks in a time bucket as wide as the session gap always share a session, so they are pre-aggregated to
one span per user and bucket. Even the most active user then has at most one span per bucket to merge.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import add_duration, time_bucket_index
from tillhouse.functions.values import null_as_false

SESSION_GAP = timedelta(minutes=30)


def build_click_spans(
    clicks: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Compute ``session_start``, ``session_end``, ``click_count`` and ``extra_aggs`` per user and time bucket."""
    spans = clicks.groupBy("user_id", time_bucket_index("ts", gap).alias("_slice")).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("click_count"),
        *extra_aggs,
    )
    return spans.drop("_slice")


def merge_spans(spans: DataFrame, gap: timedelta, *extra_aggs: Column) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap`` apart into sessions numbered by ``session_no``.

    A session is also a span, so stored sessions can be merged with the spans of new clicks.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    latest_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = ~null_as_false(
        F.col("session_start") <= add_duration(latest_end, gap)
    )
    numbered_spans = spans.withColumn("_opens", is_new_session).withColumn(
        "session_no", F.count_if("_opens").over(user_window)
    )
    return numbered_spans.groupBy(
        "user_id", F.col("session_no").cast("int").alias("session_no")
    ).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("click_count").alias("click_count"),
        *extra_aggs,
    )
