"""Count clicks by hour and action for a live dashboard.

There is no watermark, so late clicks are always counted. State grows with the number of hours, not with traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import HOUR, time_bucket_start, utc_date
from tillhouse.lake import Lake
from tillhouse.pace import EVERY_MINUTE, TriggerConfig
from tillhouse.streaming.live_table import LiveTable

_TABLE = LiveTable(
    name="hourly_activity",
    schema="hour_start timestamp, action string, event_count bigint",
    keys=("hour_start", "action"),
    partition_column="month",
)


def start(
    timed_clicks: DataFrame, lake: Lake, pace: TriggerConfig = EVERY_MINUTE
) -> StreamingQuery:
    """Start counting clicks by event-time hour and action."""
    grouped_clicks = timed_clicks.groupBy(
        time_bucket_start("ts", HOUR).alias("hour_start"), "action"
    )
    counts_df = grouped_clicks.agg(F.count("*").alias("event_count"))
    return _TABLE.follow(
        counts_df, F.trunc(utc_date("hour_start"), "month"), lake, pace
    )


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the hourly counts, including the current hour."""
    return _TABLE.read(spark, lake)
