"""Count page traffic in sliding windows, routing late clicks to a side output.

Lateness is based on each click's landing time instead of a watermark, so it is independent of micro-batch
boundaries and no click is silently dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from tillhouse.datasets import CLICKS, build_schema
from tillhouse.functions.times import add_duration, utc_date
from tillhouse.functions.values import page_path
from tillhouse.lake import Lake
from tillhouse.pace import EVERY_MINUTE, TriggerConfig
from tillhouse.sources.folders import read_folder
from tillhouse.streaming.live_table import LiveTable

_LATE_CLICKS_TABLE = "late_clicks"
_TABLE = LiveTable(
    name="page_windows",
    schema="window_start timestamp, page_path string, click_count bigint",
    keys=("window_start", "page_path"),
    partition_column="day",
)


def start(
    timed_clicks: DataFrame,
    lake: Lake,
    pace: TriggerConfig = EVERY_MINUTE,
    allowed_lateness: timedelta = timedelta(minutes=10),
    window: str = "1 hour",
    slide: str = "30 minutes",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start two queries: one counts on-time clicks and the other writes late clicks to the side output."""
    is_late = F.col("landed_at") > add_duration("ts", allowed_lateness)
    grouped_clicks = timed_clicks.filter(~is_late).groupBy(
        F.window("ts", window, slide), page_path("page").alias("page_path")
    )
    counts_df = grouped_clicks.agg(
        F.col("window.start").alias("window_start"), F.count("*").alias("click_count")
    ).drop("window")
    counts_query = _TABLE.follow(counts_df, utc_date("window_start"), lake, pace)
    late_writer = pace.writer(
        timed_clicks.filter(is_late), lake.checkpoint_path(_LATE_CLICKS_TABLE)
    )
    return counts_query, late_writer.format("parquet").start(
        lake.processed_path(_LATE_CLICKS_TABLE)
    )


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the current counts, including open windows."""
    return _TABLE.read(spark, lake)


def read_late_clicks(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the clicks excluded from the windows for exceeding the allowed lateness."""
    schema = build_schema(*CLICKS.processed_schema, landed_at=TimestampType())
    return read_folder(spark, lake.processed_path(_LATE_CLICKS_TABLE), schema)
