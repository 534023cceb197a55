"""Detect abandoned carts: add-to-cart events with no purchase in the next 30 minutes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import ADD_TO_CART, PURCHASE
from tillhouse.functions.times import MICROSECOND, add_duration
from tillhouse.lake import Lake
from tillhouse.pace import EVERY_MINUTE, TriggerConfig
from tillhouse.streaming.follow_ups import FollowUpTable

ABANDONMENT_TIMEOUT = timedelta(minutes=30)

# A purchase must be strictly later than the cart addition, so shift purchases and the window end back one microsecond.
_PURCHASES = FollowUpTable("cart_additions", within=ABANDONMENT_TIMEOUT - MICROSECOND)


def start(
    timed_clicks: DataFrame, lake: Lake, pace: TriggerConfig = EVERY_MINUTE
) -> StreamingQuery:
    """Start matching each cart addition to subsequent purchases, including late-arriving ones."""
    additions_df = timed_clicks.filter(F.col("action") == ADD_TO_CART).select(
        "user_id", F.col("ts").alias("at")
    )
    purchases_df = timed_clicks.filter(F.col("action") == PURCHASE).select(
        "user_id",
        add_duration("ts", -MICROSECOND).alias("at"),
        F.lit(0.0).alias("amount"),
    )
    return _PURCHASES.start(additions_df, purchases_df, lake, pace)


def read(spark: SparkSession, lake: Lake, now: datetime | None = None) -> DataFrame:
    """Return abandoned cart additions. While the stream runs, pass ``now`` to exclude those that have not timed out."""
    unmatched_df = _PURCHASES.read(spark, lake).filter(F.col("follow_ups") == 0)
    additions_df = unmatched_df.select(
        "user_id",
        F.col("at").alias("added_at"),
        add_duration("at", ABANDONMENT_TIMEOUT).alias("due_at"),
    )
    return additions_df if now is None else additions_df.filter(F.col("due_at") < now)
