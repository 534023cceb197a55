"""Match purchase clicks to subsequent sales to identify unpaid purchases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import PURCHASE
from tillhouse.lake import Lake
from tillhouse.pace import EVERY_MINUTE, TriggerConfig
from tillhouse.streaming.follow_ups import FollowUpTable

_PAYMENTS = FollowUpTable("purchase_payments", within=timedelta(minutes=15))


def start(
    timed_clicks: DataFrame,
    timed_sales: DataFrame,
    lake: Lake,
    pace: TriggerConfig = EVERY_MINUTE,
) -> StreamingQuery:
    """Start matching each sale to all purchase clicks by the same user in the preceding 15 minutes, inclusive."""
    purchases_df = timed_clicks.filter(F.col("action") == PURCHASE).select(
        "user_id", F.col("ts").alias("at")
    )
    payments_df = timed_sales.dropna(subset="user_id").select(
        "user_id", F.col("created_at").alias("at"), F.col("total").alias("amount")
    )
    return _PAYMENTS.start(purchases_df, payments_df, lake, pace)


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each purchase with the count and revenue of its matching sales. Both are 0 for unpaid purchases."""
    return _PAYMENTS.read(spark, lake).toDF(
        "user_id", "clicked_at", "transaction_count", "revenue"
    )
