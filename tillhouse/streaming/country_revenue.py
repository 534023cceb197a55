"""Incrementally aggregate daily revenue by country and currency, including arbitrarily late transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.revenue import takings
from tillhouse.functions.aggregates import sum_columns
from tillhouse.functions.times import utc_date
from tillhouse.lake import Lake
from tillhouse.operators.columns import join_null_safe
from tillhouse.operators.versions import get_current_users
from tillhouse.pace import EVERY_MINUTE, TriggerConfig
from tillhouse.runtime import new_scratch_folder
from tillhouse.sinks.folders import publish
from tillhouse.sinks.mutable import MutableTable
from tillhouse.streaming.control import start_foreach_batch

TABLE = "country_revenue"
_KEYS = ("sale_date", "country", "currency")
_SCHEMA = "sale_date date, country string, currency string, transaction_count bigint, revenue double"


def start(
    sales: DataFrame, users: DataFrame, lake: Lake, pace: TriggerConfig = EVERY_MINUTE
) -> StreamingQuery:
    """Attribute sales to countries using a snapshot of ``users`` taken at startup. Sales by unknown users are dropped.

    Each micro-batch is pre-aggregated by user before the join, which a plain stream-static join could not do.
    """
    snapshot_path = new_scratch_folder(users.sparkSession, "countries")
    countries_df = publish(
        get_current_users(users).select("user_id", "country"), snapshot_path
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        user_revenue_df = takings(
            batch, "user_id", utc_date("created_at").alias("sale_date"), "currency"
        )
        totals_df = (
            user_revenue_df.join(countries_df, "user_id")
            .groupBy(*_KEYS)
            .agg(*sum_columns("transaction_count", "revenue"))
        )
        metadata_columns = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "month": F.trunc("sale_date", "month"),
        }
        _table(batch.sparkSession, lake).merge(
            totals_df.withColumns(metadata_columns), _merge_batch_idempotently
        )

    return start_foreach_batch(sales, merge_batch, lake.checkpoint_path(TABLE), pace)


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the current totals. Sales with an unparseable timestamp have a null ``sale_date``."""
    return _table(spark, lake).read(_SCHEMA)


def _table(spark: SparkSession, lake: Lake) -> MutableTable:
    return MutableTable(spark, lake.curated_path(TABLE), ["month"])


def _merge_batch_idempotently(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge the batch into month partitions that lack it. Check by month, as a replay may resolve other countries."""
    join_keys = ["month", "batch_id"]
    unapplied_df = join_null_safe(
        batch, stored.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    grouped = stored.unionByName(unapplied_df).groupBy(*_KEYS, "month")
    return grouped.agg(
        *sum_columns("transaction_count", "revenue"),
        F.max("batch_id").alias("batch_id"),
    )
