"""Daily sales mart by category and currency, refreshed incrementally with new and late-arriving transactions.

Distinct buyer counts are not additive across refreshes, so each run date's sales are stored per buyer in a journal.
A refresh reads its input and the journal rows for the affected sale dates, then overwrites those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_columns
from tillhouse.functions.times import run_day, utc_date
from tillhouse.lake import Lake
from tillhouse.runtime import cached
from tillhouse.sinks.folders import (
    rebalance_by_partition,
    overwrite_partitions,
    collect_partition_values,
)
from tillhouse.sinks.journal import Journal
from tillhouse.sources.folders import read_folder

TABLE = "daily_sales"
_KEYS = ("sale_date", "item_category", "currency")
_SCHEMA = (
    "sale_date date, item_category string, currency string, "
    "transaction_count bigint, units bigint, revenue double, buyer_count bigint"
)


def refresh(sales_df: DataFrame, lake: Lake) -> None:
    """Refresh the mart from ``sales_df``, which must contain all sales landed so far for each run date it covers.

    Journal entries are keyed by the run date derived from ``landed_at``, so refreshes are idempotent and may overlap
    or run in any order.
    """
    dated_sales_df = sales_df.withColumns(
        {"sale_date": utc_date("created_at"), "entry": run_day("landed_at")}
    )
    buyer_totals_df = dated_sales_df.groupBy(*_KEYS, "user_id", "entry").agg(
        F.count("*").alias("transaction_count"),
        F.sum("quantity").alias("units"),
        F.sum("total").alias("revenue"),
    )
    journal = Journal(
        sales_df.sparkSession,
        lake.journal_path(TABLE),
        buyer_totals_df.schema,
        "sale_date",
    )
    with cached(buyer_totals_df):
        journal.record(buyer_totals_df)
        affected_dates = collect_partition_values(buyer_totals_df, "sale_date")
    buyer_count = F.count_distinct("user_id").alias("buyer_count")
    totals_df = (
        journal.read_days(affected_dates)
        .groupBy(*_KEYS)
        .agg(*sum_columns("transaction_count", "units", "revenue"), buyer_count)
    )
    overwrite_partitions(
        rebalance_by_partition(totals_df, ["sale_date"]),
        lake.curated_path(TABLE),
        ["sale_date"],
    )


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the daily sales mart. Sales with an unparseable timestamp have a null ``sale_date``."""
    return read_folder(spark, lake.curated_path(TABLE), _SCHEMA)
