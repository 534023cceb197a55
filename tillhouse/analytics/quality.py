"""Data quality audits of raw rows: validation failures, issues that validation misses and unmatched join keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.analytics.revenue import takings
from tillhouse.datasets import CLICKS, USERS, Dataset
from tillhouse.functions.aggregates import sum_columns
from tillhouse.functions.times import run_day
from tillhouse.functions.values import digit_shape, null_as_false
from tillhouse.operators.columns import union_all
from tillhouse.operators.validation import (
    is_valid,
    parse_time_column,
    filter_valid_rows,
)
from tillhouse.runtime import create_literal_df


def rule_breakdown(raw_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count, for each validation rule, the rows that pass, fail, evaluate to null or are rejected by that rule alone."""
    return union_all(_rule_breakdown(df, dataset) for dataset, df in raw_dfs.items())


def time_parse_failures(raw_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count the date and time strings that pass validation but fail to parse, by format and with an example of each."""
    unparseable = union_all(
        filter_valid_rows(df, dataset)
        .filter(parse_time_column(dataset).isNull())
        .select(
            F.lit(dataset.time_column).alias("column_name"),
            F.col(dataset.time_column).alias("text"),
        )
        for dataset, df in raw_dfs.items()
    )
    return unparseable.groupBy("column_name", digit_shape("text").alias("shape")).agg(
        F.count("*").alias("row_count"), F.min("text").alias("example")
    )


def column_profile(raw_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Profile every schema column: null count, exact distinct count, top value frequency and maximum string length."""
    return union_all(_column_profile(df, dataset) for dataset, df in raw_dfs.items())


def reject_rates(
    raw_dfs: Mapping[Dataset, DataFrame],
    baseline_days: int = 7,
    alert_factor: float = 2,
) -> DataFrame:
    """Compute the reject rate per run date, flagging rates above ``alert_factor`` times the trailing baseline."""
    daily_counts = union_all(
        df.groupBy(
            F.lit(dataset.name).alias("dataset"), run_day("landed_at").alias("run_date")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_valid(dataset)).alias("invalid_rows"),
        )
        for dataset, df in raw_dfs.items()
    )
    baseline_window = (
        Window.partitionBy("dataset")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-baseline_days, -1)
    )
    rates = daily_counts.withColumns(
        {
            "reject_rate": F.col("invalid_rows") / F.col("row_count"),
            "baseline_rate": F.sum("invalid_rows").over(baseline_window)
            / F.sum("row_count").over(baseline_window),
        }
    )
    return rates.withColumn(
        "alert",
        null_as_false(F.col("reject_rate") > alert_factor * F.col("baseline_rate")),
    )


def event_id_reuse(unparsed_clicks: DataFrame) -> DataFrame:
    """Count redelivered duplicates and distinct clicks for each event id that appears on multiple valid rows.

    Aggregates in stages (event, user, id) to avoid skew when a producer uses the same id for every click.
    """
    event_counts = unparsed_clicks.groupBy(*CLICKS.columns).agg(
        F.count("*").alias("row_count")
    )
    user_counts = event_counts.groupBy("event_id", "user_id").agg(
        *sum_columns("row_count"), F.count("*").alias("event_count")
    )
    id_counts = user_counts.groupBy("event_id").agg(
        *sum_columns("row_count", "event_count"), F.count("*").alias("user_count")
    )
    return id_counts.filter(F.col("row_count") > 1).withColumns(
        {
            "redelivered_rows": F.col("row_count") - F.col("event_count"),
            "reused": F.col("event_count") > 1,
        }
    )


def unknown_users(
    raw_users: DataFrame, sales: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return the user ids with clicks or sales but no valid user row, and whether that row is rejected or missing."""
    click_counts = clicks.groupBy("user_id").agg(F.count("*").alias("click_count"))
    activity = click_counts.join(
        takings(sales.dropna(subset="user_id"), "user_id"), "user_id", "full"
    ).fillna(0)
    user_validity = raw_users.groupBy("user_id").agg(
        F.max(is_valid(USERS)).alias("accepted")
    )
    unmatched = activity.join(user_validity, "user_id", "left").filter(
        ~null_as_false(F.col("accepted"))
    )
    reason = (
        F.when(F.col("accepted").isNull(), "missing")
        .otherwise("rejected")
        .alias("reason")
    )
    return unmatched.select(
        "user_id", reason, "click_count", "transaction_count", "revenue"
    )


def _rule_breakdown(df: DataFrame, dataset: Dataset) -> DataFrame:
    rule_results = {name: F.expr(rule) for name, rule in dataset.rules.items()}
    violation_count = sum(
        (~null_as_false(result)).cast("int") for result in rule_results.values()
    )
    counts = [
        F.struct(
            F.lit(dataset.name).alias("dataset"),
            F.lit(name).alias("rule_name"),
            F.count_if(result).alias("passed_rows"),
            F.count_if(~result).alias("failed_rows"),
            F.count_if(result.isNull()).alias("undecided_rows"),
            F.count_if(~null_as_false(result) & (violation_count == 1)).alias(
                "sole_cause_rows"
            ),
        )
        for name, result in rule_results.items()
    ]
    return df.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def _column_profile(df: DataFrame, dataset: Dataset) -> DataFrame:
    string_columns = [
        field.name for field in dataset.schema if field.dataType == StringType()
    ]
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    string_casts = {
        name: (F.col(name) + 0).cast("string")
        for name in dataset.columns
        if name not in string_columns
    }
    unpivoted = df.withColumns(string_casts).unpivot(
        [], dataset.columns, "column_name", "value"
    )
    frequencies = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("copies")
    )
    # Placeholder rows keep every column in the report when its table is empty.
    placeholders = [(name, 0) for name in dataset.columns]
    frequencies = union_all(
        [
            frequencies,
            create_literal_df(
                df.sparkSession, placeholders, "column_name string, copies bigint"
            ),
        ]
    )
    is_null = F.col("value").isNull()
    frequency = F.col("copies")
    return frequencies.groupBy(
        F.lit(dataset.landing_table).alias("table_name"), "column_name"
    ).agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(is_null, frequency)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(is_null, 0).otherwise(frequency)).alias("top_count"),
        F.when(
            F.col("column_name").isin(string_columns), F.max(F.length("value"))
        ).alias("max_length"),
    )
