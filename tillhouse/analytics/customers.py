"""Customer analytics: profile summaries, RFM scores, conversion and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import takings
from tillhouse.datasets import ADD_TO_CART
from tillhouse.functions.aggregates import sum_columns
from tillhouse.functions.times import parse_date, utc_date, week_start
from tillhouse.operators.running import compute_value_ranks
from tillhouse.operators.versions import get_current_users
from tillhouse.runtime import checkpoint_rows

_MAX_SCORE = 5


def summarize_customers(
    users: DataFrame, sales: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Return each registered user's current profile, click counts, spending and most frequently purchased category."""
    click_counts = clicks.groupBy("user_id").agg(
        F.count("*").alias("click_count"),
        F.count_if(F.col("action") == ADD_TO_CART).alias("cart_count"),
    )
    sort_key = F.when(
        F.col("item_category").isNotNull(),
        F.struct(-F.col("transaction_count"), "item_category"),
    )
    spending = (
        takings(sales, "user_id", "item_category")
        .groupBy("user_id")
        .agg(
            *sum_columns("transaction_count", "revenue"),
            F.min(sort_key)["item_category"].alias("top_category"),
        )
    )
    profiles = get_current_users(users).select("user_id", "country", "signup_channel")
    joined = profiles.join(click_counts, "user_id", "left").join(
        spending, "user_id", "left"
    )
    return joined.fillna(
        0, ["click_count", "cart_count", "transaction_count", "revenue"]
    )


def rfm_scores(timed_sales: DataFrame, as_of_date: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, by the share of buyers ranked strictly lower.

    To avoid a global sort of buyers, the four exact quintile thresholds are computed for each metric and
    every buyer is compared against them.
    """
    buyers = timed_sales.dropna(subset="user_id").groupBy("user_id")
    buyers = checkpoint_rows(
        buyers.agg(
            F.datediff(F.lit(as_of_date), utc_date(F.max("created_at"))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            F.round(F.sum("total"), 2).alias("spend"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days").cast("double"),
        "frequency_score": F.col("frequency").cast("double"),
        "spend_score": F.col("spend"),
    }
    thresholds = _compute_score_thresholds(
        buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    )
    return buyers.withColumns(
        {
            name: _score_by_thresholds(metric, thresholds.get(name, []))
            for name, metric in metrics.items()
        }
    )


def channel_conversion(users: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute conversion rate and revenue by signup channel and ten-year age band."""
    spending = get_current_users(users).join(
        takings(sales, "user_id"), "user_id", "left"
    )
    return spending.groupBy(
        "signup_channel", (F.col("age") - F.col("age") % 10).alias("age_band")
    ).agg(
        F.count("*").alias("user_count"),
        F.count("revenue").alias("buyer_count"),
        (F.count("revenue") / F.count("*")).alias("conversion"),
        F.zeroifnull(F.sum("revenue")).alias("revenue"),
    )


def cohort_retention(users: DataFrame, timed_clicks: DataFrame) -> DataFrame:
    """Compute the share of each weekly signup cohort with click activity per week, from the signup week onward."""
    first_signup_date = F.min(parse_date(F.col("signup_date").cast("string")))
    cohorts = (
        users.groupBy("user_id")
        .agg(week_start(first_signup_date).alias("cohort_week"))
        .dropna()
    )
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    active_weeks = timed_clicks.select(
        "user_id", week_start(utc_date("ts")).alias("week")
    ).distinct()
    active = (
        active_weeks.join(cohorts, "user_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    return active.join(sizes, "cohort_week").withColumn(
        "retention", F.col("active_users") / F.col("cohort_size")
    )


def _compute_score_thresholds(metrics: DataFrame) -> dict[str, list[float]]:
    """For each ``score``, return the minimum ``merit`` for each level above 1, omitting levels no buyer reaches."""
    conditions = [
        F.col("below") * _MAX_SCORE >= F.col("population") * quintile
        for quintile in range(1, _MAX_SCORE)
    ]
    thresholds = F.array_compact(
        F.array(*(F.min(F.when(condition, F.col("merit"))) for condition in conditions))
    )
    return dict(
        compute_value_ranks(metrics, ["score"], "merit")
        .groupBy("score")
        .agg(thresholds)
        .collect()
    )


def _score_by_thresholds(metric: Column, thresholds: list[float]) -> Column:
    return sum(
        ((metric >= threshold).cast("int") for threshold in thresholds), F.lit(1)
    )
