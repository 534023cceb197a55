"""Predict each visitor's purchase propensity with logistic regression on their click and purchase history.

Training uses features as of one horizon before the cutoff, labelled by whether the visitor bought within that horizon.
Features are rates and ratios rather than totals, so they stay comparable at the cutoff, when the history is longer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import ADD_TO_CART, PURCHASE
from tillhouse.functions.times import DAY, utc_date
from tillhouse.lake import Lake
from tillhouse.models.stored import StoredModel
from tillhouse.operators.columns import union_all
from tillhouse.runtime import checkpoint_rows

HORIZON_DAYS = 14
# Exponential decay time constant: activity weights fall by a factor of e over this many days.
_MEMORY_DAYS = 30
_COUNT_COLUMNS = ("clicks", "carts", "purchases", "sales")


@dataclass(frozen=True)
class PropensityModel(StoredModel):
    """A logistic regression intercept and feature weights that give the log-odds of a purchase."""

    name = "purchase_propensity"

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the purchase probability as an expression over the columns of :func:`build_visitor_snapshot`."""
        features = _build_features()
        log_odds = sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))


def aggregate_daily_activity(
    timed_clicks: DataFrame, timed_sales: DataFrame
) -> DataFrame:
    """Count clicks, cart additions, purchase clicks and sales per user and day."""
    clicks_df = timed_clicks.select(
        "user_id", utc_date("ts").alias("day"), "action", F.lit(False).alias("is_sale")
    )
    sales_df = timed_sales.select(
        "user_id", utc_date("created_at").alias("day"), F.lit(True).alias("is_sale")
    )
    return (
        union_all([clicks_df, sales_df])
        .groupBy("user_id", "day")
        .agg(
            F.count_if(~F.col("is_sale")).alias("clicks"),
            F.count_if(F.col("action") == ADD_TO_CART).alias("carts"),
            F.count_if(F.col("action") == PURCHASE).alias("purchases"),
            F.count_if("is_sale").alias("sales"),
        )
    )


def build_visitor_snapshot(
    activity_df: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Aggregate the history of each user who clicked before ``cutoff``; ``bought`` flags a sale in the next horizon."""
    age_days = F.datediff(F.lit(cutoff), "day")
    decay_weight = F.when(age_days > 0, F.exp(-age_days / _MEMORY_DAYS))
    visitors_df = activity_df.groupBy("user_id").agg(
        F.sum(F.when(age_days > 0, F.col("clicks"))).alias("past_clicks"),
        F.max(age_days.between(1 - horizon_days, 0) & (F.col("sales") > 0)).alias(
            "bought"
        ),
        F.min(F.when(age_days > 0, age_days)).alias("days_idle"),
        F.sum(decay_weight).alias("active_days"),
        F.sum(decay_weight * F.signum("sales")).alias("buying_days"),
        *(F.sum(decay_weight * F.col(name)).alias(name) for name in _COUNT_COLUMNS),
    )
    return visitors_df.filter(F.col("past_clicks") > 0)


def fit(
    activity_df: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> PropensityModel:
    """Train on activity before ``cutoff``, falling back to the smoothed base rate if either class is missing."""
    features = _build_features()
    visitors_df = build_visitor_snapshot(
        activity_df.filter(F.col("day") < cutoff),
        cutoff - horizon_days * DAY,
        horizon_days,
    )
    training_df = checkpoint_rows(
        visitors_df.select(
            F.col("bought").cast("double").alias("label"), *_alias_columns(features)
        )
    )
    num_visitors, num_buyers = training_df.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_buyers in (0, num_visitors):
        return PropensityModel(
            math.log((num_buyers + 1) / (num_visitors - num_buyers + 1)), {}
        )
    vectors_df = training_df.select(
        "label", array_to_vector(F.array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(vectors_df)
    return PropensityModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def score(activity_df: DataFrame, lake: Lake, cutoff: date) -> DataFrame:
    """Predict each visitor's ``probability`` with the stored model. ``bought`` is the outcome so far, for evaluation."""
    probability = (
        PropensityModel.load(activity_df.sparkSession, lake)
        .probability()
        .alias("probability")
    )
    return build_visitor_snapshot(activity_df, cutoff).select(
        "user_id", "past_clicks", "bought", probability
    )


def run(
    timed_clicks: DataFrame, timed_sales: DataFrame, lake: Lake, cutoff: date
) -> DataFrame:
    """Fit and store the model, then score every visitor with it."""
    activity_df = checkpoint_rows(aggregate_daily_activity(timed_clicks, timed_sales))
    fit(activity_df, cutoff).save(activity_df.sparkSession, lake)
    return score(activity_df, lake, cutoff)


def _build_features() -> dict[str, Column]:
    log_features = {
        name: F.log1p(name)
        for name in ("clicks", "carts", "purchases", "active_days", "buying_days")
    }
    # The pseudocount in the denominator shrinks the ratios toward zero for visitors with few clicks.
    ratio_features = {
        f"{name}_per_click": F.col(name) / (F.col("clicks") + 5)
        for name in ("carts", "purchases")
    }
    return {
        **log_features,
        **ratio_features,
        "freshness": F.exp(-F.col("days_idle") / 7),
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
