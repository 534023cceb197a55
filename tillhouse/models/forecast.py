"""Forecast next week's hourly clicks per action with a recency-weighted multiplicative seasonal model of all history.

A forecast is the product of the weekday's baseline volume, next week's level, the probability that the weekday has any
clicks, and the hour's share of the day. One-off bursts are smoothed first so they are not projected forward. History
is kept sparse, so a bad 1970 timestamp adds one row of negligible weight rather than fifty years of empty hours.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    HOUR,
    floor_div,
    to_micros,
    utc_midnight,
    time_bucket_index,
)
from tillhouse.runtime import checkpoint_rows

_HOURS_PER_WEEK = 168
# Weekly exponential decay factors: the level changes quickly, weekly and daily seasonality slowly.
_LEVEL_DECAY = 0.5
_PATTERN_DECAY = 0.92
# A day is a burst if its volume exceeds this multiple of the typical volume at that week's level.
_BURST_FACTOR = 1.5
# Added to the variance of the day index (in days squared) to shrink trends estimated from only a few days.
_TREND_SHRINKAGE = 50.0
# Prior strength: a weekday's own hourly profile outweighs the all-days profile once it has this many clicks.
_SHAPE_PRIOR_CLICKS = 20_000


def forecast_next_week(timed_clicks: DataFrame, cutoff: date) -> DataFrame:
    """Return ``forecast_clicks`` for the 168 hours from ``cutoff``, for each action seen before it.

    ``actual_clicks`` holds the observed counts for evaluation and is never used by the model.
    """
    cutoff_hour = time_bucket_index(F.lit(utc_midnight(cutoff)), HOUR)
    hour = F.col("hour")
    clicks_df = timed_clicks.dropna(subset="action").withColumn(
        "hour", time_bucket_index("ts", HOUR) - cutoff_hour
    )
    counts_df = checkpoint_rows(
        clicks_df.filter(hour < _HOURS_PER_WEEK).groupBy("action", "hour").count()
    )
    forecast_df = _forecast_hourly(
        _with_levels(_aggregate_active_days(counts_df.filter(hour < 0)))
    )
    return forecast_df.join(
        counts_df.filter(hour >= 0), ["action", "hour"], "left"
    ).select(
        "action",
        F.timestamp_micros((cutoff_hour + hour) * to_micros(HOUR)).alias("hour_start"),
        F.zeroifnull("count").alias("actual_clicks"),
        F.zeroifnull("forecast").alias("forecast_clicks"),
    )


def _over_action_window(aggregate: Column, *partition_keys: str) -> Column:
    return aggregate.over(Window.partitionBy("action", *partition_keys))


def _aggregate_active_days(hourly_df: DataFrame) -> DataFrame:
    """Aggregate clicks per action and active ``day`` (relative to the cutoff) into ``volume`` and a ``by_hour`` map."""
    by_hour = F.map_from_entries(
        F.collect_list(F.struct(F.pmod("hour", F.lit(24)), "count"))
    )
    daily_groups = hourly_df.groupBy(
        "action", floor_div(F.col("hour"), 24).alias("day")
    )
    return daily_groups.agg(
        F.sum("count").alias("volume"), by_hour.alias("by_hour")
    ).withColumns(
        {"week": floor_div(F.col("day"), 7), "weekday": F.pmod("day", F.lit(7))}
    )


def _with_levels(daily_df: DataFrame) -> DataFrame:
    """Add each day's ``shape_weight``, and the ``expected`` volume of its weekday next week."""
    volume = F.col("volume")
    day = F.col("day")
    level = F.col("level")
    # Measure age from the action's last active week so that its weights cannot all underflow to zero.
    age_weeks = _over_action_window(F.max("week")) - F.col("week")
    typical_volume = F.col("median_volume") * F.col("week_level")

    def weighted_weekday_sum(value: Column) -> Column:
        return _over_action_window(F.sum(F.col("pattern_weight") * value), "weekday")

    def weighted_mean(value: Column) -> Column:
        return _over_action_window(
            F.sum(F.col("level_weight") * value)
        ) / _over_action_window(F.sum("level_weight"))

    mean_day = weighted_mean(day)
    mean_level = weighted_mean(level)
    slope = (weighted_mean(day * level) - mean_day * mean_level) / (
        weighted_mean(day * day) - mean_day**2 + _TREND_SHRINKAGE
    )
    next_level = F.least(
        F.greatest(mean_level + slope * (3 - mean_day), mean_level / 2), mean_level * 2
    )
    # The weights of all weeks since the weekday was first active, including inactive weeks, form a geometric series.
    total_weight = (
        1 - F.pow(_LEVEL_DECAY, -_over_action_window(F.min("week"), "weekday"))
    ) / (1 - _LEVEL_DECAY)
    active_probability = (
        _over_action_window(F.sum(F.pow(_LEVEL_DECAY, -1 - F.col("week"))), "weekday")
        / total_weight
    )
    return (
        daily_df.withColumns(
            {
                "level_weight": F.pow(_LEVEL_DECAY, age_weeks),
                "pattern_weight": F.pow(_PATTERN_DECAY, age_weeks),
            }
        )
        .withColumn("median_volume", _over_action_window(F.median(volume), "weekday"))
        .withColumn(
            "week_level",
            _over_action_window(F.median(volume / F.col("median_volume")), "week"),
        )
        .withColumn("is_burst", volume > _BURST_FACTOR * typical_volume)
        .withColumn(
            "volume", F.when(F.col("is_burst"), typical_volume).otherwise(volume)
        )
        .withColumn(
            "usual",
            F.try_divide(
                weighted_weekday_sum(volume), weighted_weekday_sum(F.col("week_level"))
            ),
        )
        .withColumn("level", F.try_divide(volume, "usual"))
        .withColumn("expected", F.col("usual") * next_level * active_probability)
        .withColumn("shape_weight", F.when(~F.col("is_burst"), F.col("pattern_weight")))
    )


def _forecast_hourly(daily_df: DataFrame) -> DataFrame:
    """Return each action's ``forecast`` for every ``hour`` of next week, or null for weekdays that were never active.

    Each hour's share of its weekday's clicks is shrunk toward that hour's share across all days.
    """
    is_target_weekday = F.col("weekday") == F.col("target")
    weighted_clicks = [
        F.zeroifnull(F.col("by_hour")[hour] * F.col("shape_weight"))
        for hour in range(24)
    ]
    exploded_df = daily_df.select(
        "action",
        "weekday",
        "expected",
        F.posexplode(F.array(*weighted_clicks)).alias("hour", "clicks"),
    )
    exploded_df = exploded_df.withColumn(
        "target", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    hourly_df = exploded_df.groupBy("action", "target", "hour").agg(
        F.max(F.when(is_target_weekday, F.col("expected"))).alias("expected"),
        F.sum(F.when(is_target_weekday, F.col("clicks")).otherwise(0)).alias("own"),
        F.sum("clicks").alias("common"),
    )
    prior_share = F.try_divide("common", _over_action_window(F.sum("common"), "target"))
    share = (F.col("own") + _SHAPE_PRIOR_CLICKS * prior_share) / (
        _over_action_window(F.sum("own"), "target") + _SHAPE_PRIOR_CLICKS
    )
    hour_of_week = 24 * F.col("target") + F.col("hour")
    return hourly_df.select(
        "action",
        hour_of_week.alias("hour"),
        (F.col("expected") * share).alias("forecast"),
    )
