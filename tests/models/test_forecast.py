"""Evaluate the click forecast on a one-week holdout period."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, frame, collect_rows
from tillhouse.functions.times import DAY, utc_midnight
from tillhouse.models import forecast
from tillhouse.plans.defaults import FORECAST_CUTOFF

CLICKS_SCHEMA = "action string, ts timestamp"


def test_forecast_beats_seasonal_naive_baseline(shop):
    hourly_df = (
        shop.timed_clicks().groupBy("action", F.date_trunc("hour", "ts")).count()
    )
    counts = {
        (action, hour): clicks for action, hour, clicks in collect_rows(hourly_df)
    }
    forecast_error = baseline_error = 0
    for action, hour, actual, predicted in collect_rows(
        forecast.forecast_next_week(shop.timed_clicks(), FORECAST_CUTOFF)
    ):
        assert actual == counts.get((action, hour), 0) and predicted >= 0
        forecast_error += abs(predicted - actual)
        baseline_error += abs(counts.get((action, hour - 7 * DAY), 0) - actual)
    assert forecast_error < baseline_error


def test_forecast_ignores_clicks_at_or_after_cutoff(small_shop):
    clicks_df = small_shop.timed_clicks()
    history_df = clicks_df.filter(F.col("ts") < utc_midnight(FORECAST_CUTOFF))
    assert_same_rows(
        forecast.forecast_next_week(clicks_df, FORECAST_CUTOFF).drop("actual_clicks"),
        forecast.forecast_next_week(history_df, FORECAST_CUTOFF).drop("actual_clicks"),
    )


def test_forecast_follows_seasonality_and_ignores_spikes(spark):
    def seasonal_click_count(ts):
        return (ts.hour in (9, 20)) * (6 if ts.weekday() >= 5 else 2)

    timestamps = [at(hours=-hour) for hour in range(1, 4 * 168 + 1)]
    clicks = [
        ("view", ts) for ts in timestamps for _ in range(seasonal_click_count(ts))
    ] + [("view", at(hours=-100))] * 500
    for _, hour, _, predicted in collect_rows(
        forecast.forecast_next_week(
            frame(spark, clicks, CLICKS_SCHEMA), date(2025, 11, 3)
        )
    ):
        assert predicted == pytest.approx(seasonal_click_count(hour))


def test_forecasts_full_week_only_for_actions_seen_before_cutoff(spark):
    clicks = [
        ("ancient", at(days=-20_000)),
        ("recent", at(-1)),
        ("future", at(0)),
        (None, at(-1)),
    ]
    forecasts_by_action = forecast.forecast_next_week(
        frame(spark, clicks, CLICKS_SCHEMA), date(2025, 11, 3)
    ).groupBy("action")
    assert_same_rows(
        forecasts_by_action.agg(F.count_if(F.col("forecast_clicks") < 10)),
        [("ancient", 168), ("recent", 168)],
    )


def test_weeks_nine_to_twelve_contribute_with_lower_weight_than_recent_weeks(spark):
    def make_daily_clicks(action, weeks, clicks_per_day=10):
        return [
            (action, at(days=-day))
            for week in weeks
            for day in range(7 * week - 6, 7 * week + 1)
        ] * clicks_per_day

    history = [
        click
        for action in ("steady", "was busy", "is busy")
        for click in make_daily_clicks(action, range(1, 13))
    ]
    history += (
        make_daily_clicks("was busy", range(9, 13), 20)
        + make_daily_clicks("is busy", range(1, 5), 20)
        + make_daily_clicks("ended", range(9, 13))
    )
    forecasts_by_action = forecast.forecast_next_week(
        frame(spark, history, CLICKS_SCHEMA), date(2025, 11, 3)
    ).groupBy("action")
    totals = dict(collect_rows(forecasts_by_action.agg(F.sum("forecast_clicks"))))
    assert totals["steady"] == pytest.approx(70) and totals["ended"] > 0
    assert 0.1 < abs(totals["was busy"] - 70) < 10 < totals["is busy"] - 70
