"""Plans that run a streaming job over all available data in the landing tables and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillhouse.lake import Lake
from tillhouse.pace import CATCH_UP
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming import (
    abandoned_carts,
    country_revenue,
    deduplication,
    delivery,
    hourly_activity,
    key_state,
    page_windows,
    purchase_match,
    sessions,
    validation,
)
from tillhouse.streaming.control import await_queries


def click_stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stream records unchanged to the raw zone's date partitions.

    Nothing is parsed or rejected here, so any downstream step can be replayed from the original data.
    """
    landing_stream = LandingZone(spark, data_dir, CATCH_UP)
    lake = Lake.scratch(spark)
    await_queries(delivery.follow(landing_stream, lake, CATCH_UP))
    return delivery.read(spark, lake).drop("arrived_at")


def stream_validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split incoming clicks into valid and rejected records, and count both by landing date.

    Valid clicks become queryable, and faulty senders visible, within one micro-batch instead of the next morning.
    """
    landing_stream = LandingZone(spark, data_dir, CATCH_UP)
    lake = Lake.scratch(spark)
    await_queries(
        validation.start(validation.landed_clicks(landing_stream), lake, CATCH_UP)
    )
    return validation.read(spark, lake)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update click counts by clock hour and action.

    The output table feeds a live dashboard. Late-arriving clicks update the counts for their event hour.
    """
    landing_stream = LandingZone(spark, data_dir, CATCH_UP)
    lake = Lake.scratch(spark)
    await_queries(hourly_activity.start(landing_stream.timed_clicks(), lake, CATCH_UP))
    return hourly_activity.read(spark, lake)


def stream_page_windows_with_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page traffic in one-hour sliding windows and route clicks that arrive too late to a separate output.

    A window's count is final once all clicks that landed up to ten minutes after its end have been processed.
    """
    landing_stream = LandingZone(spark, data_dir, CATCH_UP)
    lake = Lake.scratch(spark)
    await_queries(*page_windows.start(landing_stream.timed_clicks(), lake, CATCH_UP))
    return page_windows.read(spark, lake)


def stream_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid clicks and store the result.

    Duplicates from sender retries would otherwise inflate every count.
    """
    landing_stream = LandingZone(spark, data_dir, CATCH_UP)
    lake = Lake.scratch(spark)
    await_queries(deduplication.start(landing_stream.clicks_as_sent(), lake, CATCH_UP))
    return deduplication.read(spark, lake)


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain record counts and the latest page and action for each stream key.

    Looking up a user's current state then reads one row instead of scanning the stream.
    """
    landing_stream = LandingZone(spark, data_dir, CATCH_UP)
    lake = Lake.scratch(spark)
    await_queries(key_state.start(landing_stream.stream_records(), lake, CATCH_UP))
    return key_state.read(spark, lake)


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize stream payloads as they arrive.

    Open sessions are included, so they can be acted on before the visitor leaves.
    """
    landing_stream = LandingZone(spark, data_dir, CATCH_UP)
    lake = Lake.scratch(spark)
    await_queries(sessions.start(landing_stream.stream_records(), lake, CATCH_UP))
    return sessions.read(spark, lake)


def stream_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily revenue by country as transactions arrive.

    Today's sales are visible without waiting for the daily job. Each is attributed to its buyer's current country.
    """
    landing_stream = LandingZone(spark, data_dir, CATCH_UP)
    lake = Lake.scratch(spark)
    await_queries(
        country_revenue.start(
            landing_stream.sales(), LandingZone(spark, data_dir).users(), lake, CATCH_UP
        )
    )
    return country_revenue.read(spark, lake)


def stream_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match purchase clicks to subsequent transactions, keeping unmatched clicks.

    Purchase clicks without a transaction indicate failed payments.
    """
    landing_stream = LandingZone(spark, data_dir, CATCH_UP)
    lake = Lake.scratch(spark)
    await_queries(
        purchase_match.start(
            landing_stream.timed_clicks(), landing_stream.timed_sales(), lake, CATCH_UP
        )
    )
    return purchase_match.read(spark, lake)


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-to-cart events with no purchase in the next 30 minutes, after processing all input.

    These events are candidates for an abandoned cart reminder.
    """
    landing_stream = LandingZone(spark, data_dir, CATCH_UP)
    lake = Lake.scratch(spark)
    await_queries(abandoned_carts.start(landing_stream.timed_clicks(), lake, CATCH_UP))
    return abandoned_carts.read(spark, lake)
