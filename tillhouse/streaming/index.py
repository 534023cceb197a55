"""Registry of streaming jobs and the landing tables they consume."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.lake import Lake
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


@dataclass(frozen=True)
class StreamJob:
    """A job definition: its ``start`` function, the ``inputs`` passed before ``lake`` and ``pace``, and its reader."""

    start: Callable[..., StreamingQuery | tuple[StreamingQuery, ...]]
    inputs: Sequence[Callable[[LandingZone], DataFrame | LandingZone]]
    read: Callable[[SparkSession, Lake], DataFrame]

    def run(self, arriving: LandingZone, lake: Lake) -> None:
        """Run the job from its checkpoint with the landing zone's trigger config until it finishes or is stopped."""
        queries = self.start(
            *(source(arriving) for source in self.inputs), lake, arriving.pace
        )
        await_queries(*(queries if isinstance(queries, tuple) else [queries]))


def _read_users_snapshot(arriving: LandingZone) -> DataFrame:
    return replace(arriving, pace=None).users()


STREAM_JOBS = {
    "delivery": StreamJob(delivery.follow, [lambda arriving: arriving], delivery.read),
    "validation": StreamJob(
        validation.start, [validation.landed_clicks], validation.read
    ),
    "deduplication": StreamJob(
        deduplication.start, [LandingZone.clicks_as_sent], deduplication.read
    ),
    "hourly-activity": StreamJob(
        hourly_activity.start, [LandingZone.timed_clicks], hourly_activity.read
    ),
    "page-windows": StreamJob(
        page_windows.start, [LandingZone.timed_clicks], page_windows.read
    ),
    "key-state": StreamJob(
        key_state.start, [LandingZone.stream_records], key_state.read
    ),
    "sessions": StreamJob(sessions.start, [LandingZone.stream_records], sessions.read),
    "country-revenue": StreamJob(
        country_revenue.start,
        [LandingZone.sales, _read_users_snapshot],
        country_revenue.read,
    ),
    "purchase-match": StreamJob(
        purchase_match.start,
        [LandingZone.timed_clicks, LandingZone.timed_sales],
        purchase_match.read,
    ),
    "abandoned-carts": StreamJob(
        abandoned_carts.start, [LandingZone.timed_clicks], abandoned_carts.read
    ),
}
