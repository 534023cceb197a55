"""Tests for stream delivery to the raw zone, batch metrics and query shutdown."""

import signal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    add_landing_file,
    make_arrow_table,
    at,
    list_data_files,
    collect_rows,
)
from tillhouse.datasets import STREAM_RECORDS_SCHEMA
from tillhouse.pace import CATCH_UP, TriggerConfig
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming import delivery, monitoring
from tillhouse.streaming.control import (
    await_queries,
    start_foreach_batch,
    stopped_by_signals,
)
from tillhouse.streaming.index import STREAM_JOBS


@pytest.fixture
def records(spark, tmp_path):
    """Write two daily files of five records with two-byte payloads; return a reader that takes a trigger config."""
    for day in (0, 1):
        rows = [
            (10 * day + i, "key", "é", at(days=day, microseconds=i)) for i in range(5)
        ]
        add_landing_file(
            tmp_path, "stream_records", make_arrow_table(rows, STREAM_RECORDS_SCHEMA)
        )
    return lambda trigger=None: LandingZone(
        spark, str(tmp_path), trigger
    ).stream_records()


def test_running_delivery_writes_records_unchanged_to_date_partitions(
    spark, lake, records
):
    trigger = TriggerConfig(interval_seconds=1)
    query = delivery.start(records(trigger), lake, trigger)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted(
        collect_rows(delivery.read(spark, lake).drop("landing_date"))
    ) == sorted(collect_rows(records()))
    partitions = {str(Path(name).parent) for name in list_data_files(lake.raw)}
    assert partitions == {"clickstream/date=2025-11-03", "clickstream/date=2025-11-04"}


def test_splits_files_by_byte_size_regardless_of_payload_size(spark, lake, tmp_path):
    rows = [(i, "key", "é" * (50 if i < 2000 else 2000), at()) for i in range(2200)]
    add_landing_file(
        tmp_path, "stream_records", make_arrow_table(rows, STREAM_RECORDS_SCHEMA)
    )
    query = delivery.follow(
        LandingZone(spark, str(tmp_path)), lake, CATCH_UP, file_bytes=100_000
    )
    await_queries(query)
    assert query.lastProgress.numInputRows == 2200
    sizes = sorted(
        Path(lake.raw, name).stat().st_size for name in list_data_files(lake.raw)
    )
    assert len(sizes) > 10 and 90_000 < sizes[1] and sizes[-1] <= 100_000


def test_failed_batch_output_is_not_visible(spark, lake, records):
    def fail():
        raise OSError("made-up failure")

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_queries(
            delivery.start(records(CATCH_UP), lake, CATCH_UP, count_arrived=fail)
        )
    assert delivery.read(spark, lake).isEmpty()
    await_queries(delivery.start(records(CATCH_UP), lake, CATCH_UP))
    assert delivery.read(spark, lake).count() == 10


def test_missing_metrics_file_does_not_inflate_backlog(spark, lake, records, tmp_path):
    landing_zone = LandingZone(spark, str(tmp_path), CATCH_UP)
    STREAM_JOBS["delivery"].run(landing_zone, lake)
    Path(lake.curated_path(monitoring.TABLE), "batch-0.json").unlink()
    add_landing_file(
        tmp_path,
        "stream_records",
        make_arrow_table([(99, "key", "", at())], STREAM_RECORDS_SCHEMA),
    )
    STREAM_JOBS["delivery"].run(landing_zone, lake)
    assert collect_rows(
        monitoring.read(spark, lake).select("batch_id", "records", "backlog_records")
    ) == [(1, 1, 0)]


def test_records_size_throughput_and_backlog_per_batch(spark, lake, records, tmp_path):
    await_queries(
        delivery.follow(
            LandingZone(spark, str(tmp_path)),
            lake,
            TriggerConfig(max_bytes=1, drain=True),
        )
    )
    metrics = monitoring.read(spark, lake).orderBy("batch_id")
    sizes = metrics.select("batch_id", "records", "payload_bytes", "backlog_records")
    assert collect_rows(sizes) == [(0, 5, 10, 5), (1, 5, 10, 0)]
    for duration_ms, throughput in collect_rows(
        metrics.select("duration_ms", "records_per_second")
    ):
        assert throughput == pytest.approx(5000 / duration_ms)


def test_query_failure_stops_other_queries(lake, records):
    def fail(_batch, _batch_id):
        raise OSError("made-up failure")

    trigger = TriggerConfig(interval_seconds=1)
    healthy_query = delivery.start(records(trigger), lake, trigger)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_queries(
            healthy_query,
            start_foreach_batch(
                records(trigger), fail, lake.checkpoint_path("failing"), trigger
            ),
        )
    assert not healthy_query.isActive


def test_sigterm_stops_query_gracefully(spark, lake, records):
    trigger = TriggerConfig(interval_seconds=1)
    original_handler = signal.getsignal(signal.SIGTERM)
    with stopped_by_signals(spark):
        query = delivery.start(records(trigger), lake, trigger)
        query.processAllAvailable()
        signal.raise_signal(signal.SIGTERM)
        assert query.awaitTermination(60)
    assert query.exception() is None
    assert signal.getsignal(signal.SIGTERM) == original_handler
