"""Commands that run streaming jobs. A stream runs until interrupted or, with ``--drain``, until its backlog is processed."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.cli.options import (
    Commands,
    add_command,
    write_or_show,
    lake_from_args,
    lake_options,
    landing_option,
    megabytes,
    output_options,
)
from tillhouse.jobs import end_to_end
from tillhouse.pace import EVERY_MINUTE, TriggerConfig
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming import abandoned_carts, delivery, monitoring
from tillhouse.streaming.control import await_queries, stopped_by_signals
from tillhouse.streaming.index import STREAM_JOBS


def add_commands(subparsers: Commands) -> None:
    """Register the streaming subcommands."""
    streaming_options = (lake_options, landing_option, _add_trigger_options)
    parser = add_command(subparsers, "land", _land, *streaming_options)
    parser.add_argument(
        "--file-mb",
        dest="file_bytes",
        type=megabytes,
        default=delivery.MAX_FILE_BYTES,
        metavar="MB",
    )

    add_command(
        subparsers,
        "land-metrics",
        _report_landing_metrics,
        lake_options,
        output_options,
    )
    add_command(subparsers, "stream", _run_stream, *streaming_options).add_argument(
        "job", choices=STREAM_JOBS
    )

    parser = add_command(
        subparsers, "stream-result", _report_stream_result, lake_options, output_options
    )
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument(
        "--now",
        type=_parse_timestamp,
        metavar="TIME",
        help="carts still waiting then are not abandoned; default: the clock",
    )
    add_command(
        subparsers,
        "stream-to-peak-hours",
        _run_peak_hours_pipeline,
        *streaming_options,
        output_options,
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _add_trigger_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("pace")
    group.add_argument(
        "--interval",
        type=int,
        default=EVERY_MINUTE.interval_seconds,
        metavar="SECONDS",
        help="default: %(default)s",
    )
    group.add_argument(
        "--batch-mb",
        dest="batch_bytes",
        type=megabytes,
        metavar="MB",
        help="at most, per batch",
    )
    group.add_argument(
        "--drain",
        action="store_true",
        help="stop once the input that is waiting is done",
    )


def _create_streaming_landing(spark: SparkSession, args: Namespace) -> LandingZone:
    return LandingZone(
        spark, args.landing, TriggerConfig(args.interval, args.batch_bytes, args.drain)
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Ingest the clickstream into the raw zone's date partitions, recording metrics for each micro-batch."""
    landing = _create_streaming_landing(spark, args)
    with stopped_by_signals(spark):
        await_queries(
            delivery.follow(
                landing, lake_from_args(args), landing.pace, args.file_bytes
            )
        )


def _report_landing_metrics(spark: SparkSession, args: Namespace) -> None:
    """Report the size, duration, throughput and backlog of each ingested micro-batch."""
    write_or_show(
        monitoring.read(spark, lake_from_args(args)).orderBy(
            "batch_id", ascending=False
        ),
        args,
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    with stopped_by_signals(spark):
        STREAM_JOBS[args.job].run(
            _create_streaming_landing(spark, args), lake_from_args(args)
        )


def _report_stream_result(spark: SparkSession, args: Namespace) -> None:
    """Report the results that a streaming job has written so far."""
    read_result = STREAM_JOBS[args.job].read
    if read_result is abandoned_carts.read:
        read_result = partial(read_result, now=args.now or datetime.now(timezone.utc))
    write_or_show(read_result(spark, lake_from_args(args)), args)


def _run_peak_hours_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Ingest and validate the pending stream records, then report activity by hour."""
    landing = _create_streaming_landing(spark, args)
    write_or_show(
        end_to_end.stream_to_peak_hours(landing, lake_from_args(args), landing.pace),
        args,
    )
