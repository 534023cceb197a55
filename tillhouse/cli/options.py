"""Shared command-line options and helpers for parsing their values."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, _SubParsersAction
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake import DEFAULT_DATABASE, Lake
from tillhouse.sources.folders import CSV, PARQUET

Commands = _SubParsersAction

_ZONES = ("raw", "processed", "curated", "state")
_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV)}


def add_command(
    subparsers: Commands,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    *shared_options: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """Register a subcommand with ``shared_options`` that calls ``handler`` and uses its docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__.splitlines()[0], description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for add_options in shared_options:
        add_options(parser)
    return parser


def day(text: str) -> date:
    """Parse a date argument in ``yyyy-MM-dd`` format."""
    return date.fromisoformat(text)


def megabytes(text: str) -> int:
    """Convert a size argument from megabytes to bytes."""
    return round(float(text) * 2**20)


def lake_options(parser: ArgumentParser) -> None:
    """Add the options for the zone paths and catalog database; see :func:`lake_from_args`."""
    group = parser.add_argument_group("lake")
    group.add_argument(
        "--lake",
        required=True,
        metavar="ROOT",
        help="the folder below which the zones lie",
    )
    for zone in _ZONES:
        group.add_argument(
            f"--{zone}", metavar="PATH", help=f"another place than ROOT/{zone}"
        )
    group.add_argument(
        "--database",
        default=DEFAULT_DATABASE,
        help="the catalog database (default: %(default)s)",
    )


def lake_from_args(args: Namespace) -> Lake:
    """Build a ``Lake`` from the arguments added by :func:`lake_options`."""
    path_overrides = {
        zone: getattr(args, zone).rstrip("/") for zone in _ZONES if getattr(args, zone)
    }
    return replace(Lake.under(args.lake, args.database), **path_overrides)


def landing_option(parser: ArgumentParser) -> None:
    """Add the option for the landing tables' path."""
    parser.add_argument(
        "--landing",
        required=True,
        metavar="FOLDER",
        help="the folder of the landing tables",
    )


def run_date_option(parser: ArgumentParser) -> None:
    """Add the run date option. A run processes the rows that landed on the previous day."""
    today = datetime.now(timezone.utc).date()
    parser.add_argument(
        "--run-date",
        type=day,
        default=today,
        metavar="DAY",
        help="default: today in UTC",
    )


def run_days_options(parser: ArgumentParser) -> None:
    """Add the options for a range of run dates; see :func:`run_days_from_args`."""
    run_date_option(parser)
    parser.add_argument(
        "--since",
        type=day,
        metavar="DAY",
        help="take all run days from this one up to the run date",
    )


def run_days_from_args(args: Namespace) -> tuple[date, date]:
    """Return the inclusive start and end dates from the arguments added by :func:`run_days_options`."""
    if args.since and args.since > args.run_date:
        raise SystemExit(f"--since {args.since} is after the run date {args.run_date}.")
    return args.since or args.run_date, args.run_date


def output_options(parser: ArgumentParser) -> None:
    """Add the options for writing or printing a result; see :func:`write_or_show`."""
    group = parser.add_argument_group("output")
    group.add_argument(
        "--output", metavar="PATH", help="write the whole result to this new folder"
    )
    group.add_argument(
        "--format",
        choices=_FORMATS,
        default=PARQUET.name,
        help="of the files (default: %(default)s)",
    )
    group.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="to print otherwise (default: %(default)s)",
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` to the output path, which must not exist yet, or print its first rows if no path is given."""
    if args.output:
        df.write.format(args.format).options(
            **_FORMATS[args.format].write_options
        ).save(args.output)
    else:
        df.show(args.show, truncate=False)
