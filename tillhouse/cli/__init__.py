"""Command-line interface with one subcommand for each job, stream and report type."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tillhouse.cli import curation, ingestion, reports, streams
from tillhouse.session import build_session, local_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all commands. The parsed arguments hold the selected command's handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="tillhouse",
        description="Batch and stream jobs for a web shop's data lake.",
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (ingestion, curation, streams, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    with local_session(args.cores) if args.cores else build_session() as spark:
        args.run(spark, args)
