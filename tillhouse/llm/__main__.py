"""Run one corpus query, or a chain of stages, over a corpus folder and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import queries, stages
from tillhouse.session import build_session, local_session


def _get_module_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    members = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in members
        if func.__module__ == module.__name__ and func != stages.run_stages
    }


_QUERIES = _get_module_functions(queries)
_STAGES = _get_module_functions(stages)


def build_parser() -> argparse.ArgumentParser:
    """Build the command-line argument parser."""
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument(
        "--corpus",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet and the like",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="a folder that does not exist yet",
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine; leave it out under spark-submit"
    )
    mode = parser.add_mutually_exclusive_group(required=True)
    mode.add_argument(
        "--query", choices=_QUERIES, help="report what one operator makes of every row"
    )
    mode.add_argument(
        "--stages",
        nargs="+",
        choices=_STAGES,
        help="apply these to the documents, in the order given",
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query or stages and write the result as Parquet."""
    if args.query:
        result_df = _QUERIES[args.query](spark, args.corpus)
    else:
        result_df = stages.run_stages(
            spark, [(name, _STAGES[name]) for name in args.stages], args.corpus
        )
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    arguments = build_parser().parse_args()
    with (
        local_session(arguments.cores) if arguments.cores else build_session()
    ) as session:
        run(session, arguments)
