"""Reporting commands: standard reports, raw file audits, ad-hoc SQL and predefined queries (plans)."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import click_files, csv_files, revenue, traffic
from tillhouse.cli.options import (
    Commands,
    add_command,
    day,
    write_or_show,
    lake_from_args,
    lake_options,
    landing_option,
    output_options,
)
from tillhouse.datasets import CLICKS, TRANSACTIONS, USERS, Dataset
from tillhouse.operators.validation import filter_sales
from tillhouse.plans.index import Plan, discover_plans, get_plan_settings
from tillhouse.sinks import catalog
from tillhouse.sources.processed import read_all_days, read_day
from tillhouse.sources.raw_files import read_numbered_lines
from tillhouse.sources.relational import Database, read_table

_Reader = Callable[[Dataset], DataFrame]

_REPORTS: dict[str, Callable[[_Reader], DataFrame]] = {
    "recent-clicks": lambda read_dataset: traffic.sort_by_recency(read_dataset(CLICKS)),
    "peak-hours": lambda read_dataset: traffic.activity_by_hour(read_dataset(CLICKS)),
    "revenue-by-country": lambda read_dataset: revenue.by_country(
        filter_sales(read_dataset(TRANSACTIONS)), read_dataset(USERS)
    ),
}
_AUDITS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "click-rejects": click_files.rejects_with_source,
    "click-keys": click_files.key_drift,
    "user-lines": lambda lines: csv_files.count_lines_by_category(lines, USERS),
    "transaction-lines": lambda lines: csv_files.count_lines_by_category(
        lines, TRANSACTIONS
    ),
}


def add_commands(subparsers: Commands) -> None:
    """Register the reporting subcommands."""
    parser = add_command(subparsers, "report", _report, lake_options, output_options)
    parser.add_argument("report", choices=_REPORTS)
    parser.add_argument(
        "--run-date", type=day, metavar="DAY", help="read only this run day"
    )

    add_command(
        subparsers, "database-report", _database_report, output_options
    ).add_argument("report", choices=_REPORTS)

    parser = add_command(subparsers, "audit", _audit, output_options)
    parser.add_argument("audit", choices=_AUDITS)
    parser.add_argument("files", help="a file, folder or glob")

    add_command(subparsers, "sql", _run_sql, lake_options, output_options).add_argument(
        "query"
    )

    plan_subparsers = add_command(subparsers, "plan", _run_plan).add_subparsers(
        title="plans", metavar="NAME", required=True
    )
    for name, plan in discover_plans().items():
        _add_plan_options(
            plan_subparsers.add_parser(
                name, help=plan.__doc__.splitlines()[0], description=plan.__doc__
            ),
            plan,
        )


def _add_plan_options(parser: ArgumentParser, plan: Plan) -> None:
    parser.set_defaults(plan=plan)
    landing_option(parser)
    output_options(parser)
    for name, default in get_plan_settings(plan).items():
        arg_type = day if isinstance(default, date) else type(default)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            default=default,
            help="default: %(default)s",
        )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a standard report over the processed zone."""
    lake = lake_from_args(args)

    def read_dataset(dataset: Dataset) -> DataFrame:
        return (
            read_day(spark, lake, dataset, args.run_date)
            if args.run_date
            else read_all_days(spark, lake, dataset)
        )

    write_or_show(_REPORTS[args.report](read_dataset), args)


def _database_report(spark: SparkSession, args: Namespace) -> None:
    """Run a standard report over the relational tables."""
    database = Database.from_environment()
    write_or_show(
        _REPORTS[args.report](
            lambda dataset: read_table(spark, database, dataset.relational_table)
        ),
        args,
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Audit raw text files line by line."""
    write_or_show(_AUDITS[args.audit](read_numbered_lines(spark, args.files)), args)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the processed zone's tables: users, transactions and clickstreams."""
    lake = lake_from_args(args)
    catalog.declare_tables(spark, lake)
    spark.catalog.setCurrentDatabase(lake.database)
    write_or_show(spark.sql(args.query), args)


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over the landing tables."""
    settings = {name: getattr(args, name) for name in get_plan_settings(args.plan)}
    write_or_show(args.plan(spark, args.landing, **settings), args)
