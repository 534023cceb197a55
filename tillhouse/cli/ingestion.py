"""Commands that ingest raw data into the processed zone, the catalog and the relational database."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse import storage
from tillhouse.cli.options import (
    Commands,
    add_command,
    day,
    write_or_show,
    lake_from_args,
    lake_options,
    landing_option,
    megabytes,
    output_options,
    run_date_option,
    run_days_from_args,
    run_days_options,
)
from tillhouse.datasets import DATASETS, TRANSACTIONS, USERS, Dataset
from tillhouse.functions.csv_fields import CsvDialect
from tillhouse.functions.times import DAY
from tillhouse.jobs import (
    backfill,
    compaction,
    end_to_end,
    new_files,
    processed_to_relational,
    quarantine,
    raw_to_processed,
)
from tillhouse.sinks import catalog
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.processed import has_day
from tillhouse.sources.raw_zone import read_raw_zone
from tillhouse.sources.relational import Database

_DATASETS_BY_TABLE = {dataset.catalog_table: dataset for dataset in DATASETS}


def add_commands(subparsers: Commands) -> None:
    """Register the ingestion subcommands."""
    add_command(
        subparsers,
        "process",
        _process,
        lake_options,
        _add_raw_file_options,
        output_options,
    )
    add_command(
        subparsers,
        "backfill",
        _backfill,
        lake_options,
        landing_option,
        run_days_options,
        output_options,
    )

    parser = add_command(subparsers, "ingest-new", _ingest_new, lake_options)
    parser.add_argument(
        "--run-no",
        type=int,
        required=True,
        help="noted on every row that this run stores",
    )
    parser.add_argument(
        "--run-date",
        type=day,
        metavar="DAY",
        help="default: the day after each file landed",
    )
    parser.add_argument(
        "--tables",
        nargs="+",
        choices=_DATASETS_BY_TABLE,
        default=list(_DATASETS_BY_TABLE),
        help="default: all",
    )

    add_command(subparsers, "replay", _replay, lake_options, run_days_options)
    add_command(subparsers, "declare", _register_tables, lake_options)
    add_command(subparsers, "load", _load_database, lake_options, run_date_option)
    add_command(
        subparsers,
        "files-to-revenue",
        _run_revenue_pipeline,
        lake_options,
        _add_raw_file_options,
        output_options,
    )

    parser = add_command(subparsers, "compact", _compact, lake_options, output_options)
    parser.add_argument("table", choices=_DATASETS_BY_TABLE)
    parser.add_argument(
        "--target-mb",
        dest="target_bytes",
        type=megabytes,
        default=compaction.TARGET_FILE_BYTES,
        metavar="MB",
    )


def _add_raw_file_options(parser: ArgumentParser) -> None:
    run_date_option(parser)
    date_group = parser.add_mutually_exclusive_group()
    date_group.add_argument(
        "--raw-day",
        type=day,
        metavar="DAY",
        help="default: the day before the run date",
    )
    date_group.add_argument(
        "--all-files",
        action="store_true",
        help="read the whole raw zone rather than one day",
    )
    parser.add_argument(
        "--separator",
        help=r"between the fields of all CSV files, \t for a tab; default: by file",
    )
    parser.add_argument(
        "--index-column", action="store_true", help="CSV lines start with a row number"
    )


def _read_raw_files(
    spark: SparkSession, args: Namespace, datasets: Sequence[Dataset]
) -> dict[Dataset, DataFrame]:
    raw_day = None if args.all_files else args.raw_day or args.run_date - DAY
    separator = (args.separator or ",").replace(r"\t", "\t")
    dialect = (
        CsvDialect(separator, args.index_column)
        if args.separator or args.index_column
        else None
    )
    return read_raw_zone(spark, lake_from_args(args).raw, raw_day, dialect, datasets)


def _process(spark: SparkSession, args: Namespace) -> None:
    """Validate a day's raw files and write the valid rows, the rejected rows and a summary."""
    write_or_show(
        raw_to_processed.run(
            spark,
            _read_raw_files(spark, args, DATASETS),
            lake_from_args(args),
            args.run_date,
        ),
        args,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a range of run dates from the landing tables, overwriting only those partitions."""
    write_or_show(
        backfill.run(
            spark,
            LandingZone(spark, args.landing).all_raw(),
            lake_from_args(args),
            run_days_from_args(args),
        ),
        args,
    )


def _ingest_new(spark: SparkSession, args: Namespace) -> None:
    """Incrementally ingest unprocessed raw files, both comma- and tab-separated."""
    new_files.run(
        spark,
        lake_from_args(args),
        args.run_no,
        args.run_date,
        [_DATASETS_BY_TABLE[name] for name in args.tables],
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Reprocess quarantined click lines for the given run dates and move those that are now valid to the click table."""
    quarantine.replay(spark, lake_from_args(args), run_days_from_args(args))


def _register_tables(spark: SparkSession, args: Namespace) -> None:
    """Register the processed zone as external tables in the catalog, including all date partitions."""
    in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    if in_memory and not any(
        key.startswith("spark.sql.catalog.") for key in spark.conf.getAll
    ):
        raise SystemExit(
            "This session's catalog ends with the command. Configure a metastore, or use `sql`."
        )
    catalog.declare_tables(spark, lake_from_args(args))


def _load_database(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the relational tables with the processed data for one run date.

    The connection is configured by TILLHOUSE_JDBC_URL, TILLHOUSE_JDBC_USER and TILLHOUSE_JDBC_PASSWORD.
    """
    lake = lake_from_args(args)
    if not has_day(spark, lake, args.run_date):
        raise SystemExit(
            f"Run day {args.run_date} has not been processed; loading it would only empty the tables."
        )
    processed_to_relational.run(spark, lake, Database.from_environment(), args.run_date)


def _run_revenue_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Process the CSV uploads, load them into the database and report revenue by country from there."""
    database = Database.from_environment()
    raw_dfs = _read_raw_files(spark, args, (USERS, TRANSACTIONS))
    write_or_show(
        end_to_end.files_to_revenue(
            spark, raw_dfs, lake_from_args(args), database, args.run_date
        ),
        args,
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each date partition of a processed table and its quarantine."""
    lake = lake_from_args(args)
    dataset = _DATASETS_BY_TABLE[args.table]
    if storage.exists(spark, lake.quarantine_path(dataset)):
        compaction.compact(
            spark,
            lake.quarantine_path(dataset),
            args.target_bytes,
            beside=lake.dataset_path(dataset),
        )
    write_or_show(
        compaction.compact_dataset(spark, lake, dataset, args.target_bytes), args
    )
