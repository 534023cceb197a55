"""Catalog registration for processed-zone tables, so they can be queried by name in Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse import storage
from tillhouse.datasets import DATASETS, Dataset
from tillhouse.lake import RUN_DAY_COLUMNS, Lake
from tillhouse.sources.processed import with_run_day_fields


def qualified_table_name(lake: Lake, dataset: Dataset) -> str:
    """Return the quoted, qualified name of a dataset's table."""
    return (
        f"{_quote_identifier(lake.database)}.{_quote_identifier(dataset.catalog_table)}"
    )


def create_database(spark: SparkSession, lake: Lake) -> None:
    """Create the lake's database if it does not exist. Its location is separate from the data and stays empty."""
    location = _quote_literal(storage.qualify_path(spark, f"{lake.state}/catalog"))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(lake.database)} LOCATION {location}"
    )


def declare_tables(spark: SparkSession, lake: Lake) -> None:
    """Register missing tables and recover all existing partitions. Safe to call after every run.

    The tables are external, so dropping one does not delete its files.
    """
    create_database(spark, lake)
    for dataset in DATASETS:
        table_name = qualified_table_name(lake, dataset)
        path = lake.dataset_path(dataset)
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table_name} ({with_run_day_fields(dataset.processed_schema).toDDL()})
            USING parquet OPTIONS (compression 'snappy')
            PARTITIONED BY ({", ".join(RUN_DAY_COLUMNS)})
            LOCATION {_quote_literal(storage.qualify_path(spark, path))}
            """)
        refresh_table(spark, lake, dataset)


def refresh_table(spark: SparkSession, lake: Lake, dataset: Dataset) -> None:
    """Recover the partitions and refresh the file listing of a dataset's table, if it is registered."""
    table_name = qualified_table_name(lake, dataset)
    if spark.catalog.tableExists(table_name) and storage.exists(
        spark, lake.dataset_path(dataset)
    ):
        spark.catalog.recoverPartitions(table_name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
