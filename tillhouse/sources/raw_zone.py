"""The raw zone's directory layout, and readers that union a day's records from all sources.

``users/yyyy-MM-dd/``, ``transactions/yyyy-MM-dd/``
    CSV uploads.
``yyyy/MM/dd/HH/``
    Click files in JSON Lines format.
``clickstream/yyyy-MM-dd/``
    Files of concatenated stream payloads from an external delivery service.
``clickstream/date=yyyy-MM-dd/``
    Stream records written by :mod:`tillhouse.streaming.delivery`.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillhouse import storage
from tillhouse.datasets import CLICKS, DATASETS, Dataset, build_schema
from tillhouse.functions.csv_fields import COMMA_SEPARATED, CsvDialect
from tillhouse.operators.columns import union_all
from tillhouse.operators.parsing import parse_delivery_files, parse_payloads
from tillhouse.sources import raw_files
from tillhouse.sources.folders import create_empty_df

log = logging.getLogger(__name__)

_ANY_YEAR = "[0-9][0-9][0-9][0-9]"


def build_upload_glob(raw_zone: str, dataset: Dataset, day: date | None = None) -> str:
    """Build a glob matching a dataset's CSV or JSON Lines folders for one day or all days."""
    if dataset.csv_folder:
        return f"{raw_zone}/{dataset.csv_folder}/{day or ''}".rstrip("/")
    return f"{raw_zone}/{day:%Y/%m/%d}/*" if day else f"{raw_zone}/{_ANY_YEAR}/*/*/*"


def get_stream_path(raw_zone: str) -> str:
    """Return the base path for clickstream deliveries."""
    return f"{raw_zone}/{CLICKS.name}"


def read_raw_zone(
    spark: SparkSession,
    raw_zone: str,
    day: date | None = None,
    dialect: CsvDialect | None = COMMA_SEPARATED,
    datasets: Sequence[Dataset] = DATASETS,
) -> dict[Dataset, DataFrame]:
    """Read each dataset's declared columns and ``file_path``. If ``day`` is set, only that day's files are read.

    If ``dialect`` is None, the CSV dialect is detected per file. A dataset with no files gets an empty DataFrame. If
    no dataset has files, the path or day is assumed to be wrong and ``FileNotFoundError`` is raised.
    """
    dfs_by_dataset = {
        dataset: list(_read_dataset_sources(spark, raw_zone, day, dataset, dialect))
        for dataset in datasets
    }
    if not any(dfs_by_dataset.values()):
        raise FileNotFoundError(f"{raw_zone} has no raw files for {day or 'any day'}.")
    for dataset, dfs in dfs_by_dataset.items():
        if not dfs:
            log.warning("%s has no raw files for %s.", dataset.name, day or "any day")
            dfs.append(
                create_empty_df(
                    spark, build_schema(*dataset.schema, file_path=StringType())
                )
            )
    return {
        ds: union_all(df.select(*ds.columns, "file_path") for df in dfs)
        for ds, dfs in dfs_by_dataset.items()
    }


def _read_dataset_sources(
    spark: SparkSession,
    raw_zone: str,
    day: date | None,
    dataset: Dataset,
    dialect: CsvDialect | None,
) -> Iterator[DataFrame]:
    if storage.glob_exists(
        spark, upload_glob := build_upload_glob(raw_zone, dataset, day)
    ):
        yield raw_files.read_records(spark, upload_glob, dataset, dialect)
    if dataset.csv_folder:
        return
    stream_path = get_stream_path(raw_zone)
    if storage.glob_exists(
        spark, delivery_glob := f"{stream_path}/{day or _ANY_YEAR + '-*'}"
    ):
        yield parse_delivery_files(raw_files.read_whole_files(spark, delivery_glob))
    if storage.glob_exists(spark, f"{stream_path}/date={day or '*'}"):
        yield parse_payloads(raw_files.read_landed_records(spark, stream_path, day))
