"""Readers for landing tables, which store the raw zone as one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.datasets import (
    CLICKS,
    DATASETS,
    DELIVERY_FILES_SCHEMA,
    LINES_SCHEMA,
    STREAM_RECORDS_SCHEMA,
    TRANSACTIONS,
    USERS,
    Dataset,
)
from tillhouse.operators.parsing import parse_lines
from tillhouse.operators.validation import (
    to_processed_rows,
    filter_sales,
    to_timestamped_rows,
    filter_valid_rows,
)
from tillhouse.pace import TriggerConfig


@dataclass(frozen=True)
class LandingZone:
    """A reader for the landing tables in ``folder``. Streams new files if a trigger config is set in ``pace``."""

    spark: SparkSession
    folder: str
    pace: TriggerConfig | None = None

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's unvalidated rows, including ``landed_at``."""
        return self._read(dataset.landing_table, dataset.landed_schema)

    def all_raw(self) -> dict[Dataset, DataFrame]:
        """Read the :meth:`raw` rows of every dataset."""
        return {dataset: self.raw(dataset) for dataset in DATASETS}

    def lines(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's raw file contents, one row per line."""
        return self._read(dataset.lines_table, LINES_SCHEMA)

    def parsed_files(self, datasets: Iterable[Dataset]) -> dict[Dataset, DataFrame]:
        """Parse each dataset's raw lines into its declared columns."""
        return {
            dataset: parse_lines(self.lines(dataset), dataset) for dataset in datasets
        }

    def stream_records(self) -> DataFrame:
        """Read clickstream records with unparsed payloads."""
        return self._read("stream_records", STREAM_RECORDS_SCHEMA)

    def delivery_files(self) -> DataFrame:
        """Read the files written by stream delivery, one row per file."""
        return self._read("delivery_files", DELIVERY_FILES_SCHEMA)

    def users(self) -> DataFrame:
        """Return valid user rows unchanged. A user may have multiple rows."""
        return filter_valid_rows(self.raw(USERS), USERS)

    def sales(self) -> DataFrame:
        """Return valid transactions with a finite total; ``created_at`` is a timestamp, or null if unparseable."""
        return filter_sales(to_processed_rows(self.raw(TRANSACTIONS), TRANSACTIONS))

    def timed_sales(self) -> DataFrame:
        """Return sales with a parseable timestamp."""
        return filter_sales(to_timestamped_rows(self.raw(TRANSACTIONS), TRANSACTIONS))

    def clicks(self) -> DataFrame:
        """Return valid clicks; ``ts`` is a timestamp, or null if unparseable."""
        return to_processed_rows(self.raw(CLICKS), CLICKS)

    def timed_clicks(self) -> DataFrame:
        """Return valid clicks with a parseable timestamp."""
        return to_timestamped_rows(self.raw(CLICKS), CLICKS)

    def clicks_as_sent(self) -> DataFrame:
        """Return valid clicks with the original ``ts`` string, which is used to deduplicate redelivered clicks."""
        return filter_valid_rows(self.raw(CLICKS), CLICKS)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        if self.pace is None:
            return self.spark.read.schema(schema).parquet(
                f"{self.folder}/{table}.parquet"
            )
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return (
            self.pace.reader(self.spark)
            .schema(schema)
            .parquet(f"{self.folder}/{{{table}.parquet}}")
        )
