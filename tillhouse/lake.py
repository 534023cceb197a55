"""Data lake layout: the single place that resolves dataset and table names to storage paths."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import SparkSession

from tillhouse.datasets import Dataset
from tillhouse.runtime import new_scratch_folder

RUN_DAY_COLUMNS = ("processed_time_year", "processed_time_month", "processed_time_day")
DEFAULT_DATABASE = "tillhouse"


class IngestionRoute(StrEnum):
    """Routes through which rows are ingested into a processed dataset."""

    DAILY = "daily"
    BACKFILL = "backfill"
    FILES = "files"
    LIVE = "live"
    DELIVERED = "delivered"
    REPLAY = "replay"


def day_partition_path(root: str, run_date: date) -> str:
    """Return the partition path under ``root`` for a run date. Partition values are not zero-padded."""
    values = (run_date.year, run_date.month, run_date.day)
    return "/".join(
        [root, *(f"{name}={value}" for name, value in zip(RUN_DAY_COLUMNS, values))]
    )


@dataclass(frozen=True)
class Lake:
    """Data lake zones for one deployment.

    Attributes:
        raw: files exactly as they were received.
        processed: validated, typed Parquet partitioned by run date, plus each run's rejected rows and summaries.
        curated: aggregates, merged tables and models for dashboards and analysts.
        state: streaming checkpoints and incremental job journals.
        database: the catalog database in which the processed datasets are registered.
    """

    raw: str
    processed: str
    curated: str
    state: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def under(cls, root: str, database: str = DEFAULT_DATABASE) -> Lake:
        """Create a lake with each zone in a subdirectory of ``root``."""
        root = root.rstrip("/")
        return cls(
            f"{root}/raw",
            f"{root}/processed",
            f"{root}/curated",
            f"{root}/state",
            database,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared directory for a one-off run."""
        return cls.under(
            new_scratch_folder(spark, "lake"), f"{DEFAULT_DATABASE}_{uuid.uuid4().hex}"
        )

    def dataset_path(self, dataset: Dataset) -> str:
        """Return the directory for a dataset's valid rows."""
        return f"{self.processed}/{dataset.name}"

    def error_path(self, dataset: Dataset) -> str:
        """Return the directory for rows rejected by a dataset's daily runs."""
        return f"{self.processed}/error/{dataset.name}"

    def quarantine_path(self, dataset: Dataset) -> str:
        """Return the directory for invalid rows that arrive between a dataset's daily runs."""
        return f"{self.error_path(dataset)}_quarantine"

    def taken_files_path(self, dataset: Dataset, route: IngestionRoute) -> str:
        """Return the directory that tracks which raw files a route has ingested into a dataset."""
        return f"{self.processed}/taken_files/{dataset.name}/{route}"

    def processed_path(self, name: str) -> str:
        """Return the directory for any other table in the processed zone."""
        return f"{self.processed}/{name}"

    def curated_path(self, name: str) -> str:
        """Return the directory for a curated table."""
        return f"{self.curated}/{name}"

    def model_path(self, name: str) -> str:
        """Return the file path for a saved model."""
        return f"{self.curated}/models/{name}.json"

    def checkpoint_path(self, name: str) -> str:
        """Return the checkpoint directory for a streaming query."""
        return f"{self.state}/checkpoints/{name}"

    def journal_path(self, name: str) -> str:
        """Return the directory for an incremental job's partial results."""
        return f"{self.state}/journals/{name}"
