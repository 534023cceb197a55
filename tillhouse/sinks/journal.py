"""Partial results partitioned by day, so incremental jobs recompute only the days with new rows."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sinks.folders import rebalance_by_partition, overwrite_partitions
from tillhouse.sources.folders import read_partitions


@dataclass(frozen=True)
class Journal:
    """A Parquet table with the given ``schema``, partitioned by ``day_column`` and then by journal entry."""

    spark: SparkSession
    path: str
    schema: StructType
    day_column: str

    def record(self, df: DataFrame) -> None:
        """Write ``df`` by day and ``entry``. Rewriting an entry overwrites its partitions to avoid double counting."""
        overwrite_partitions(
            rebalance_by_partition(df, [self.day_column, "entry"]),
            self.path,
            [self.day_column, "entry"],
        )

    def read_days(self, days: Iterable[str | None]) -> DataFrame:
        """Read the rows of all entries for the given days."""
        return read_partitions(
            self.spark, self.path, self.schema, self.day_column, days
        )
