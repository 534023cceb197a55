"""Materialize a streaming aggregation as a curated table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.lake import Lake
from tillhouse.pace import TriggerConfig
from tillhouse.sinks.mutable import MutableTable
from tillhouse.streaming.control import start_foreach_batch, state_on_disk


@dataclass(frozen=True)
class LiveTable:
    """A Parquet table with one current row per key.

    Spark's state store holds the running totals and emits those updated by each micro-batch. Updates replace the
    stored rows instead of incrementing them, so replaying a batch is idempotent.
    """

    name: str
    schema: str
    keys: Sequence[str]
    partition_column: str

    def follow(
        self,
        aggregated_df: DataFrame,
        partition_expr: Column,
        lake: Lake,
        pace: TriggerConfig,
    ) -> StreamingQuery:
        """Start upserting ``aggregated_df`` into the table. Each batch rewrites only partitions with updated keys."""

        def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
            self._table(updates_df.sparkSession, lake).upsert(updates_df, self.keys)

        output_df = aggregated_df.withColumn(self.partition_column, partition_expr)
        with state_on_disk(aggregated_df.sparkSession):
            return start_foreach_batch(
                output_df,
                upsert_batch,
                lake.checkpoint_path(self.name),
                pace,
                output_mode="update",
            )

    def read(self, spark: SparkSession, lake: Lake) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self._table(spark, lake).read(self.schema)

    def _table(self, spark: SparkSession, lake: Lake) -> MutableTable:
        return MutableTable(
            spark, lake.curated_path(self.name), [self.partition_column]
        )
