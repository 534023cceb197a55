"""Partitioned Parquet tables that support in-place merges and upserts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.operators.columns import join_null_safe
from tillhouse.sinks.folders import (
    rebalance_by_partition,
    overwrite_partitions,
    collect_partition_values,
    publish,
)
from tillhouse.sources.folders import read_folder, read_partitions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MutableTable:
    """A plain Parquet table with read-modify-write updates. Assumes one writer at a time.

    Spark's overwrite is not atomic across partitions, so a failure midway could lose unrecoverable rows.
    New data is therefore staged next to the table and marked as pending before the overwrite, and
    every subsequent update first completes any pending overwrite.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str]

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the table does not exist."""
        return read_folder(self.spark, self.path, schema)

    def recover(self) -> None:
        """Complete any overwrite left pending by an interrupted run."""
        pending_path = storage.exists(self.spark, self._note) and storage.read_text(
            self.spark, self._note
        )
        if pending_path:
            self.overwrite(self.spark.read.parquet(pending_path))
            storage.write_text(self.spark, self._note, "")
            log.warning(
                "Completed an interrupted change of %s; %s is no longer needed.",
                self.path,
                pending_path,
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df`` without staging. The data must be recomputable without this table."""
        overwrite_partitions(
            rebalance_by_partition(df, self.partition_by), self.path, self.partition_by
        )

    def rewrite(self, df: DataFrame) -> None:
        """Stage ``df``, then overwrite its partitions. Call :meth:`recover` before deriving it from this table."""
        with storage.staging_folder(self.spark, self._staging) as folder:
            staged_df = publish(df, folder)
            storage.write_text(self.spark, self._note, folder)
            self.overwrite(staged_df)
            storage.write_text(self.spark, self._note, "")

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions present in ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

        Only affected partitions are read. ``merge_fn`` must be idempotent when the same changes are replayed.
        """
        self.recover()
        if not storage.exists(self.spark, self.path):
            self.overwrite(changes_df)
            return
        partition_col = self.partition_by[0]
        # Materialize the changes: they are reused, and a stateful stream's output must be computed only once.
        with storage.staging_folder(self.spark, self._staging) as folder:
            staged_df = publish(changes_df, folder)
            affected_partitions = collect_partition_values(staged_df, partition_col)
            if affected_partitions:
                self.rewrite(
                    merge_fn(
                        read_partitions(
                            self.spark,
                            self.path,
                            staged_df.schema,
                            partition_col,
                            affected_partitions,
                        ),
                        staged_df,
                    )
                )

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes_df``, matching existing rows on ``keys``. A key must not move between partitions."""
        self.merge(
            changes_df,
            lambda existing_df, new_df: join_null_safe(
                existing_df, new_df.select(*keys), keys, "left_anti"
            ).unionByName(new_df),
        )

    @property
    def _staging(self) -> str:
        return f"{self.path}.staging"

    @property
    def _note(self) -> str:
        return f"{self._staging}/pending"
