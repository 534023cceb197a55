"""A keyed merge-on-read table where each micro-batch writes only its changed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.sinks.folders import rebalance_by_partition, overwrite_folder
from tillhouse.sources.folders import read_folder

# Part of the storage layout: changing it requires a new table.
_FAN_IN = 8


@dataclass(frozen=True)
class DeltaTable:
    """A versioned Parquet table with the given ``schema``, where the latest row per ``keys`` is current.

    Deltas use tiered compaction: every eight are merged into one folder at the next level, and their folders are
    reused. A row is therefore rewritten once per level, and each level has at most seven folders.
    A batch never writes to a folder it reads, so it is safe to retry.

    Files are clustered by the ``order`` columns, which enables data skipping for filters on the first one.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str]

    def read(self) -> DataFrame:
        """Return the snapshot as of the last committed batch."""
        marker_paths = [
            path for path in map(self._note, (0, 1)) if storage.exists(self.spark, path)
        ]
        return self.before(
            max(
                (
                    int(storage.read_text(self.spark, path) or 0)
                    for path in marker_paths
                ),
                default=0,
            )
        )

    def before(
        self, batch_id: int, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the snapshot immediately before ``batch_id``.

        ``prefilter`` runs before deduplication. If it keeps a version, it must keep all later versions of that key.
        """
        versions_df = self._versions(self._folders(batch_id))
        return (
            self._latest(prefilter(versions_df) if prefilter else versions_df)
            .filter("NOT removed")
            .drop("batch_id", "removed")
        )

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, one row per key. Rows whose optional ``removed`` column is true are tombstones."""
        if "removed" not in changes_df.columns:
            changes_df = changes_df.withColumn("removed", F.lit(False))
        delta_df = changes_df.withColumn("batch_id", F.lit(batch_id)).to(
            self._versions([]).schema
        )
        folders_before = set(self._folders(batch_id))
        folders_after = set(self._folders(batch_id + 1))
        if folders_to_compact := sorted(folders_before - folders_after):
            delta_df = self._latest(
                delta_df.unionByName(self._versions(folders_to_compact))
            )
        (target_folder,) = folders_after - folders_before
        overwrite_folder(
            rebalance_by_partition(delta_df, self.order[:1]).sortWithinPartitions(
                *self.order
            ),
            target_folder,
        )
        storage.write_text(self.spark, self._note(batch_id), str(batch_id + 1))
        if batch_id == 0:
            # Reset the other commit marker so a new stream does not inherit a previous stream's batch count.
            storage.write_text(self.spark, self._note(1), "0")

    def _folders(self, batch_count: int) -> list[str]:
        """Return the folders for the first ``batch_count`` batches. Each base-8 digit is one level's folder count."""
        digits = [
            batch_count // _FAN_IN**level % _FAN_IN
            for level in range(batch_count.bit_length())
        ]
        return [
            f"{self.path}/level={level}/slot={slot}"
            for level, digit in enumerate(digits)
            for slot in range(digit)
        ]

    def _note(self, batch_id: int) -> str:
        """Return a batch's commit marker path. Two markers alternate so one is intact while the other is written."""
        return f"{self.path}/_batches.{batch_id % 2}"

    def _versions(self, folders: Sequence[str]) -> DataFrame:
        return read_folder(
            self.spark,
            self.path,
            f"{self.schema}, batch_id bigint, removed boolean",
            only=folders,
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "batch_id").alias(name)
            for name in versions_df.columns
            if name not in self.keys
        ]
        return (
            versions_df.groupBy(*self.keys)
            .agg(*latest_values)
            .select(*versions_df.columns)
        )
