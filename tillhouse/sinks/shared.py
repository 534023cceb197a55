"""Multi-writer tables with all-or-nothing commits across folders.

Spark writes each change to a staging folder. Writing the pending marker is the commit point; the change's steps can
then be replayed until they succeed. Each writer takes an exclusive lock and first completes any interrupted commit.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import storage
from tillhouse.lake import RUN_DAY_COLUMNS, day_partition_path
from tillhouse.runtime import run_in_parallel
from tillhouse.sinks.folders import overwrite_folder
from tillhouse.sources.folders import PARQUET, FileFormat, create_empty_df

_held_paths: ContextVar[tuple[str, ...]] = ContextVar("held_paths", default=())


@dataclass(frozen=True)
class StagedChange:
    """A set of writes staged in ``folder``. They take effect only when :meth:`SharedTable.change` commits."""

    folder: str
    steps: list[list] = field(default_factory=list)

    def add(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        file_by: Sequence[str] = (),
    ) -> None:
        """Stage an append of ``df`` to the table at ``path``, with separate files for each ``file_by`` value."""
        staging_path = self._new_folder()
        staging_partition_cols = [*partition_by, *file_by]
        overwrite_folder(df, staging_path, file_format, staging_partition_cols)
        self.steps.append(
            ["move", staging_path, path, len(staging_partition_cols), len(partition_by)]
        )

    def replace_days(
        self,
        df: DataFrame,
        path: str,
        days: Iterable[date],
        preserve_min_bytes: Mapping[date, int] | None = None,
    ) -> None:
        """Stage an overwrite of the given run-day partitions. ``df`` may be derived from the table at ``path``.

        ``preserve_min_bytes`` maps days to a size threshold; existing files of at least that size are preserved.
        """
        staging_path = self._new_folder()
        overwrite_folder(df, staging_path, partition_by=RUN_DAY_COLUMNS)
        self.steps.append(
            [
                "replace",
                staging_path,
                path,
                {day.isoformat(): (preserve_min_bytes or {}).get(day) for day in days},
            ]
        )

    def note(self, path: str, content: object) -> None:
        """Stage a write that creates or overwrites a small JSON file."""
        self.steps.append(["write", path, json.dumps(content)])

    def _new_folder(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SharedTable:
    """A multi-writer table at ``path`` and any related data committed with it, such as its rejects."""

    spark: SparkSession
    path: str

    @contextmanager
    def held(self) -> Iterator[None]:
        """Hold the table's reentrant write lock, completing any pending commit before entering the block."""
        if self.path in _held_paths.get():
            yield
            return
        with storage.exclusive(self.spark, f"{self.path}.staging/writers"):
            token = _held_paths.set((*_held_paths.get(), self.path))
            try:
                self._finish_pending()
                yield
            finally:
                _held_paths.reset(token)

    @contextmanager
    def change(self) -> Iterator[StagedChange]:
        """Lock the table, yield a :class:`StagedChange` and commit it if the block succeeds."""
        with self.held(), storage.staging_folder(
            self.spark, f"{self.path}.staging"
        ) as folder:
            change = StagedChange(folder)
            yield change
            if change.steps:
                storage.write_text(
                    self.spark, f"{folder}/steps.json", json.dumps(change.steps)
                )
                storage.write_text(self.spark, self._note, f"{folder}/steps.json")
                self._finish_pending()

    def _finish_pending(self) -> None:
        manifest_path = storage.exists(self.spark, self._note) and storage.read_text(
            self.spark, self._note
        )
        if manifest_path:
            handlers = {
                "move": storage.move_files,
                "replace": _replace_days,
                "write": storage.write_text,
            }
            for action, *args in json.loads(
                storage.read_text(self.spark, manifest_path)
            ):
                handlers[action](self.spark, *args)
            storage.write_text(self.spark, self._note, "")

    @property
    def _note(self) -> str:
        return f"{self.path}.staging/pending-change"


def truncate_day(spark: SparkSession, path: str, run_date: date) -> None:
    """Truncate one run-day partition. Uses a partitioned write to avoid leaving an empty data file."""
    overwrite_folder(
        create_empty_df(spark, "value int, part int"),
        day_partition_path(path, run_date),
        partition_by=["part"],
    )


def _replace_days(
    spark: SparkSession, staged: str, path: str, days: Mapping[str, int | None]
) -> None:
    def clear_partition(iso_date: str) -> None:
        day = date.fromisoformat(iso_date)
        if days[iso_date]:
            storage.move_files(
                spark,
                day_partition_path(path, day),
                day_partition_path(staged, day),
                min_bytes=days[iso_date],
            )
        truncate_day(spark, path, day)

    # A retry must not truncate the partitions again once staged files have started moving into them.
    if not storage.exists(spark, cleared_marker := f"{staged}/_vacated"):
        run_in_parallel(spark, clear_partition, days)
        storage.write_text(spark, cleared_marker, "")
    storage.move_files(spark, staged, path, len(RUN_DAY_COLUMNS), len(RUN_DAY_COLUMNS))
