"""Tests that writes to a shared table are serialized and a failed change leaves the table unmodified."""

import os
import time

import pytest

from tests.support import list_data_files, write_lines
from tillhouse.runtime import run_in_parallel
from tillhouse.sinks.shared import SharedTable


def test_concurrent_writers_are_serialized_and_ignore_stale_lock(spark, tmp_path):
    write_lines(tmp_path / "table.staging/writers/dead")
    os.utime(tmp_path / "table.staging/writers/dead", (1e9, 1e9))
    lock_events = []

    def hold_lock(writer_id):
        with SharedTable(spark, f"{tmp_path}/table").held():
            lock_events.append(writer_id)
            time.sleep(0.2)
            lock_events.append(writer_id)

    run_in_parallel(spark, hold_lock, range(3))
    assert lock_events[::2] == lock_events[1::2]


def test_change_that_fails_during_staging_is_not_committed(spark, tmp_path):
    table = SharedTable(spark, f"{tmp_path}/table")
    with pytest.raises(InterruptedError), table.change() as change:
        change.add(spark.range(3), table.path)
        raise InterruptedError
    with table.held():
        assert not list_data_files(table.path)
