"""Fault injection fixtures that crash jobs partway through a write."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from tillhouse import storage
from tillhouse.sinks import mutable


@contextmanager
def _inject_crash(module, name, last_act):
    """Patch ``name`` to call ``last_act`` with the same arguments and then raise; assert that the block crashes."""

    def crash(*args):
        last_act(*args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, name, crash)
        yield


@pytest.fixture
def dying_mid_swap():
    """Provide a context that crashes a job after Spark drops a table's old partitions but before it commits new ones."""

    def delete_partition_files(df, path, partition_by):
        for values in df.select(*partition_by).distinct().collect():
            partition_dir = Path(
                path, *(f"{name}={value}" for name, value in zip(partition_by, values))
            )
            for file in partition_dir.glob("part-*"):
                file.unlink()

    return lambda: _inject_crash(
        mutable, "overwrite_partitions", delete_partition_files
    )


@pytest.fixture
def dying_mid_change():
    """Provide a context that crashes a job right after it moves one table's new files into place."""
    return lambda: _inject_crash(storage, "move_files", storage.move_files)


@pytest.fixture
def dying_with_days_vacated():
    """Provide a context that crashes a job after it clears the target day partitions but before it moves new files in."""
    return lambda: _inject_crash(storage, "move_files", lambda *_: None)
