"""Tests that a table of deltas returns the latest row per key and is compacted into a few directories."""

from pathlib import Path
from random import Random

from tests.support import assert_same_rows, list_data_files, frame
from tillhouse.sinks import deltas


def test_compaction_and_batch_replay_preserve_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deltas, "_FAN_IN", 2)
    table = deltas.DeltaTable(
        spark, str(tmp_path), "key int, value int", keys=["key"], order=["key"]
    )
    assert table.read().isEmpty()
    rng, current = Random(1), {}
    for batch_id in range(9):
        changes = [
            (key, rng.choice([None, batch_id]), rng.random() < 0.3)
            for key in rng.sample(range(9), 3)
        ]
        for _ in range(1 + (batch_id == 3)):
            table.write(
                frame(spark, changes, "key int, value int, removed boolean"), batch_id
            )
        previous = current
        current = current | {key: (value, removed) for key, value, removed in changes}

    for snapshot_df, expected in [(table.read(), current), (table.before(8), previous)]:
        assert_same_rows(
            snapshot_df,
            [(key, value) for key, (value, removed) in expected.items() if not removed],
        )
    assert len({Path(name).parent for name in list_data_files(tmp_path)}) == 4
