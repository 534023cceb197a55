"""Tests that written data round-trips unchanged and rebalancing produces well-sized files."""

import math
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, list_data_files, frame
from tillhouse.sinks.folders import (
    rebalance_by_partition,
    overwrite_partitions,
    publish,
)
from tillhouse.sources.folders import CSV


def test_csv_round_trip_is_lossless_and_distinguishes_null_from_empty_string(
    strained, tmp_path
):
    texts = [None, "", " padded ", '""', "a,b\\", "two\r\nlines", "#", "null", "text"]
    numbers = [None, math.nan, -math.inf, 5e-324, 0.1 + 0.2]
    rows = [
        (text, number, at(microseconds=1)) for text in texts for number in numbers
    ] + [(None, None, None)]
    published_df = publish(
        frame(strained, rows, "text string, number double, t timestamp"),
        str(tmp_path / "csv"),
        CSV,
    )
    assert_same_rows(published_df, rows)


def test_rebalance_coalesces_small_partition_and_splits_large_partition(
    strained, tmp_path
):
    strained.conf.set("spark.sql.shuffle.partitions", "50")
    strained.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    df = strained.range(0, 100_000, numPartitions=8).withColumn(
        "day", F.expr("if(id % 100 = 0, 'small', 'large')")
    )
    overwrite_partitions(rebalance_by_partition(df, ["day"]), str(tmp_path), ["day"])
    file_counts = Counter(str(Path(name).parent) for name in list_data_files(tmp_path))
    assert file_counts == {"day=small": 1, "day=large": 8}
