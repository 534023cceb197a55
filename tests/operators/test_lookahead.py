"""Tests that time-bucketed lookahead matches a full scan of each key's rows."""

import re
from datetime import timedelta
from random import Random

from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, frame, physical_plan, collect_rows
from tillhouse.operators.lookahead import with_forward_sums, with_next

LOOKAHEAD_WINDOW = timedelta(minutes=10)
BURSTS = [("a", 20), ("a", 30), (None, 48)]


def generate_keyed_timestamps(seed, count):
    """Sample (key, timestamp) pairs that are often exactly or almost one window apart. Some predate the epoch."""
    rng = Random(seed)
    timestamps = [
        at(5 * step, microseconds=micros, days=day)
        for step in range(30)
        for micros in (0, 1)
        for day in (0, -30000)
    ]
    return rng.sample(
        [(key, ts) for key in ("a", "b", None) for ts in timestamps], count
    )


def make_skewed_burst_df(spark):
    """Set 16 shuffle partitions and return a DataFrame with a third of its rows on key 0 within one second."""
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    return spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key",
        "timestamp_micros(if(id % 3 = 0, id, id * 10000000)) AS t",
        "0 AS tie",
        "1 AS n",
    )


def reference_lookahead_sums(rows):
    def sum_window(key, ts):
        return sum(
            amount
            for row_key, row_ts, amount in rows
            if row_key == key and ts <= row_ts < ts + LOOKAHEAD_WINDOW
        )

    return [(*row, sum_window(*row[:2])) for row in rows]


def test_next_row_is_limited_to_lookahead_window(strained):
    rows = [
        (key, ts, tie)
        for i, (key, ts) in enumerate(generate_keyed_timestamps(1, 120))
        for tie in range(1 + i % 2)
    ]
    result = with_next(
        frame(strained, rows, "key string, t timestamp, tie int"),
        "key",
        "t",
        ["tie"],
        LOOKAHEAD_WINDOW,
    )

    def find_next_tiebreaker(key, ts, tie):
        following = [
            row[1:]
            for row in rows
            if row[0] == key and row[1:] > (ts, tie) and row[1] <= ts + LOOKAHEAD_WINDOW
        ]
        return min(following)[1] if following else None

    assert_same_rows(
        result.withColumn("next", result["next.tie"]),
        [(*row, find_next_tiebreaker(*row)) for row in rows],
    )


def test_with_next_spreads_hot_key_burst_across_partitions(strained):
    skewed_df = make_skewed_burst_df(strained)
    result = with_next(skewed_df, "key", "t", ["tie"], LOOKAHEAD_WINDOW).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        size
        for _, size in collect_rows(
            result.filter("key = 0").groupBy("task").agg(F.count("next"))
        )
    ]
    assert sum(partition_sizes) == 9_999 and max(partition_sizes) < 4_000


def test_integer_forward_sums_exclude_window_end(strained):
    rows = [
        (*event, 1 + i % 3) for i, event in enumerate(generate_keyed_timestamps(3, 200))
    ]
    result = with_forward_sums(
        frame(strained, rows, "key string, t timestamp, n bigint"),
        "key",
        "t",
        LOOKAHEAD_WINDOW,
        ahead="n",
    )
    assert_same_rows(result, reference_lookahead_sums(rows))


def test_double_forward_sums_exclude_window_end_and_keep_precision_near_large_values(
    strained,
):
    rows = [
        (*event, 1e18 if i % 20 == 0 else 0.01 * i)
        for i, event in enumerate(generate_keyed_timestamps(2, 200))
    ]
    result = with_forward_sums(
        frame(strained, rows, "key string, t timestamp, x double"),
        "key",
        "t",
        LOOKAHEAD_WINDOW,
        ahead="x",
    )
    assert_same_rows(result, reference_lookahead_sums(rows))


def test_forward_sums_span_sparse_and_dense_time_buckets(strained):
    bursts = [
        (key, at(minute, seconds=second + 0.5))
        for key, minute in BURSTS
        for second in range(200)
    ]
    rows = [
        (*event, 1 + i % 3)
        for i, event in enumerate([*generate_keyed_timestamps(4, 200), *bursts])
    ]
    result = with_forward_sums(
        frame(strained, rows, "key string, t timestamp, n bigint"),
        "key",
        "t",
        LOOKAHEAD_WINDOW,
        ahead="n",
    )
    assert_same_rows(result, reference_lookahead_sums(rows))


def test_forward_sums_spread_hot_key_burst_across_partitions(strained):
    result = with_forward_sums(
        make_skewed_burst_df(strained), "key", "t", LOOKAHEAD_WINDOW, ahead="n"
    )
    burst_df = result.withColumn("task", F.spark_partition_id()).filter("key = 0")
    assert sorted(collect_rows(burst_df.select("ahead"))) == [
        (count,) for count in range(1, 10_001)
    ]
    assert (
        max(
            size
            for _, size in collect_rows(
                burst_df.groupBy("task").agg(F.count_if(F.col("ahead") > 0))
            )
        )
        < 4_000
    )


def test_non_skewed_rows_are_shuffled_once_without_replication(strained):
    df = strained.range(6_000).selectExpr(
        "id % 3000 AS key", "timestamp_millis(id) AS t", "id % 2 AS n"
    )
    result = with_forward_sums(df, "key", "t", LOOKAHEAD_WINDOW, ahead="n").select(
        "key", "ahead"
    )
    assert_same_rows(
        result,
        [(key, remaining * (key % 2)) for key in range(3000) for remaining in (1, 2)],
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=(.*)\)", physical_plan(result)
    )
    assert list(map(float, shuffle_row_counts)) == [6_000]


def test_rows_with_null_timestamp_or_amount_appear_once_for_sparse_and_hot_keys(
    strained,
):
    rows = [
        (key, at(minute), 1) for minute in range(200) for key in ("busy", str(minute))
    ]
    null_cases = [
        (key, ts, None, expected_sum)
        for key in ("busy", "0")
        for ts, expected_sum in [(None, 0), (at(-9.5), 1)]
    ]
    df = frame(
        strained,
        [*rows, *(row[:3] for row in null_cases)],
        "key string, t timestamp, n bigint",
    )
    assert_same_rows(
        with_forward_sums(df, "key", "t", LOOKAHEAD_WINDOW, ahead="n"),
        [*reference_lookahead_sums(rows), *null_cases],
    )


def test_forward_sums_handle_mixed_sparse_steady_and_bursty_keys(strained):
    sparse = [
        (key, at(minute))
        for key in [None, "", *map(str, range(150))]
        for minute in (-1, 8, 9)
    ]
    steady = [("steady", at(minute)) for minute in range(400)]
    bursty = [("bursting", at(9, seconds=second)) for second in range(400)]
    rows = [(*event, 1 + i % 3) for i, event in enumerate([*sparse, *steady, *bursty])]
    result = with_forward_sums(
        frame(strained, rows, "key string, t timestamp, n bigint"),
        "key",
        "t",
        LOOKAHEAD_WINDOW,
        ahead="n",
    )
    assert_same_rows(result, reference_lookahead_sums(rows))


def test_forward_sums_spread_steady_hot_key_across_partitions(strained):
    strained.conf.set("spark.sql.shuffle.partitions", "16")
    skewed_df = strained.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "timestamp_seconds(id * 9) AS t", "1 AS n"
    )
    result = with_forward_sums(
        skewed_df, "key", "t", LOOKAHEAD_WINDOW, ahead="n"
    ).withColumn("task", F.spark_partition_id())
    partition_sizes = collect_rows(
        result.filter("key = 0").groupBy("task").agg(F.count_if(F.col("ahead") > 0))
    )
    assert (
        sum(size for _, size in partition_sizes) == 10_000
        and max(size for _, size in partition_sizes) < 2_000
    )
