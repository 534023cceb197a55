"""Tests that range-bucketed running aggregates match a full scan of each key's rows."""

import math
from random import Random

from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, frame
from tillhouse.operators.running import (
    After,
    Before,
    Overall,
    as_of_join,
    exact_percentile,
    numbered,
    with_running_aggregates,
    compute_value_ranks,
)

KEYS = ["busy", "busy", "busy", "quiet", "", None]


def test_running_aggregates_carry_across_buckets(strained):
    rng = Random(1)
    rows = [
        (rng.choice(KEYS), position, rng.randrange(9))
        for position in rng.sample(range(500), 120)
    ]
    value = F.col("value")
    result = with_running_aggregates(
        frame(strained, rows, "key string, place int, value int"),
        ["key"],
        ["place"],
        F.floor(F.col("place") / 30),
        earlier=Before(F.sum, value),
        later=After(F.min, value),
        overall=Overall(F.sum, value),
    )

    def compute_aggregates(key, position):
        preceding = [row[2] for row in rows if row[0] == key and row[1] < position]
        following = [row[2] for row in rows if row[0] == key and row[1] > position]
        return (
            sum(preceding) if preceding else None,
            min(following, default=None),
            sum(row[2] for row in rows if row[0] == key),
        )

    assert_same_rows(result, [(*row, *compute_aggregates(*row[:2])) for row in rows])


def test_percentiles_are_exact_across_full_double_range(strained):
    rng = Random(2)
    values = [
        -math.inf,
        -1e300,
        -3.0,
        -1e-300,
        0.0,
        1.0,
        1.0,
        1.0001,
        1.0002,
        7.5,
        1e300,
        math.inf,
    ]
    rows = [(rng.choice(KEYS), rng.choice(values)) for _ in range(101)]
    percents = (1, 25, 50, 99)
    ranks_df = compute_value_ranks(
        frame(strained, rows, "key string, value double"), ["key"], "value"
    )
    result = ranks_df.groupBy("key").agg(
        *(exact_percentile("value", percent) for percent in percents)
    )

    def compute_percentiles(key):
        sorted_values = sorted(value for row_key, value in rows if row_key == key)
        return [
            sorted_values[math.ceil(len(sorted_values) * percent / 100) - 1]
            for percent in percents
        ]

    assert_same_rows(result, [(key, *compute_percentiles(key)) for key in set(KEYS)])


def test_as_of_join_matches_latest_record_at_or_before_event_time(strained):
    rng = Random(3)
    history = [
        (rng.choice(KEYS[:4]), at(30 * rng.randrange(3, 20)), rng.randrange(5))
        for _ in range(25)
    ]
    events = [(rng.choice(KEYS[:5]), at(30 * rng.randrange(24))) for _ in range(60)]
    result = as_of_join(
        frame(strained, events, "key string, t timestamp"),
        frame(strained, history, "key string, t timestamp, label int"),
        "key",
        "t",
    )

    def lookup_as_of(key, ts):
        key_history = [row[1:] for row in history if row[0] == key]
        no_match = (None, None)
        return (
            *max((row for row in key_history if row[0] <= ts), default=no_match),
            min(key_history, default=no_match)[0],
        )

    assert_same_rows(
        result.select(
            "key",
            "t",
            F.col("latest.t").alias("since"),
            "latest.label",
            F.col("earliest.t").alias("first"),
        ),
        [(*event, *lookup_as_of(*event)) for event in events],
    )


def test_row_numbers_are_consecutive_across_range_partitions(strained):
    values = Random(4).sample(range(1000), 200)
    result = numbered(
        frame(strained, zip(values), "value int"), [F.desc("value")], "place"
    )
    assert_same_rows(
        result,
        [
            (value, row_number)
            for row_number, value in enumerate(sorted(values, reverse=True), 1)
        ],
    )
