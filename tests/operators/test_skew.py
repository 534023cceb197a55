"""Tests that salting spreads hot keys across partitions without changing join results."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    frame,
    collect_rows,
    create_session_with_conf,
)
from tillhouse.operators.skew import Salting, salted_join


@pytest.fixture
def rows(strained):
    return frame(
        strained,
        enumerate(["busy"] * 90 + [None] * 20 + ["quiet", "unknown"]),
        "row_no int, key string",
    )


@pytest.fixture
def lookup(strained):
    return frame(
        strained,
        [("busy", 1), ("quiet", 2), (None, 3), ("unused", 4)],
        "key string, value int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    assert_same_rows(
        salted_join(rows, lookup, "key", how), rows.join(lookup, "key", how)
    )


def test_salts_only_hot_keys_in_proportion_to_row_count(rows):
    assert sorted(Salting.measure(rows, "key").salts.values()) == [2, 9]


def test_salt_count_for_single_key_is_independent_of_input_size(strained):
    for size in (120, 120_000):
        assert list(
            Salting.measure(
                strained.range(size).withColumn("key", F.lit(1)), "key"
            ).salts.values()
        ) == [12]


def test_number_of_salted_keys_is_not_capped(spark):
    session = create_session_with_conf(spark, {"spark.sql.shuffle.partitions": "600"})
    assert (
        len(
            Salting.measure(
                session.range(24_000).withColumn("key", F.col("id") % 1200), "key"
            ).salts
        )
        == 1200
    )


def test_salted_join_spreads_hot_key_across_partitions(rows, lookup):
    partition_sizes_df = (
        salted_join(rows, lookup, "key").groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in collect_rows(partition_sizes_df)) < 60
