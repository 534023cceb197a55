"""Tests that candidate pruning preserves all frequent item pairs."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, frame
from tillhouse.operators.baskets import BLOCK_ITEMS, find_frequent_pairs

SCHEMA = "basket int, item_id string"


@pytest.mark.parametrize("block_items", [3, BLOCK_ITEMS])
def test_frequent_pairs_match_brute_force(strained, block_items):
    rng = Random(1)
    items = [f"I{i}" for i in range(25)]
    baskets = [
        sorted(rng.sample(items, size))
        for size in [1, 2, 2, 3, 3, 3, 5, 8] * 4 + [20, 20, 25]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    basket_items_df = frame(
        strained,
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
        SCHEMA,
    )
    assert_same_rows(
        find_frequent_pairs(basket_items_df, block_items),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= 2
        ],
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    large_df = spark.range(100_000).select(
        F.lit(0).alias("basket"), F.col("id").cast("string").alias("item_id")
    )
    small_df = frame(spark, [(1, "1"), (1, "2"), (2, "2"), (2, "elsewhere")], SCHEMA)
    assert_same_rows(
        find_frequent_pairs(large_df.unionByName(small_df)), [("1", "2", 2, 2, 3)]
    )
