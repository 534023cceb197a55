"""Scalability tests with inputs on which an all-pairs comparison would take hours."""

import json

from pyspark.sql import functions as F

from tests.support import START, assert_same_rows, at, frame, collect_rows
from tillhouse.analytics import click_files, items
from tillhouse.datasets import LINES_SCHEMA
from tillhouse.models import recommendations


def make_skewed_baskets(spark):
    large_baskets_df = spark.range(100_000).selectExpr(
        "string(id % 2) AS user_id",
        "timestamp_seconds(0) AS created_at",
        "lpad(string(id div 2), 5, '0') AS item_id",
    )
    return large_baskets_df.unionByName(
        frame(
            spark,
            [("small", at(), "00003"), ("small", at(), "other")],
            large_baskets_df.schema,
        )
    )


def test_identical_large_baskets_form_one_cluster(spark):
    clusters_df = (
        items.cluster_items(make_skewed_baskets(spark))
        .groupBy("family_id", "family_size")
        .count()
    )
    assert_same_rows(clusters_df, [("00000", 50_000, 50_000), ("other", 1, 1)])


def test_recommends_first_ten_cooccurring_items_from_large_baskets(spark):
    recommendations_df = recommendations.recommend(make_skewed_baskets(spark)).drop(
        "score"
    )
    expected_top_ten = [
        ("small", rank, f"{item:05}")
        for rank, item in enumerate([0, 1, 2, *range(4, 11)], 1)
    ]
    assert_same_rows(
        recommendations_df, [("0", 1, "other"), ("1", 1, "other"), *expected_top_ten]
    )


def test_key_drift_uses_last_value_type_per_key_in_wide_json_record(spark):
    json_line = json.dumps({f"k{i}": i for i in range(50_000)})[:-1] + ', "k7": null}'
    drift_df = click_files.key_drift(
        frame(spark, [("file", 1, json_line, START)], LINES_SCHEMA)
    )
    type_counts_df = drift_df.groupBy("value_kind").agg(F.count("*"), F.min("key_name"))
    assert sorted(collect_rows(type_counts_df)) == [
        ("null", 1, "k7"),
        ("number", 49_999, "k0"),
    ]
