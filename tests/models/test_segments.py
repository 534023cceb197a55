"""Evaluate customer segments against a revenue-quintile baseline using within-cluster variance."""

import numpy as np

from tests.support import assert_same_rows, frame, collect_rows, run_reference_sql
from tillhouse.models import segments
from tillhouse.plans.customers import customer_segments

FEATURES_SCHEMA = (
    "user_id string, transaction_count bigint, revenue double, category_count bigint"
)


def squared_centroid_distances(points, labels):
    """Return the squared Euclidean distance from each point to each of the five cluster centroids."""
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segments_beat_revenue_quintiles_and_assign_users_to_nearest_centroid(
    shop, lake
):
    buyers = sorted(
        collect_rows(segments.run(shop.sales(), lake)), key=lambda row: (row[2], row[0])
    )
    points = np.log1p([row[1:4] for row in buyers])
    labels = np.array([row[4] for row in buyers])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    row_indices = np.arange(len(buyers))
    quintiles = row_indices * 5 // len(buyers)

    assert set(labels) == set(range(5))
    distances = squared_centroid_distances(points, labels)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (
        distances[row_indices, labels].sum()
        <= 0.8
        * squared_centroid_distances(points, quintiles)[row_indices, quintiles].sum()
    )


def test_saved_model_assigns_segments_to_new_buyers(spark, lake):
    training_rows = [
        (f"U{i}", 1, 10.0, 1) if i % 2 else (f"U{i}", 50, 9000.0, 1) for i in range(20)
    ]
    segments.fit(frame(spark, training_rows, FEATURES_SCHEMA), segments=2).save(
        spark, lake
    )
    new_buyers_df = frame(
        spark, [("modest", 2, 12.0, 3), ("lavish", 40, 7000.0, 1)], FEATURES_SCHEMA
    )
    assert collect_rows(
        segments.score(new_buyers_df, lake).select("user_id", "segment")
    ) == [("modest", 0), ("lavish", 1)]


def test_buyers_with_identical_features_share_one_segment(spark):
    features_df = frame(
        spark, [(f"U{i}", 3, 0.1, 2) for i in range(7)], FEATURES_SCHEMA
    )
    assert collect_rows(
        segments.fit(features_df).assign(features_df).select("segment").distinct()
    ) == [(0,)]


def test_buyer_features_match_reference_sql_on_edge_cases(spark, odd_folder):
    segments_df = customer_segments(spark, str(odd_folder)).filter(
        "segment BETWEEN 0 AND 4"
    )
    assert_same_rows(
        segments_df.drop("segment"),
        run_reference_sql(customer_segments, odd_folder, "buying_habits"),
    )
