"""Buyer segmentation by purchase frequency, revenue and category count, using k-means on standardised log features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.lake import Lake
from tillhouse.models.stored import StoredModel
from tillhouse.runtime import checkpoint_rows

_FEATURE_COLUMNS = ("transaction_count", "revenue", "category_count")
# A standard deviation this small is floating-point error in a constant feature.
_SPREAD_EPSILON = 1e-12


@dataclass(frozen=True)
class SegmentModel(StoredModel):
    """Feature scaling parameters and the centroid of each segment in the standardised feature space."""

    name = "customer_segments"

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def assign(self, features: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of each buyer's nearest centroid."""
        scaled_features = _standardise_features(self.means, self.scales)
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
                for centroid in self.centres
            )
        )
        return features.withColumn(
            "segment",
            (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
        )


def buying_habits(sales: DataFrame) -> DataFrame:
    """Return the transaction count, revenue and distinct category count for each buyer."""
    return (
        sales.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("total").alias("revenue"),
            F.count_distinct("item_category").alias("category_count"),
        )
    )


def fit(features: DataFrame, segments: int = 5, seed: int = 0) -> SegmentModel:
    """Fit a model with up to ``segments`` clusters, numbered by ascending revenue."""
    log_features = [F.log1p(name) for name in _FEATURE_COLUMNS]
    means, stddevs = features.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    zeros = [0.0] * len(_FEATURE_COLUMNS)
    if None in means:
        return SegmentModel(zeros, zeros, [zeros])
    scales = [1 / stddev if stddev > _SPREAD_EPSILON else 0.0 for stddev in stddevs]
    vectors = features.select(
        array_to_vector(F.array(*_standardise_features(means, scales))).alias(
            "features"
        )
    )
    centroids = (
        KMeans(k=segments, seed=seed, maxIter=50, tol=0.01)
        .fit(vectors)
        .clusterCenters()
    )
    sorted_centroids = sorted(
        centroids, key=lambda centroid: centroid[_FEATURE_COLUMNS.index("revenue")]
    )
    return SegmentModel(
        means, scales, [centroid.tolist() for centroid in sorted_centroids]
    )


def score(features: DataFrame, lake: Lake) -> DataFrame:
    """Assign buyers, including unseen ones, to segments using the saved model."""
    return SegmentModel.load(features.sparkSession, lake).assign(features)


def run(sales: DataFrame, lake: Lake) -> DataFrame:
    """Fit and save the model, then return every buyer's features and segment."""
    features = checkpoint_rows(buying_habits(sales))
    fit(features).save(features.sparkSession, lake)
    return score(features, lake)


def _standardise_features(
    means: Sequence[float], scales: Sequence[float]
) -> list[Column]:
    return [
        (F.log1p(name) - mean) * scale
        for name, mean, scale in zip(_FEATURE_COLUMNS, means, scales)
    ]
