"""Plans for item analytics and recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import items
from tillhouse.lake import Lake
from tillhouse.models import recommendations
from tillhouse.plans.defaults import PURCHASE_CUTOFF
from tillhouse.sources.landing import LandingZone


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling items in each category.

    Each item's share of units sold shows how concentrated the category's sales are.
    """
    return items.best_sellers(LandingZone(spark, data_dir).sales())


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mistyped prices that pass validation because they are consistent with the total.

    A price is an outlier if it differs from the median for its item and currency by more than a factor of five.
    """
    return items.price_outliers(LandingZone(spark, data_dir).sales())


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that are frequently bought in the same checkout, with confidence and lift.

    A lift well above 1 indicates a good bundle candidate rather than two independently popular items.
    """
    return items.frequently_bought_together(LandingZone(spark, data_dir).timed_sales())


def item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into families: the connected components of the graph of items frequently bought together.

    Families reflect purchase behavior rather than the catalog, so they may span categories.
    """
    return items.cluster_items(LandingZone(spark, data_dir).timed_sales())


def item_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank in the buyer-item graph.

    An item ranks high if it has many buyers who buy few other items.
    """
    return items.item_pagerank(LandingZone(spark, data_dir).sales())


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = PURCHASE_CUTOFF,
    min_confidence: float = recommendations.MIN_CONFIDENCE,
) -> DataFrame:
    """Publish ten recommended items that are new to each buyer, based on purchases before the cutoff.

    Items frequently bought with the buyer's past purchases rank first, and best sellers fill the remaining slots.
    Association rules must meet ``min_confidence``; 0 keeps every rule.
    """
    return recommendations.run(
        LandingZone(spark, data_dir).timed_sales(),
        Lake.scratch(spark),
        cutoff,
        min_confidence,
    )
