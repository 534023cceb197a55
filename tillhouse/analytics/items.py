"""Item analytics: best sellers, price outliers, market basket analysis and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.baskets import (
    get_basket_items,
    filter_representative_items,
    find_frequent_pairs,
    group_equivalent_items,
)
from tillhouse.operators.columns import join_null_safe
from tillhouse.operators.graphs import connected_components, propagate
from tillhouse.operators.running import exact_percentile, compute_value_ranks
from tillhouse.operators.skew import salted_join
from tillhouse.runtime import checkpoint_rows


def best_sellers(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` items per category by units sold, with their buyer count and share of category units.

    Spark keeps only ``top_n`` rows per category in each task before ranking, so no task sorts a whole category.
    """
    item_sales = sales.dropna(subset="item_id")
    item_totals = item_sales.groupBy("item_category", "item_id").agg(
        F.sum("quantity").alias("units"),
        F.count_distinct("user_id").alias("buyer_count"),
    )
    item_rank = F.row_number().over(
        Window.partitionBy("item_category").orderBy(F.desc("units"), "item_id")
    )
    top_items = item_totals.withColumn("item_rank", item_rank).filter(
        F.col("item_rank") <= top_n
    )
    category_totals = item_sales.groupBy("item_category").agg(
        F.sum("quantity").alias("category_units")
    )
    unit_share = (F.col("units") / F.col("category_units")).alias("unit_share")
    return join_null_safe(top_items, category_totals, ["item_category"]).select(
        "item_category", "item_rank", "item_id", "units", "buyer_count", unit_share
    )


def price_outliers(sales: DataFrame, factor: float = 5, min_rows: int = 5) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below the exact median for their item and currency."""
    prices = sales.dropna(subset="item_id").select(
        F.struct("item_id", "currency").alias("offer"), "transaction_id", "price"
    )
    grouped = compute_value_ranks(prices, ["offer"], "price").groupBy("offer")
    medians = grouped.agg(
        exact_percentile("price", 50).alias("median_price"),
        F.sum("copies").alias("group_rows"),
    )
    joined = salted_join(
        prices, medians.filter(F.col("group_rows") >= min_rows), "offer"
    )
    price = F.col("price")
    median = F.col("median_price")
    outliers = joined.filter((price > factor * median) | (factor * price < median))
    return outliers.select(
        "transaction_id", "offer.*", "price", "median_price", "group_rows"
    )


def frequently_bought_together(timed_sales: DataFrame) -> DataFrame:
    """Return item pairs that co-occur in at least two baskets, with confidence in both directions and lift."""
    basket_items = get_basket_items(timed_sales)
    total_baskets = basket_items.select("basket").distinct().count()
    confidence_a, confidence_b = (
        F.col("basket_count") / F.col(name) for name in ("baskets_a", "baskets_b")
    )
    return find_frequent_pairs(basket_items).select(
        "item_a",
        "item_b",
        "basket_count",
        confidence_a.alias("confidence_a"),
        confidence_b.alias("confidence_b"),
        (confidence_a * total_baskets / F.col("baskets_b")).alias("lift"),
    )


def cluster_items(timed_sales: DataFrame, min_percent: int = 10) -> DataFrame:
    """Cluster items into connected components, using each component's smallest item ID as its ``family_id``.

    Two items are linked if they share at least two baskets and at least ``min_percent`` of each item's baskets.
    """
    basket_items = get_basket_items(timed_sales)
    items = group_equivalent_items(basket_items)
    edges = find_frequent_pairs(
        filter_representative_items(basket_items, items), min_percent=min_percent
    )
    components = checkpoint_rows(
        connected_components(edges, "item_a", "item_b").toDF("leader", "family_id")
    )
    # Equivalent items share all their baskets, so they are linked if they appear in at least two.
    family_id = F.when(
        F.col("baskets") > 1, F.coalesce("family_id", "leader")
    ).otherwise(F.col("item_id"))
    labeled = checkpoint_rows(
        items.join(components, "leader", "left").select(
            "item_id", family_id.alias("family_id")
        )
    )
    with_sizes = salted_join(
        labeled,
        labeled.groupBy("family_id").agg(F.count("*").alias("family_size")),
        "family_id",
    )
    return with_sizes.select("item_id", "family_id", "family_size")


def item_pagerank(
    sales: DataFrame, cycles: int = 5, damping: float = 0.85
) -> DataFrame:
    """Compute each item's buyer count and PageRank in the undirected bipartite graph of buyers and items.

    A cycle is two iterations. Item scores depend only on the previous iteration's buyer scores, and vice versa,
    so each iteration traverses the edges in one direction only.
    """
    purchases = checkpoint_rows(sales.select("user_id", "item_id").dropna().distinct())
    degrees = {
        node_col: checkpoint_rows(purchases.groupBy(node_col).count())
        for node_col in purchases.columns
    }

    def build_edges(source: str, target: str) -> DataFrame:
        weighted = salted_join(purchases, degrees[source], source).select(
            source, target, damping / F.col("count")
        )
        return weighted.toDF("source", "target", "weight")

    uniform_score = 1 / max(sum(degree_df.count() for degree_df in degrees.values()), 1)
    items = degrees["item_id"].toDF("item_id", "buyer_count")
    initial_scores = items.select("item_id", F.lit(uniform_score)).toDF("node", "value")
    edges_by_direction = [
        build_edges("item_id", "user_id"),
        build_edges("user_id", "item_id"),
    ]
    scores = propagate(
        edges_by_direction,
        initial_scores,
        2 * cycles,
        base=(1 - damping) * uniform_score,
    )
    return items.join(scores.toDF("item_id", "score"), "item_id")
