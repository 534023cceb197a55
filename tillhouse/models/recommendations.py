"""Item recommendations for each buyer, based on association rules with a popularity fallback.

An item's score for a user is the summed confidence of the rules from the user's items to that item, plus the
fraction of all buyers who bought it. Only rule consequents and the most popular items can rank in the top N, so
only those are scored: the result is exact without a user-item cross join. Items that were only ever bought
together have the same buyers and scores, so they are collapsed to one representative until the final ranking.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_midnight
from tillhouse.lake import Lake
from tillhouse.operators.baskets import (
    get_basket_items,
    filter_representative_items,
    find_frequent_pairs,
    group_equivalent_items,
)
from tillhouse.operators.columns import union_all
from tillhouse.operators.running import numbered
from tillhouse.operators.skew import salted_join
from tillhouse.runtime import checkpoint_rows
from tillhouse.sinks.folders import publish

TABLE_NAME = "item_recommendations"
# Rules below this confidence mostly reflect best sellers co-occurring with everything.
MIN_CONFIDENCE = 0.02
# Added to every item's basket count to reduce the confidence of rules with low support.
_SMOOTHING_BASKETS = 5
_BLOCK_POSITIONS = 256


def mine_association_rules(basket_items: DataFrame, min_confidence: float) -> DataFrame:
    """Return the rules ``item_id`` -> ``suggestion`` with a confidence of at least ``min_confidence``."""
    rule_structs = [
        F.struct(
            F.col(f"item_{lhs}").alias("item_id"),
            F.col(f"item_{rhs}").alias("suggestion"),
            (
                F.col("basket_count") / (F.col(f"baskets_{lhs}") + _SMOOTHING_BASKETS)
            ).alias("confidence"),
        )
        for lhs, rhs in ("ab", "ba")
    ]
    return (
        find_frequent_pairs(basket_items)
        .select(F.inline(F.array(*rule_structs)))
        .filter(F.col("confidence") >= min_confidence)
    )


def recommend(
    history: DataFrame, top_n: int = 10, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return up to ``top_n`` ranked items from ``history`` for each buyer, excluding items they already bought.

    Only rules with at least ``min_confidence`` are used; pass 0 to use all rules.
    """
    basket_items = get_basket_items(history)
    item_groups = group_equivalent_items(basket_items)
    representatives = item_groups.filter(F.col("item_id") == F.col("leader")).select(
        "item_id", "twins"
    )
    purchased = checkpoint_rows(
        basket_items.join(representatives, "item_id")
        .select("basket.user_id", "item_id", "twins")
        .distinct()
    )
    buyers = checkpoint_rows(
        purchased.groupBy("user_id").agg(F.count("*").alias("owned_items"))
    )
    popularity = purchased.groupBy("item_id").agg(
        (F.count("*") / max(buyers.count(), 1)).alias("popularity")
    )
    ranked_items = numbered(
        popularity, [F.desc("popularity"), F.col("item_id")], "position"
    )
    ranked_items = ranked_items.withColumnRenamed("item_id", "suggestion")

    rules = checkpoint_rows(
        mine_association_rules(
            filter_representative_items(basket_items, item_groups), min_confidence
        )
    )
    rule_candidates = salted_join(
        purchased,
        salted_join(rules, ranked_items.drop("position"), "suggestion"),
        "item_id",
    )
    rule_candidates = rule_candidates.withColumn(
        "confidence", F.col("confidence") * F.col("twins")
    ).drop("item_id", "twins")
    popular_candidates = salted_join(
        _get_candidate_positions(buyers, top_n), ranked_items, "position"
    ).drop("position")
    excluded = purchased.select(
        "user_id", F.col("item_id").alias("suggestion"), F.lit(True).alias("is_owned")
    )
    return _expand_equivalent_items(
        _score_candidates(
            union_all([rule_candidates, popular_candidates, excluded]), top_n
        ),
        item_groups,
        top_n,
    )


def run(
    timestamped_sales: DataFrame,
    lake: Lake,
    cutoff: date,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Publish recommendations trained on sales before ``cutoff`` and return the published table."""
    history = timestamped_sales.filter(F.col("created_at") < utc_midnight(cutoff))
    return publish(
        recommend(history, min_confidence=min_confidence), lake.curated_path(TABLE_NAME)
    )


def _get_candidate_positions(buyers: DataFrame, top_n: int) -> DataFrame:
    """Return each popularity rank (``position``) that could hold one of a buyer's ``top_n`` unpurchased items.

    For a buyer with k items, these are the first k + ``top_n`` ranks. Long ranges are split into blocks and
    repartitioned across tasks.
    """
    max_position = F.col("owned_items") + top_n
    blocks = buyers.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_position, F.lit(_BLOCK_POSITIONS)))
    )
    repartitioned = blocks.repartition(
        buyers.sparkSession.sparkContext.defaultParallelism, "user_id", "first"
    )
    positions = F.sequence(
        "first", F.least(F.col("first") + _BLOCK_POSITIONS - 1, max_position)
    )
    return repartitioned.select("user_id", F.explode(positions).alias("position"))


def _score_candidates(candidates: DataFrame, top_n: int) -> DataFrame:
    """Aggregate a score per user and ``suggestion``, and return each user's ``top_n`` unpurchased items."""
    scores = candidates.groupBy("user_id", F.col("suggestion").alias("item_id")).agg(
        (F.zeroifnull(F.sum("confidence")) + F.max("popularity")).alias("score"),
        (F.count("is_owned") == 0).alias("is_new"),
    )
    return _rank_top_items(scores.filter("is_new"), top_n)


def _expand_equivalent_items(
    top_items: DataFrame, item_groups: DataFrame, top_n: int
) -> DataFrame:
    """Expand each user's top representatives to their equivalent items and re-rank.

    Only the first ``top_n`` items of each group can appear in the result.
    """
    rank_in_group = F.row_number().over(Window.partitionBy("leader").orderBy("item_id"))
    eligible_items = checkpoint_rows(
        item_groups.withColumn("place", rank_in_group)
        .filter(F.col("place") <= top_n)
        .select("leader", "item_id")
    )
    return _rank_top_items(
        top_items.withColumnRenamed("item_id", "leader").join(eligible_items, "leader"),
        top_n,
    )


def _rank_top_items(scores: DataFrame, top_n: int) -> DataFrame:
    item_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    )
    return scores.select(
        "user_id", item_rank.alias("item_rank"), "item_id", "score"
    ).filter(F.col("item_rank") <= top_n)
