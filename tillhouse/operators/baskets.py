"""Exact mining of item pairs that co-occur in at least two baskets, for baskets of any size.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). With baskets ordered by size, two items that share
two baskets must share one that is not the last basket of either, so candidate generation can skip each item's last
(largest) basket. A very large basket is the last basket of its items and generates no candidates; a single lookup
determines whether it adds to the count of a pair found elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import Salting, salted_join
from tillhouse.runtime import checkpoint_rows

BLOCK_ITEMS = 128


def get_basket_items(sales: DataFrame) -> DataFrame:
    """Return one row per ``basket`` and ``item_id``, where a basket is one user's purchases at one timestamp."""
    non_null_sales = sales.dropna(subset=["user_id", "created_at", "item_id"])
    return checkpoint_rows(
        non_null_sales.select(
            F.struct("user_id", "created_at").alias("basket"), "item_id"
        ).distinct()
    )


def group_equivalent_items(basket_items: DataFrame) -> DataFrame:
    """Group items that appear in exactly the same baskets.

    Returns each ``item_id`` with its basket count (``baskets``), group representative (``leader``, the minimum item
    ID) and group size (``twins``). Equivalent items co-occur identically with every other item, so only
    representatives need to be paired. Basket sets are compared by size and a 128-bit digest.
    """
    digests = [F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2)]
    signatures = basket_items.groupBy("item_id").agg(
        F.struct(F.count("*").alias("baskets"), *digests).alias("signature")
    )
    signatures = checkpoint_rows(signatures)
    groups = signatures.groupBy("signature").agg(
        F.min("item_id").alias("leader"), F.count("*").alias("twins")
    )
    item_groups = salted_join(signatures, groups, "signature")
    return checkpoint_rows(
        item_groups.select("item_id", "signature.baskets", "leader", "twins")
    )


def filter_representative_items(
    basket_items: DataFrame, item_groups: DataFrame
) -> DataFrame:
    """Keep the rows whose item is a group representative and appears in at least two baskets.

    ``item_groups`` is the output of :func:`group_equivalent_items`.
    """
    representatives = item_groups.filter(
        (F.col("item_id") == F.col("leader")) & (F.col("baskets") > 1)
    )
    return checkpoint_rows(basket_items.join(representatives, "item_id", "left_semi"))


def find_frequent_pairs(
    basket_items: DataFrame, block_size: int = BLOCK_ITEMS, min_percent: int = 0
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` with a ``basket_count`` of at least two, plus each item's basket count.

    The shared baskets must also make up at least ``min_percent`` percent of each item's baskets.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    sized_items = salted_join(basket_items, basket_sizes, "basket").select(
        "item_id", F.struct("size", "basket").alias("place")
    )
    item_stats = sized_items.groupBy("item_id").agg(
        F.count("*").alias("baskets"), F.max("place").alias("last")
    )
    enriched = Salting.measure(basket_items, "item_id").join(
        sized_items.filter(F.col("place.size") > 1), item_stats, "item_id"
    )
    candidates = _generate_candidate_pairs(
        enriched.filter(F.col("place") < F.col("last")), block_size
    )
    min_baskets = F.least("a.baskets", "b.baskets")
    max_baskets = F.greatest("a.baskets", "b.baskets")
    candidates = candidates.filter(min_baskets * 100 >= max_baskets * min_percent)

    # Prefix filtering can miss only one shared basket: the earlier of the two items' last baskets.
    a_ends_first = F.col("a.last") < F.col("b.last")
    prefix_counts = candidates.groupBy(
        F.col("a.item_id").alias("item_a"),
        F.col("b.item_id").alias("item_b"),
        F.col("a.baskets").alias("baskets_a"),
        F.col("b.baskets").alias("baskets_b"),
        F.when(a_ends_first, F.col("a.last.basket"))
        .otherwise(F.col("b.last.basket"))
        .alias("basket"),
        F.when(a_ends_first, F.col("b.item_id"))
        .otherwise(F.col("a.item_id"))
        .alias("item_id"),
    ).agg(F.count("*").alias("met"))
    verified = prefix_counts.join(
        basket_items.withColumn("missed", F.lit(1)), ["basket", "item_id"], "left"
    )
    basket_count = (F.col("met") + F.zeroifnull("missed")).alias("basket_count")
    pairs = verified.select(
        "item_a", "item_b", basket_count, "baskets_a", "baskets_b"
    ).filter("basket_count >= 2")
    return pairs.filter(
        F.col("basket_count") * 100
        >= F.greatest("baskets_a", "baskets_b") * min_percent
    )


def _generate_candidate_pairs(prefix_rows: DataFrame, block_size: int) -> DataFrame:
    """Return a pair of items ``a`` and ``b`` for each basket that is in both items' prefixes.

    Large baskets are hashed into blocks and each block pair is processed separately, so no group exceeds two blocks.
    """
    num_blocks = F.ceil(F.col("place.size") / block_size)
    replicated = prefix_rows.withColumn(
        "block", F.pmod(F.xxhash64("item_id"), num_blocks)
    ).withColumn("other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    block_pairs = replicated.groupBy(
        "place",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ).agg(
        F.collect_list(F.struct("item_id", "block", "baskets", "last")).alias("items")
    )
    matches_block_pair = (F.col("low") == F.col("high")) | (
        F.col("a.block") != F.col("b.block")
    )
    item_pairs = block_pairs.withColumn("a", F.explode("items")).withColumn(
        "b", F.explode("items")
    )
    return item_pairs.filter(
        (F.col("a.item_id") < F.col("b.item_id")) & matches_block_pair
    ).select("a", "b")
