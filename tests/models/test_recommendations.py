"""Evaluate recommendations against held-out purchases."""

from collections import Counter, defaultdict

import pytest

from tests.support import at, frame, collect_rows, run_reference_sql
from tillhouse.models import recommendations
from tillhouse.plans.defaults import PURCHASE_CUTOFF
from tillhouse.plans.items import item_recommendations


def validate_and_collect_rankings(recommendations_df):
    """Return each user's items in rank order, asserting consecutive ranks from 1 and non-increasing scores."""
    rankings = defaultdict(list)
    scores = defaultdict(list)
    for user_id, item_rank, item_id, score in sorted(collect_rows(recommendations_df)):
        rankings[user_id].append(item_id)
        scores[user_id].append(score)
        assert item_rank == len(set(rankings[user_id])) and score == min(
            scores[user_id]
        )
    return rankings


def test_hit_rate_beats_best_seller_baseline(shop, lake):
    past_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for user_id, item_id, created_at in collect_rows(
        shop.timed_sales().select("user_id", "item_id", "created_at").dropna()
    ):
        (past_purchases if created_at.date() < PURCHASE_CUTOFF else holdout_purchases)[
            user_id
        ].add(item_id)
    buyer_counts = Counter(item for items in past_purchases.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    rankings = validate_and_collect_rankings(
        recommendations.run(shop.timed_sales(), lake, PURCHASE_CUTOFF)
    )
    assert set(rankings) <= set(past_purchases)
    hits = baseline_hits = 0
    for user_id, items in past_purchases.items():
        baseline_items = [
            item for item in best_sellers[: len(items) + 10] if item not in items
        ][:10]
        assert len(rankings[user_id]) == len(baseline_items)
        assert all(
            item in buyer_counts and item not in items for item in rankings[user_id]
        )
        hits += bool(holdout_purchases[user_id].intersection(rankings[user_id]))
        baseline_hits += bool(holdout_purchases[user_id].intersection(baseline_items))
    assert hits > baseline_hits


def test_ranks_co_purchased_items_above_best_sellers_and_excludes_past_purchases(
    strained,
):
    baskets = {
        "a": ["tent", "pegs"],
        "b": ["tent", "pegs"],
        "camper": ["tent"],
        "owns all": ["tent", "pegs", "milk", "rare"],
        **{f"thirsty {i}": ["milk"] for i in range(4)},
    }
    rows = [
        (user_id, at(), item_id)
        for user_id, items in baskets.items()
        for item_id in items
    ]
    rows += [(None, at(), "lost"), ("camper", at(), None)]
    history_df = frame(
        strained, rows, "user_id string, created_at timestamp, item_id string"
    )
    rankings = validate_and_collect_rankings(recommendations.recommend(history_df))
    assert rankings["camper"] == ["pegs", "milk", "rare"]
    assert set(rankings) == set(baskets) - {"owns all"}


def test_rankings_match_brute_force_scoring(strained, odd_folder):
    scores = defaultdict(dict)
    for user_id, item_id, score in run_reference_sql(
        item_recommendations, odd_folder, "scores_of_all_new_items"
    ):
        scores[user_id][item_id] = score

    rankings = validate_and_collect_rankings(
        item_recommendations(strained, str(odd_folder))
    )
    assert rankings and set(rankings) == set(scores)
    for user_id, items in rankings.items():
        top_scores = sorted(scores[user_id].values(), reverse=True)[:10]
        assert [scores[user_id][item_id] for item_id in items] == pytest.approx(
            top_scores
        )
