"""Evaluate the purchase propensity model on a two-week holdout period."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows, run_reference_sql
from tillhouse.functions.times import utc_midnight
from tillhouse.models import propensity
from tillhouse.plans.customers import purchase_propensity
from tillhouse.plans.defaults import PURCHASE_CUTOFF


def area_under_roc(scores, labels):
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_model_beats_click_count_baseline_auc_and_matches_purchase_rate(shop, lake):
    scored_df = propensity.run(
        shop.timed_clicks(), shop.timed_sales(), lake, PURCHASE_CUTOFF
    )
    _, past_clicks, labels, probabilities = map(np.array, zip(*collect_rows(scored_df)))
    assert area_under_roc(probabilities, labels) > area_under_roc(past_clicks, labels)
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.1)
    assert 0 <= probabilities.min() and probabilities.max() <= 1


def test_predictions_ignore_events_at_or_after_cutoff(small_shop, lake):
    def collect_predictions(clicks_df, sales_df):
        return collect_rows(
            propensity.run(clicks_df, sales_df, lake, PURCHASE_CUTOFF).drop("bought")
        )

    clicks_df = small_shop.timed_clicks()
    sales_df = small_shop.timed_sales()
    cutoff = utc_midnight(PURCHASE_CUTOFF)
    assert_same_rows(
        collect_predictions(clicks_df, sales_df),
        collect_predictions(
            clicks_df.filter(F.col("ts") < cutoff),
            sales_df.filter(F.col("created_at") < cutoff),
        ),
    )


def test_predicts_constant_low_probability_without_sales(small_shop, lake):
    scored_df = propensity.run(
        small_shop.timed_clicks(),
        small_shop.timed_sales().limit(0),
        lake,
        PURCHASE_CUTOFF,
    )
    [(probability,)] = collect_rows(scored_df.select("probability").distinct())
    assert 0 < probability < 0.1


def test_past_clicks_and_labels_match_reference_sql_on_edge_cases(strained, odd_folder):
    scored_df = purchase_propensity(strained, str(odd_folder)).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        scored_df.drop("probability"),
        run_reference_sql(purchase_propensity, odd_folder, "visitor_outcomes"),
    )
