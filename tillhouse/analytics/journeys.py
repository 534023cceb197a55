"""User journey analytics: sessionization, conversion funnel, page transitions and attribution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import takings
from tillhouse.datasets import ADD_TO_CART, PAGE_VIEW, PURCHASE
from tillhouse.functions.aggregates import sum_columns
from tillhouse.functions.times import DAY, add_duration, utc_date
from tillhouse.functions.values import null_as_false, page_path
from tillhouse.operators.graphs import propagate
from tillhouse.operators.lookahead import with_next
from tillhouse.operators.running import as_of_join
from tillhouse.operators.sessions import SESSION_GAP, build_click_spans, merge_spans
from tillhouse.operators.skew import salted_join
from tillhouse.runtime import checkpoint_rows, create_literal_df

# Excluded from attribution: every buyer visits these pages, so they do not show what drove the sale.
CHECKOUT_PATHS = ("/cart", "/checkout")
# Sentinel for the purchase state. Page paths never contain a question mark, so it cannot collide with one.
_PURCHASE_STATE = "?purchase"


def sessions(timed_clicks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return user sessions with their entry page and purchase flag, split on inactivity longer than ``gap``."""
    entry_sort_key = F.struct("ts", F.col("page").isNull().alias("unknown"), "page")
    spans = build_click_spans(
        timed_clicks,
        gap,
        F.min(entry_sort_key).alias("entry"),
        F.max(null_as_false(F.col("action") == PURCHASE)).alias("purchased"),
    )
    return merge_spans(
        spans,
        gap,
        F.min("entry")["page"].alias("entry_page"),
        F.max("purchased").alias("purchased"),
    )


def funnel(timed_clicks: DataFrame) -> DataFrame:
    """Count the users per day who reached each funnel step in order: page view, add to cart, purchase."""
    user_days = timed_clicks.groupBy(
        utc_date("ts").alias("activity_date"), "user_id"
    ).agg(
        F.min(_action_timestamp(PAGE_VIEW)).alias("first_view"),
        F.max(_action_timestamp(ADD_TO_CART)).alias("last_cart"),
        F.max(_action_timestamp(PURCHASE)).alias("last_purchase"),
    )
    user_days = checkpoint_rows(user_days)
    step_counts = user_days.groupBy("activity_date").agg(
        F.count("*").alias("visitors"),
        F.count("first_view").alias("viewed"),
        F.count_if(F.col("first_view") < F.col("last_cart")).alias("carted"),
    )

    # The last step requires an add-to-cart event between the first view and the last purchase.
    candidates = user_days.filter(
        F.col("first_view") < F.col("last_purchase")
    ).withColumn("visit", _user_day_key("first_view"))
    cart_events = timed_clicks.filter(F.col("action") == ADD_TO_CART).select(
        _user_day_key("ts").alias("visit"), "ts"
    )
    converted_cart_events = salted_join(
        checkpoint_rows(cart_events), candidates, "visit"
    ).filter(
        (F.col("first_view") < F.col("ts")) & (F.col("ts") < F.col("last_purchase"))
    )
    buyer_counts = converted_cart_events.groupBy("activity_date").agg(
        F.count_distinct("user_id").alias("purchased")
    )
    return step_counts.join(buyer_counts, "activity_date", "left").fillna(
        {"purchased": 0}
    )


def page_transitions(
    timed_clicks: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count the transitions between each pair of page paths within ``gap``. A null ``to_path`` is an exit."""
    return _aggregate_transitions(
        _click_transitions(timed_clicks, ["page_path"], gap), F.col("next.page_path")
    )


def purchase_probability(
    timed_clicks: DataFrame, max_steps: int = 20, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each path's probability of reaching a purchase within ``max_steps`` of the observed Markov chain."""
    spark = timed_clicks.sparkSession
    transitions = _click_transitions(timed_clicks, ["page_path", "action"], gap).filter(
        ~null_as_false(F.col("action") == PURCHASE)
    )
    to_path = F.when(F.col("next.action") == PURCHASE, _PURCHASE_STATE).otherwise(
        F.col("next.page_path")
    )
    transition_stats = _aggregate_transitions(transitions, to_path)

    # Propagate backwards from the absorbing purchase state: a page's probability is the weighted sum over its successors.
    reversed_edges = transition_stats.dropna(subset="to_path").select(
        "to_path", "from_path", "move_share"
    )
    self_loop = create_literal_df(
        spark,
        [(_PURCHASE_STATE, _PURCHASE_STATE, 1.0)],
        "source string, target string, weight double",
    )
    initial_values = create_literal_df(
        spark, [(_PURCHASE_STATE, 1.0)], "node string, value double"
    )
    probabilities = propagate(
        [self_loop.union(reversed_edges)], initial_values, max_steps
    ).toDF("page_path", "probability")
    pages = transition_stats.groupBy(F.col("from_path").alias("page_path")).agg(
        *sum_columns("move_count")
    )
    return pages.join(probabilities, "page_path", "left").fillna({"probability": 0.0})


def last_click_attribution(
    timed_sales: DataFrame, timed_clicks: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Sum revenue by currency and the buyer's last non-checkout path within ``lookback`` (null if there is none)."""
    browsing_clicks = timed_clicks.withColumn("page_path", page_path("page")).filter(
        ~F.col("page_path").isin(*CHECKOUT_PATHS)
    )
    touchpoints = browsing_clicks.groupBy("user_id", "ts").agg(
        F.min("page_path").alias("page_path")
    )
    checkouts = takings(
        timed_sales, "user_id", F.col("created_at").alias("ts"), "currency"
    )
    attributed_path = F.when(
        F.col("latest.ts") >= add_duration("ts", -lookback), F.col("latest.page_path")
    ).alias("page_path")
    matched = as_of_join(checkouts, touchpoints, "user_id", "ts")
    return matched.groupBy(attributed_path, "currency").agg(
        *sum_columns("transaction_count", "revenue")
    )


def _action_timestamp(action: str) -> Column:
    return F.when(F.col("action") == action, F.col("ts"))


def _user_day_key(time_column: str) -> Column:
    return F.concat_ws(" ", F.unix_date(utc_date(time_column)), "user_id")


def _click_transitions(
    timed_clicks: DataFrame, state_columns: Sequence[str], gap: timedelta
) -> DataFrame:
    """Return the transitions of clicks with a non-null page: ``state_columns``, the ``next`` state and ``move_count``.

    Clicks with the same user, timestamp and state are grouped into one row. All but the last count as self-transitions.
    """
    page_clicks = timed_clicks.dropna(subset="page").withColumn(
        "page_path", page_path("page")
    )
    state_counts = page_clicks.groupBy("user_id", "ts", *state_columns).agg(
        F.count("*").alias("copies")
    )
    next_transition = F.struct("next", F.lit(1).cast("bigint").alias("move_count"))
    self_transition = F.struct(
        F.struct(*state_columns).alias("next"),
        (F.col("copies") - 1).alias("move_count"),
    )
    transitions = F.when(
        F.col("copies") > 1, F.array(next_transition, self_transition)
    ).otherwise(F.array(next_transition))
    return with_next(state_counts, "user_id", "ts", state_columns, gap).select(
        *state_columns, F.inline(transitions)
    )


def _aggregate_transitions(transitions: DataFrame, to_path: Column) -> DataFrame:
    """Sum ``move_count`` per ``from_path`` and ``to_path``. ``move_share`` is its fraction of the ``from_path`` total."""
    by_path_pair = transitions.groupBy(
        F.col("page_path").alias("from_path"), to_path.alias("to_path")
    )
    counts = checkpoint_rows(by_path_pair.agg(*sum_columns("move_count")))
    totals = counts.groupBy("from_path").agg(F.sum("move_count").alias("all_moves"))
    move_share = (F.col("move_count") / F.col("all_moves")).alias("move_share")
    return salted_join(counts, totals, "from_path").select(
        "from_path", "to_path", "move_count", move_share
    )
