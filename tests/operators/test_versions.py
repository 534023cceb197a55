"""Tests for deriving a user's current profile and version history from their uploads."""

from tests.support import assert_same_rows, at, make_landing_df, user
from tillhouse.datasets import USERS
from tillhouse.operators.versions import get_current_users, build_profile_history


def test_selects_latest_upload_and_breaks_ties_by_greatest_profile(spark):
    uploads = [
        user("U1", "ZA", 99),
        *(user("U1", country, landed_at=at(1)) for country in (None, "JP", "FR")),
    ]
    current_df = get_current_users(make_landing_df(spark, USERS, uploads))
    assert_same_rows(current_df.select("user_id", "country", "age"), [("U1", "JP", 30)])


def test_creates_new_version_for_reverted_but_not_unchanged_profile(spark):
    country_by_minute = {0: "FR", 1: "FR", 500: None, 501: None, 5000: "FR"}
    uploads = [
        user("U1", country, landed_at=at(minute))
        for minute, country in country_by_minute.items()
    ]
    assert_same_rows(
        build_profile_history(make_landing_df(spark, USERS, uploads)).select(
            "version_no", "country", "valid_from", "valid_to"
        ),
        [
            (1, "FR", at(0), at(500)),
            (2, None, at(500), at(5000)),
            (3, "FR", at(5000), None),
        ],
    )
