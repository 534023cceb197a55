"""Deduplication and version history for records that were uploaded more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.running import After, Before, with_running_aggregates_by_time
from tillhouse.runtime import checkpoint_rows

# The latest upload takes precedence. The other columns are tie-breakers that make the result independent of row order.
USER_PROFILE = ("signup_date", "age", "country", "signup_channel")
USER_PRECEDENCE = ("landed_at", *USER_PROFILE)
TRANSACTION_PRECEDENCE = (
    "landed_at",
    "total",
    "quantity",
    "price",
    "created_at",
    "user_id",
    "item_id",
    "item_category",
    "currency",
    "payment_type",
)


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with the greatest tuple of ``precedence`` columns and the ``extra_aggs`` aggregates.

    Unlike a ranking window, this partially aggregates hot keys before the shuffle.
    """
    aggregated = df.groupBy(*keys).agg(
        F.max(F.struct(*precedence)).alias("_winner"), *extra_aggs
    )
    return aggregated.select("*", "_winner.*").drop("_winner")


def get_current_users(users: DataFrame) -> DataFrame:
    """Return the most recently uploaded profile for each user."""
    return deduplicate_by_precedence(users, ["user_id"], USER_PRECEDENCE)


def deduplicate_profiles_per_upload(users: DataFrame) -> DataFrame:
    """Deduplicate profiles to one row per user and ``landed_at``."""
    return deduplicate_by_precedence(users, ["user_id", "landed_at"], USER_PROFILE)


def build_profile_history(users: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each profile, with validity periods and version numbers starting at 1.

    An upload identical to the previous profile does not create a version; reverting to an older profile does.
    """
    window_args = (["user_id"], ["landed_at"])
    profile = F.struct(*USER_PROFILE)
    upload = F.struct("landed_at", profile.alias("profile"))
    uploads = with_running_aggregates_by_time(
        checkpoint_rows(deduplicate_profiles_per_upload(users)),
        *window_args,
        previous=Before(F.max, upload),
    )
    changes = checkpoint_rows(
        uploads.filter(~F.col("previous.profile").eqNullSafe(profile)).drop("previous")
    )
    prior_version_count = Before(F.sum, F.lit(1))
    valid_to = After(F.min, F.col("landed_at"))
    versions = with_running_aggregates_by_time(
        changes, *window_args, earlier=prior_version_count, valid_to=valid_to
    )
    return versions.select(
        "user_id",
        (F.zeroifnull("earlier") + 1).cast("int").alias("version_no"),
        "signup_date",
        "country",
        "age",
        "signup_channel",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
    )
