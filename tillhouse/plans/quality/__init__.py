"""Plans that audit the quality of the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import click_files, csv_files, quality
from tillhouse.datasets import CLICKS, TRANSACTIONS, USERS
from tillhouse.operators.columns import union_all
from tillhouse.sources.landing import LandingZone


def quality_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each validation rule, count the rows that pass, fail, evaluate to null or are rejected only by that rule.

    Rows rejected by a single rule would be recovered by fixing or relaxing that rule.
    """
    return quality.rule_breakdown(LandingZone(spark, data_dir).all_raw())


def time_conform_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date and timestamp formats that pass validation but fail to parse.

    These rows are stored with a null time and excluded from all daily reports. The format helps identify the sender.
    """
    return quality.time_parse_failures(LandingZone(spark, data_dir).all_raw())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality, skew and value length for every schema column before validation.

    Shows which columns are candidate keys and which would skew a join.
    """
    return quality.column_profile(LandingZone(spark, data_dir).all_raw())


def reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's daily reject rate and flag days that exceed twice the preceding week's rate.

    Some rejects are normal. A spike usually means that a sender has changed its format.
    """
    return quality.reject_rates(LandingZone(spark, data_dir).all_raw())


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types in the click files, including those the schema ignores or coerces.

    New or renamed fields never raise an error, so schema drift first appears in this report.
    """
    return click_files.key_drift(LandingZone(spark, data_dir).lines(CLICKS))


def csv_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each CSV upload that the reader silently pads, truncates or skips.

    Detects misaligned or truncated exports even when their rows pass validation.
    """
    landing = LandingZone(spark, data_dir)
    return union_all(
        csv_files.count_lines_by_category(landing.lines(dataset), dataset)
        for dataset in (USERS, TRANSACTIONS)
    )


def event_id_reuse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each duplicate event ID comes from redelivery or from reuse across distinct clicks.

    When an ID is reused, deduplicating by ID alone would drop real clicks.
    """
    return quality.event_id_reuse(LandingZone(spark, data_dir).clicks_as_sent())


def unknown_user_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user IDs in clicks or sales that have no valid user row, with the activity an inner join would drop.

    The reason indicates whether to fix a rejected profile or request a missing one.
    """
    landing = LandingZone(spark, data_dir)
    return quality.unknown_users(landing.raw(USERS), landing.sales(), landing.clicks())
