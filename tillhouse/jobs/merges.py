"""Upserts into the curated tables that hold one current row per user and per transaction.

Row precedence is independent of upload order, so an upload can be merged late, merged twice, or retried after a
failure. Each key stays in the date partition assigned at its first merge. A merge therefore scans only the
table's keys and rewrites only the partitions that contain an incoming key.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tillhouse.datasets import TRANSACTIONS, USERS, Dataset, build_schema
from tillhouse.functions.times import utc_date
from tillhouse.functions.values import null_as_false, is_finite
from tillhouse.lake import Lake
from tillhouse.operators.validation import invalid_rows, is_valid, filter_valid_rows
from tillhouse.operators.versions import (
    TRANSACTION_PRECEDENCE,
    USER_PRECEDENCE,
    deduplicate_by_precedence,
)
from tillhouse.sinks.mutable import MutableTable
from tillhouse.sinks.processed import store_rejects

CURRENT_USERS = USERS.stored_as("current_users")
CURRENT_TRANSACTIONS = TRANSACTIONS.stored_as("current_transactions")
_PARTITION_COLUMN = "filed_on"


def merge_users(upload: DataFrame, lake: Lake, run_date: date) -> None:
    """Upsert users. Invalid rows are written to the error folder for ``run_date``."""
    store_rejects(invalid_rows(upload, USERS).distinct(), CURRENT_USERS, lake, run_date)
    users_df = filter_valid_rows(upload, USERS).withColumn(
        "first_landed_at", F.col("landed_at")
    )
    _upsert(
        users_df,
        _table(upload.sparkSession, lake, CURRENT_USERS),
        "user_id",
        _deduplicate_users,
    )


def merge_transactions(upload: DataFrame, lake: Lake, run_date: date) -> None:
    """Upsert transactions. Invalid rows and rows with a non-finite total or null ID go to the error folder."""
    is_mergeable = (
        is_valid(TRANSACTIONS)
        & null_as_false(is_finite(F.col("total")))
        & F.col("transaction_id").isNotNull()
    )
    store_rejects(
        upload.filter(~is_mergeable).distinct(), CURRENT_TRANSACTIONS, lake, run_date
    )
    table = _table(upload.sparkSession, lake, CURRENT_TRANSACTIONS)
    _upsert(
        upload.filter(is_mergeable), table, "transaction_id", _deduplicate_transactions
    )


def read_users(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read each user's current profile, with its ``landed_at`` and the user's ``first_landed_at``."""
    return _table(spark, lake, CURRENT_USERS).read(
        build_schema(*USERS.landed_schema, first_landed_at=TimestampType())
    )


def read_transactions(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the latest version of each transaction, with its ``landed_at``."""
    return _table(spark, lake, CURRENT_TRANSACTIONS).read(TRANSACTIONS.landed_schema)


def _table(spark: SparkSession, lake: Lake, dataset: Dataset) -> MutableTable:
    return MutableTable(spark, lake.curated_path(dataset.name), [_PARTITION_COLUMN])


def _deduplicate_users(rows: DataFrame, keys: list[str]) -> DataFrame:
    return deduplicate_by_precedence(
        rows, keys, USER_PRECEDENCE, F.min("first_landed_at").alias("first_landed_at")
    )


def _deduplicate_transactions(rows: DataFrame, keys: list[str]) -> DataFrame:
    return deduplicate_by_precedence(rows, keys, TRANSACTION_PRECEDENCE)


def _upsert(
    upload: DataFrame,
    table: MutableTable,
    key: str,
    deduplicate: Callable[[DataFrame, list[str]], DataFrame],
) -> None:
    table.recover()
    key_partitions_df = table.read(f"{key} string, {_PARTITION_COLUMN} date")
    joined_df = deduplicate(upload, [key]).join(key_partitions_df, key, "left")
    changes_df = joined_df.withColumn(
        _PARTITION_COLUMN, F.coalesce(_PARTITION_COLUMN, utc_date("landed_at"))
    )
    table.merge(
        changes_df,
        lambda target_df, source_df: deduplicate(
            target_df.unionByName(source_df), [key, _PARTITION_COLUMN]
        ),
    )
