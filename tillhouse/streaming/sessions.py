"""Sessionize the clickstream incrementally. Late clicks always count, and may extend a session or merge two.

The output table is the job's only state, so nothing expires or needs rebuilding on restart. Each micro-batch reads
only its own users' sessions on dates near its clicks, and writes only the sessions it changes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import CLICKS
from tillhouse.functions.times import is_in_dates, add_duration, utc_date
from tillhouse.lake import Lake
from tillhouse.operators.columns import union_all
from tillhouse.operators.parsing import parse_payloads
from tillhouse.operators.sessions import SESSION_GAP, build_click_spans, merge_spans
from tillhouse.operators.validation import to_timestamped_rows
from tillhouse.pace import EVERY_MINUTE, TriggerConfig
from tillhouse.runtime import cached
from tillhouse.sinks.deltas import DeltaTable
from tillhouse.sinks.folders import collect_partition_values
from tillhouse.streaming.control import start_foreach_batch

TABLE = "live_sessions"
_COLUMNS = ("user_id", "session_start", "session_end", "click_count")
_KEYS = _COLUMNS[:2]
_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, click_count bigint, "
    "start_date date, end_date date, is_long boolean"
)


def start(
    records: DataFrame,
    lake: Lake,
    pace: TriggerConfig = EVERY_MINUTE,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Start sessionizing stream records from both producer types."""

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        table = _table(batch_df.sparkSession, lake)
        with cached(build_click_spans(batch_df, gap)) as spans_df, cached(
            _read_candidate_sessions(table, spans_df, gap, batch_id)
        ) as candidates_df:
            table.write(
                _diff_sessions(
                    candidates_df, merge_spans(candidates_df.unionByName(spans_df), gap)
                ),
                batch_id,
            )

    clicks_df = to_timestamped_rows(parse_payloads(records), CLICKS).select(
        "user_id", "ts"
    )
    return start_foreach_batch(
        clicks_df, upsert_sessions, lake.checkpoint_path(TABLE), pace
    )


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return all sessions, including open ones."""
    return _table(spark, lake).read().select(*_COLUMNS)


def _table(spark: SparkSession, lake: Lake) -> DeltaTable:
    return DeltaTable(
        spark, lake.curated_path(TABLE), _SCHEMA, _KEYS, order=["start_date", "user_id"]
    )


def _read_candidate_sessions(
    table: DeltaTable, spans_df: DataFrame, gap: timedelta, batch_id: int
) -> DataFrame:
    """Read stored sessions that may merge with the batch's spans. Sessions only grow, so later versions also match."""
    date_range = F.sequence(
        utc_date(add_duration("session_start", -gap)),
        utc_date(add_duration("session_end", gap)),
    )
    dates = collect_partition_values(spans_df, F.explode(date_range))
    start_date = F.col("start_date")
    end_date = F.col("end_date")
    overlaps_dates = F.exists(
        F.lit(dates).cast("array<date>"), lambda day: day.between(start_date, end_date)
    )
    is_candidate = (
        is_in_dates(start_date, dates)
        | is_in_dates(end_date, dates)
        | (F.col("is_long") & overlaps_dates)
    )
    users_df = spans_df.select("user_id").distinct()
    return table.before(
        batch_id,
        lambda stored_df: stored_df.filter(is_candidate).join(users_df, "user_id"),
    ).select(*_COLUMNS)


def _diff_sessions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus ``removed`` tombstones for sessions merged into another."""
    combined_df = union_all(
        [
            old_df.withColumn("old", F.col("click_count")),
            new_df.withColumn("new", F.col("click_count")),
        ]
    )
    comparison_df = combined_df.groupBy(*_KEYS).agg(
        *(F.max(name).alias(name) for name in (*_COLUMNS[2:], "old", "new"))
    )
    start_date = utc_date("session_start")
    end_date = utc_date("session_end")
    return comparison_df.filter(~F.col("old").eqNullSafe(F.col("new"))).withColumns(
        {
            "start_date": start_date,
            "end_date": end_date,
            "is_long": F.datediff(end_date, start_date) > 1,
            "removed": F.isnull("new"),
        }
    )
