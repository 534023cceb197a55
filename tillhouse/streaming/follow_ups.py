"""Match trigger events to follow-up events within a time interval, allowing arbitrarily late data on both sides.

Spark's stream-stream outer join requires a watermark and drops late data. Instead, each micro-batch is aggregated
to one row per user and timestamp. Only the surrounding time buckets for those users are read from the table and
recomputed, so late data corrects earlier results and each batch writes only the rows it changes.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.aggregates import sum_columns
from tillhouse.functions.times import (
    MICROSECOND,
    is_in_dates,
    add_duration,
    time_bucket_index,
    utc_date,
)
from tillhouse.lake import Lake
from tillhouse.operators.columns import union_all
from tillhouse.operators.lookahead import with_forward_sums
from tillhouse.pace import TriggerConfig
from tillhouse.runtime import cached
from tillhouse.sinks.deltas import DeltaTable
from tillhouse.sinks.folders import collect_partition_values
from tillhouse.streaming.control import start_foreach_batch

_KEYS = ("user_id", "at")
_METRIC_COLUMNS = ("triggers", "events", "amount")
_SCHEMA = (
    "user_id string, at timestamp, triggers bigint, events bigint, amount double, "
    "follow_ups bigint, total double, day date"
)


@dataclass(frozen=True)
class FollowUpTable:
    """A curated table of the count and total amount of a user's events up to ``within`` after each trigger event."""

    name: str
    within: timedelta

    def start(
        self,
        triggers_df: DataFrame,
        events_df: DataFrame,
        lake: Lake,
        pace: TriggerConfig,
    ) -> StreamingQuery:
        """Start matching ``triggers_df`` (``user_id``, ``at``) to ``events_df`` (``user_id``, ``at``, ``amount``).

        Triggers are deduplicated by user and timestamp. Both ends of the interval are inclusive.
        """
        combined_df = union_all(
            [
                triggers_df.withColumn("triggers", F.lit(1)),
                events_df.withColumn("events", F.lit(1)),
            ]
        )
        return start_foreach_batch(
            combined_df,
            lambda batch_df, batch_id: self._update(batch_df, batch_id, lake),
            lake.checkpoint_path(self.name),
            pace,
        )

    def read(self, spark: SparkSession, lake: Lake) -> DataFrame:
        """Return ``user_id``, ``at``, ``follow_ups`` and ``amount`` per trigger. Both metrics are 0 if unmatched."""
        triggers_df = self._table(spark, lake).read().filter(F.col("triggers") > 0)
        return triggers_df.select(*_KEYS, "follow_ups", F.col("total").alias("amount"))

    def _table(self, spark: SparkSession, lake: Lake) -> DeltaTable:
        return DeltaTable(
            spark,
            lake.curated_path(self.name),
            _SCHEMA,
            _KEYS,
            order=["day", "user_id"],
        )

    def _update(self, batch_df: DataFrame, batch_id: int, lake: Lake) -> None:
        table = self._table(batch_df.sparkSession, lake)
        bucket_width = self.within + MICROSECOND
        with cached(
            batch_df.groupBy(*_KEYS).agg(*sum_columns(*_METRIC_COLUMNS))
        ) as incoming_df:
            # A row affects results in its own time bucket and the previous one; recomputing them also needs the next.
            exploded_df = incoming_df.withColumn(
                "step", F.explode(F.sequence(F.lit(-1), F.lit(1)))
            )
            buckets = exploded_df.groupBy(
                "user_id",
                (time_bucket_index("at", bucket_width) + F.col("step")).alias("slice"),
            )
            buckets = buckets.agg((F.min("step") <= 0).alias("affected"))
            dates = collect_partition_values(
                incoming_df,
                F.explode(
                    F.sequence(
                        *(
                            _shifted_event_date(sign * 2 * bucket_width)
                            for sign in (-1, 1)
                        )
                    )
                ),
            )

            def filter_to_buckets(stored_df: DataFrame) -> DataFrame:
                bucketed_df = stored_df.filter(
                    is_in_dates(F.col("day"), dates)
                ).withColumn("slice", time_bucket_index("at", bucket_width))
                return bucketed_df.join(buckets, ["user_id", "slice"])

            combined_df = union_all(
                [
                    table.before(batch_id, filter_to_buckets),
                    incoming_df.withColumn("is_new", F.lit(True)),
                ]
            )
            flag_aggs = [F.max(name).alias(name) for name in ("is_new", "affected")]
            merged_df = combined_df.groupBy(*_KEYS).agg(
                *sum_columns(*_METRIC_COLUMNS),
                *flag_aggs,
                F.max("follow_ups").alias("answered"),
            )
            is_changed = (
                F.col("affected")
                & (F.col("triggers") > 0)
                & (F.col("follow_ups") != F.col("answered"))
            )
            with cached(merged_df):
                recomputed_df = with_forward_sums(
                    merged_df,
                    "user_id",
                    "at",
                    bucket_width,
                    follow_ups="events",
                    total="amount",
                )
                table.write(
                    recomputed_df.filter(F.col("is_new") | is_changed).withColumn(
                        "day", utc_date("at")
                    ),
                    batch_id,
                )


def _shifted_event_date(offset: timedelta) -> Column:
    return utc_date(add_duration("at", offset))
