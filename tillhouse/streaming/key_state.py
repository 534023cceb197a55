"""Track record counts and the latest page and action, by sequence number, for each partition key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import CLICKS
from tillhouse.lake import Lake
from tillhouse.operators.parsing import parse_payloads
from tillhouse.operators.validation import is_valid
from tillhouse.pace import EVERY_MINUTE, TriggerConfig
from tillhouse.sinks.deltas import DeltaTable
from tillhouse.streaming.control import start_foreach_batch, state_on_disk

TABLE = "stream_keys"
_SCHEMA = (
    "partition_key string, record_count bigint, valid_count bigint, "
    "last_sequence_number bigint, last_page string, last_action string"
)


def start(
    records: DataFrame, lake: Lake, pace: TriggerConfig = EVERY_MINUTE
) -> StreamingQuery:
    """Start tracking per-key state. The latest record is chosen by sequence number, so input may be out of order."""
    is_valid_click = is_valid(CLICKS)
    latest_click = F.max(
        F.when(is_valid_click, F.struct("sequence_number", "page", "action"))
    )
    state_df = (
        parse_payloads(records)
        .groupBy("partition_key")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(is_valid_click).alias("valid_count"),
            *(
                latest_click[name].alias(f"last_{name}")
                for name in ("sequence_number", "page", "action")
            ),
        )
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        _table(updates_df.sparkSession, lake).write(updates_df, batch_id)

    with state_on_disk(records.sparkSession):
        return start_foreach_batch(
            state_df,
            upsert_batch,
            lake.checkpoint_path(TABLE),
            pace,
            output_mode="update",
        )


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the current state of each key. The ``last_*`` columns are null for keys with no valid records."""
    return _table(spark, lake).read()


def _table(spark: SparkSession, lake: Lake) -> DeltaTable:
    return DeltaTable(
        spark,
        lake.curated_path(TABLE),
        _SCHEMA,
        keys=["partition_key"],
        order=["partition_key"],
    )
