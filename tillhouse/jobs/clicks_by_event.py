"""A copy of the processed clicks, partitioned by event date and action.

Queries by date or action benefit from partition pruning, and late-arriving clicks appear under their event date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tillhouse.datasets import CLICKS, build_schema
from tillhouse.functions.times import utc_date
from tillhouse.lake import Lake
from tillhouse.sinks.folders import rebalance_by_partition, overwrite_folder
from tillhouse.sources.folders import read_folder

TABLE = "clickstream_by_event"
_PARTITION_COLUMNS = ("event_date", "action")
_SCHEMA = build_schema(
    *CLICKS.processed_schema, unusual_action=StringType(), event_date=DateType()
)

# Producers can send arbitrary text as an action. Values that are unsafe as folder names are partitioned by their
# hash, and the original value is preserved in the ``unusual_action`` column.
_SAFE_ACTION_PATTERN = r"\A[A-Za-z0-9][\w.-]{0,99}\z"


def overwrite_table(clicks_df: DataFrame, lake: Lake) -> None:
    """Overwrite the table with ``clicks_df``. Empty actions are stored as null."""
    action = F.nullif(F.col("action"), F.lit(""))
    output_df = clicks_df.select(*CLICKS.columns).withColumns(
        {
            "event_date": utc_date("ts"),
            "unusual_action": F.when(~action.rlike(_SAFE_ACTION_PATTERN), action),
            "action": _action_partition_value(action),
        }
    )
    overwrite_folder(
        rebalance_by_partition(output_df, _PARTITION_COLUMNS),
        lake.processed_path(TABLE),
        partition_by=_PARTITION_COLUMNS,
    )


def read(
    spark: SparkSession,
    lake: Lake,
    event_date: date | None = None,
    action: str | None = None,
) -> DataFrame:
    """Read the clicks with their ``event_date``, optionally filtered by event date or action."""
    clicks_df = read_folder(spark, lake.processed_path(TABLE), _SCHEMA)
    if event_date is not None:
        clicks_df = clicks_df.filter(F.col("event_date") == event_date)
    if action is not None:
        clicks_df = clicks_df.filter(
            F.col("action") == _action_partition_value(F.lit(action))
        )
    return clicks_df.withColumn("action", F.coalesce("unusual_action", "action")).drop(
        "unusual_action"
    )


def _action_partition_value(action: Column) -> Column:
    return F.when(action.rlike(_SAFE_ACTION_PATTERN), action).otherwise(
        F.concat(F.lit("~"), F.sha2(action, 256))
    )
