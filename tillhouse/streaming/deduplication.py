"""Deduplicate redelivered clicks. Producers reuse event IDs, so duplicates must match on every column.

Duplicates are detected no matter how late they arrive, so every distinct click stays in the on-disk state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import CLICKS
from tillhouse.lake import Lake
from tillhouse.pace import EVERY_MINUTE, TriggerConfig
from tillhouse.sinks.folders import overwrite_folder
from tillhouse.sources.folders import read_folder
from tillhouse.streaming.control import start_foreach_batch, state_on_disk

TABLE = "clickstream_deduplicated"


def start(
    clicks_as_sent: DataFrame, lake: Lake, pace: TriggerConfig = EVERY_MINUTE
) -> StreamingQuery:
    """Append the first occurrence of each click. A replayed batch overwrites its own partition."""
    # Unlike dropDuplicates, an aggregation combines duplicates map-side before the shuffle. current_timestamp() is
    # constant within a micro-batch, so a click is new if its minimum and maximum batch times are equal.
    grouped_clicks = clicks_as_sent.withColumn(
        "batch_time", F.current_timestamp()
    ).groupBy(*CLICKS.columns)
    new_clicks_df = grouped_clicks.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    ).filter("is_new")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_folder(
            batch_df.drop("is_new"), f"{lake.processed_path(TABLE)}/batch_id={batch_id}"
        )

    with state_on_disk(clicks_as_sent.sparkSession):
        return start_foreach_batch(
            new_clicks_df,
            write_batch,
            lake.checkpoint_path(TABLE),
            pace,
            output_mode="update",
        )


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the deduplicated clicks with their original values."""
    return read_folder(spark, lake.processed_path(TABLE), CLICKS.schema)
