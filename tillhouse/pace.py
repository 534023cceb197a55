"""Trigger and rate limit settings for streaming reads and writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

# By default a file stream skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size for a streaming query.

    Attributes:
        interval_seconds: the processing-time trigger interval.
        max_bytes: the maximum input size per micro-batch of a file stream; a batch always reads at least one file.
            If unset, a batch reads all available files.
        drain: use the ``availableNow`` trigger, which processes all input available at startup and then stops.
    """

    interval_seconds: int = 60
    max_bytes: int | None = None
    drain: bool = False

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader with the configured batch size limit."""
        reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
        return (
            reader
            if self.max_bytes is None
            else reader.option("maxBytesPerTrigger", self.max_bytes)
        )

    def writer(self, stream: DataFrame, checkpoint_location: str) -> DataStreamWriter:
        """Return a stream writer that uses the configured trigger and resumes from ``checkpoint_location``."""
        writer = stream.writeStream.option("checkpointLocation", checkpoint_location)
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.interval_seconds} seconds")


EVERY_MINUTE = TriggerConfig()
# Processes a backlog in batches large enough to fully utilize a cluster.
CATCH_UP = TriggerConfig(max_bytes=2**40, drain=True)
