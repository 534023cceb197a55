"""Capacity planning for the clickstream, whose records are sharded by the producer's partition key."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_columns
from tillhouse.functions.times import time_bucket_index


def assign_shard(key: Column | str, num_shards: int) -> Column:
    """Return the zero-based shard for ``key``, splitting the MD5 hash space into ``num_shards`` equal ranges."""
    hash_prefix = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return F.shiftright(hash_prefix * num_shards, 32).cast("int")


def shard_load(records: DataFrame, num_shards: int) -> DataFrame:
    """Simulate the total and peak-minute load on each of ``num_shards`` shards. Empty shards report zeros.

    A key always maps to a single shard, so adding shards does not relieve a hot shard with a high ``top_key_share``.
    """
    sharded = records.withColumn("shard", assign_shard("partition_key", num_shards))
    key_totals = sharded.groupBy("shard", "partition_key").agg(
        F.count("*").alias("record_count"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
    )
    shard_totals = key_totals.groupBy("shard").agg(
        *sum_columns("record_count", "payload_bytes"),
        F.count("*").alias("key_count"),
        (F.max("record_count") / F.sum("record_count")).alias("top_key_share"),
    )
    minute_counts = sharded.groupBy(
        "shard", time_bucket_index("arrived_at", timedelta(minutes=1))
    ).count()
    shard_stats = shard_totals.join(
        minute_counts.groupBy("shard").agg(F.max("count").alias("peak_minute_records")),
        "shard",
    )
    all_shards = records.sparkSession.range(num_shards).select(
        F.col("id").cast("int").alias("shard")
    )
    return all_shards.join(shard_stats, "shard", "left").fillna(0)
