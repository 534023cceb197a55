"""Plans that partition, register, maintain and publish the lake's tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.datasets import CLICKS, DATASETS, TRANSACTIONS, USERS, Dataset
from tillhouse.functions.times import utc_midnight, run_day, utc_hour
from tillhouse.jobs import (
    backfill,
    clicks_by_event,
    compaction,
    curated,
    merges,
    new_files,
    sales_mart,
)
from tillhouse.lake import RUN_DAY_COLUMNS, Lake, IngestionRoute
from tillhouse.operators.columns import union_all
from tillhouse.operators.parsing import parse_lines
from tillhouse.pace import CATCH_UP
from tillhouse.plans.defaults import FIRST_LOAD_END, RAW_DAY, RUN_DATE
from tillhouse.runtime import run_in_parallel
from tillhouse.sinks import arrivals, catalog
from tillhouse.sinks.processed import collect_run_dates, store_day, store_landed
from tillhouse.sinks.shared import SharedTable
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.processed import read_day, stored_run_date
from tillhouse.streaming import delivery, validation
from tillhouse.streaming.control import await_queries

_DELIVERY_HOURS = 8


def users_day_slice(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write users for all run dates and read back the partition for ``run_date``.

    Only that partition is listed and scanned, so the read does not slow down as history grows.
    """
    return _store_and_read_day(spark, data_dir, USERS, run_date)


def transactions_day_slice(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write transactions for all run dates and read back the partition for ``run_date``.

    Transactions are partitioned by ingestion run date, which for late arrivals is days after the transaction date.
    """
    return _store_and_read_day(spark, data_dir, TRANSACTIONS, run_date)


def clickstream_day_slice(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write clicks for all run dates and read back the partition for ``run_date``.

    Returns the clicks ingested by one run. For clicks by event date, see :func:`clicks_by_date_and_action`.
    """
    return _store_and_read_day(spark, data_dir, CLICKS, run_date)


def catalog_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the processed zone as external tables and query them by name for daily row counts.

    Analysts can then use plain SQL without knowing paths or schemas.
    """
    landing = LandingZone(spark, data_dir)
    lake = Lake.scratch(spark)
    run_in_parallel(
        spark,
        lambda dataset: store_landed(landing.raw(dataset), dataset, lake),
        DATASETS,
    )
    catalog.declare_tables(spark, lake)
    return union_all(
        spark.table(catalog.qualified_table_name(lake, dataset))
        .groupBy(F.lit(dataset.catalog_table).alias("table_name"), *RUN_DAY_COLUMNS)
        .agg(F.count("*").alias("row_count"))
        for dataset in DATASETS
    )


def clicks_by_date_and_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clicks partitioned by event date and action, and count the clicks and users in each partition.

    A query for one day's purchases then scans a single partition, which includes late-arriving clicks.
    """
    lake = Lake.scratch(spark)
    clicks_by_event.overwrite_table(LandingZone(spark, data_dir).clicks(), lake)
    partitions = clicks_by_event.read(spark, lake).groupBy("event_date", "action")
    return partitions.agg(
        F.count("*").alias("click_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def compact_click_partitions(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Simulate three streaming click appends per day, compact each daily partition, and report row and file counts.

    Compaction reduces the overhead of opening many small files. The row counts confirm that no data was lost.
    """
    lake = Lake.scratch(spark)
    clicks = (
        LandingZone(spark, data_dir)
        .clicks_as_sent()
        .withColumn("ts_as_sent", F.col("ts"))
    )
    for hour in range(0, 24, _DELIVERY_HOURS):
        batch = clicks.filter(
            utc_hour("landed_at").between(hour, hour + _DELIVERY_HOURS - 1)
        )
        with SharedTable(spark, lake.dataset_path(CLICKS)).change() as change:
            arrivals.add(
                change, batch, CLICKS, lake, IngestionRoute.LIVE, run_day("landed_at")
            )
    file_stats = compaction.compact_dataset(spark, lake, CLICKS, target_bytes)
    compacted_clicks = arrivals.read_valid(
        spark, lake, CLICKS, ts_as_sent=StringType()
    ).withColumn("ts", F.col("ts_as_sent"))
    click_counts = compacted_clicks.groupBy(stored_run_date().alias("run_date")).agg(
        F.count("*").alias("click_count"),
        F.count_distinct(F.struct(*CLICKS.columns)).alias("distinct_clicks"),
    )
    return click_counts.join(file_stats, "run_date")


def curated_zone_publish(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish both dashboard tables from the processed zone and union them as ``mart``, ``label`` and ``metric``.

    Dashboards then read a few dozen pre-aggregated rows instead of every click and sale.
    """
    landing = LandingZone(spark, data_dir)
    lake = Lake.scratch(spark)
    run_in_parallel(
        spark,
        lambda dataset: store_day(landing.raw(dataset), dataset, lake, run_date),
        DATASETS,
    )
    return union_all(
        table.toDF("label", "metric").select(
            F.lit(name).alias("mart"),
            F.col("label").cast("string"),
            F.col("metric").cast("double"),
        )
        for name, table in curated.publish_dashboards(spark, lake).items()
    )


def users_upsert(
    spark: SparkSession, data_dir: str, first_load_end: date = FIRST_LOAD_END
) -> DataFrame:
    """Build the current users table from an initial load, then upsert the later uploads.

    The table has one row per user, so repeated profile uploads do not duplicate sales in a join.
    """
    lake = Lake.scratch(spark)
    for run_date, batch in _split_loads(
        LandingZone(spark, data_dir).raw(USERS), first_load_end
    ):
        merges.merge_users(batch, lake, run_date)
    return merges.read_users(spark, lake)


def transactions_merge(
    spark: SparkSession, data_dir: str, first_load_end: date = FIRST_LOAD_END
) -> DataFrame:
    """Build the current transactions table from an initial load, then upsert the later uploads.

    A resent transaction is counted once, with the amounts from its latest version.
    """
    lake = Lake.scratch(spark)
    for run_date, batch in _split_loads(
        LandingZone(spark, data_dir).raw(TRANSACTIONS), first_load_end
    ):
        merges.merge_transactions(batch, lake, run_date)
    return merges.read_transactions(spark, lake)


def revenue_mart_incremental_refresh(
    spark: SparkSession, data_dir: str, first_load_end: date = FIRST_LOAD_END
) -> DataFrame:
    """Build the daily sales mart from an initial load, then refresh it incrementally with the later uploads.

    A late-arriving sale updates the totals for its sale date without recomputing other dates.
    """
    lake = Lake.scratch(spark)
    for _, sales in _split_loads(LandingZone(spark, data_dir).sales(), first_load_end):
        sales_mart.refresh(sales, lake)
    return sales_mart.read(spark, lake)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each user's profile with its validity period (SCD Type 2).

    Supports point-in-time joins between past events and user profiles.
    """
    return curated.publish_user_history(
        LandingZone(spark, data_dir).users(), Lake.scratch(spark)
    )


def _store_and_read_day(
    spark: SparkSession, data_dir: str, dataset: Dataset, run_date: date
) -> DataFrame:
    lake = Lake.scratch(spark)
    store_landed(LandingZone(spark, data_dir).raw(dataset), dataset, lake)
    return read_day(spark, lake, dataset, run_date)


def _split_loads(df: DataFrame, first_load_end: date) -> list[tuple[date, DataFrame]]:
    """Split ``df`` at ``first_load_end`` into ``(run_date, rows)`` pairs for the initial and incremental loads."""
    is_initial_load = F.col("landed_at") < utc_midnight(first_load_end)
    return [
        (first_load_end, df.filter(is_initial_load)),
        (RUN_DATE, df.filter(~is_initial_load)),
    ]
