"""Tests for registering the processed zone as external tables."""

from datetime import date

from tests.support import START, click, list_data_files, make_landing_df, collect_rows
from tillhouse.datasets import CLICKS, TRANSACTIONS, USERS
from tillhouse.sinks import catalog
from tillhouse.sinks.processed import store_day


def test_reregistering_discovers_new_partitions_and_drop_preserves_files(spark, lake):
    table_name = catalog.qualified_table_name(lake, CLICKS)
    for day in (1, 2):
        store_day(
            make_landing_df(spark, CLICKS, [click(f"E{day}")]),
            CLICKS,
            lake,
            date(2026, 1, day),
        )
        catalog.declare_tables(spark, lake)
        assert spark.table(table_name).count() == day

    partition_query = f"SELECT event_id, ts FROM {table_name} WHERE processed_time_month = '01' AND processed_time_day = '2'"
    assert collect_rows(spark.sql(partition_query)) == [("E2", START)]
    files_before = list_data_files(lake.processed)
    spark.sql(f"DROP DATABASE {lake.database} CASCADE")
    assert list_data_files(lake.processed) == files_before


def test_tables_have_expected_types_before_first_write(spark, lake):
    catalog.declare_tables(spark, lake)
    for dataset, expected_type in [
        (USERS, "date"),
        (TRANSACTIONS, "timestamp"),
        (CLICKS, "timestamp"),
    ]:
        table_df = spark.table(catalog.qualified_table_name(lake, dataset))
        assert dict(table_df.dtypes)[dataset.time_column] == expected_type
        assert table_df.isEmpty()
