"""Table and partition overwrites for data that can be recomputed from its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.folders import PARQUET, FileFormat, read_folder


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits large partitions across tasks."""
    return df.hint("rebalance", *partition_by)


def overwrite_folder(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite all data at ``path`` with ``df``."""
    writer = df.write.format(file_format.name).options(
        **file_format.write_options, partitionOverwriteMode="static"
    )
    writer.partitionBy(list(partition_by)).mode("overwrite").save(path)


def publish(df: DataFrame, path: str, file_format: FileFormat = PARQUET) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    overwrite_folder(df, path, file_format)
    return read_folder(df.sparkSession, path, df.schema, file_format)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: FileFormat = PARQUET,
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.format(file_format.name).options(
        **file_format.write_options, partitionOverwriteMode="dynamic"
    )
    writer.partitionBy(*partition_by).mode("overwrite").save(path)


def collect_partition_values(
    df: DataFrame, partition_col: Column | str
) -> list[str | None]:
    """Collect the distinct partition values in ``df`` as they appear in folder names, one short string each."""
    partition_col = (
        F.col(partition_col) if isinstance(partition_col, str) else partition_col
    )
    values_df = (
        df.select(partition_col.alias("value"))
        .distinct()
        .select(F.col("value").cast("string"))
    )
    return [row.value for row in values_df.collect()]
