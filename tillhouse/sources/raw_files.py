"""Readers for raw text files: CSV uploads, JSON Lines, delivery files and landed stream records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tillhouse import storage
from tillhouse.datasets import STREAM_RECORDS_SCHEMA, Dataset, build_schema
from tillhouse.functions.csv_fields import COMMA_SEPARATED, CsvDialect
from tillhouse.operators.parsing import parse_lines
from tillhouse.pace import TriggerConfig
from tillhouse.runtime import checkpoint_rows
from tillhouse.sources.folders import TIMESTAMP_OPTIONS, create_empty_df

_FILE_PATH = "_metadata.file_path"


def read_records(
    spark: SparkSession,
    path: str,
    dataset: Dataset,
    dialect: CsvDialect | None = COMMA_SEPARATED,
) -> DataFrame:
    """Read a dataset's files recursively and parse them with :func:`~tillhouse.operators.parsing.parse_lines`."""
    read_fn = read_numbered_lines if dataset.csv_folder else read_lines
    return parse_lines(read_fn(spark, path), dataset, dialect)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List files recursively, returning the ``file_path`` reported in row metadata and the ``path`` to open."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        _FILE_PATH, "path"
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each delivery file (a few megabytes) as one row of ``file_path``, ``file_text`` and ``landed_at``."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        *_text_with_metadata_columns("file_text")
    )


def read_landed_records(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Read stream records under ``folder`` for one ``day`` or all days, including ``date`` and ``file_path``."""
    schema = build_schema(*STREAM_RECORDS_SCHEMA, date=DateType())
    partition_glob = f"{folder}/date={day or '*'}"
    if not storage.glob_exists(spark, partition_glob):
        return create_empty_df(spark, build_schema(*schema, file_path=StringType()))
    return (
        spark.read.schema(schema)
        .options(**TIMESTAMP_OPTIONS, basePath=folder)
        .json(partition_glob)
        .select("*", _FILE_PATH)
    )


def stream_landed_records(
    spark: SparkSession, folder: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Return a streaming DataFrame of the records landing under ``folder``, including ``file_path``."""
    reader = (
        trigger_config.reader(spark)
        .schema(STREAM_RECORDS_SCHEMA)
        .options(**TIMESTAMP_OPTIONS, recursiveFileLookup=True)
    )
    return reader.json(f"{folder}/date=*").select("*", _FILE_PATH)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files recursively, returning ``file_path``, ``line_text`` and ``landed_at`` for each line."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        *_text_with_metadata_columns("line_text")
    )


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files into the lines table schema: ``file_path``, ``line_no``, ``line_text`` and ``landed_at``.

    Large files are still read in parallel splits. Only per-split line counts are combined to compute the offsets.
    """
    lines_df = checkpoint_rows(
        spark.read.text(path, recursiveFileLookup=True).select(
            *_text_with_metadata_columns("line_text"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    splits_df = lines_df.groupBy("file_path", "split_start").agg(
        F.max("row_id").alias("last_id"), F.count("*").alias("size")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = splits_df.select(
        "file_path", "split_start", (last_line_no - F.col("last_id")).alias("offset")
    )
    return lines_df.join(offsets_df, ["file_path", "split_start"]).select(
        "file_path",
        (F.col("row_id") + F.col("offset")).alias("line_no"),
        "line_text",
        "landed_at",
    )


def _text_with_metadata_columns(text_alias: str) -> list[Column]:
    landed_at = F.col("_metadata.file_modification_time").alias("landed_at")
    return [F.col(_FILE_PATH), F.col("value").alias(text_alias), landed_at]
