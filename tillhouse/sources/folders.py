"""Readers for tables written by this library's jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import storage

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class FileFormat:
    """A file format with the write and read options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str]
    read_options: Mapping[str, str]


PARQUET = FileFormat("parquet", {"compression": "snappy"}, {})

# Spark's default timestamp format for text files would truncate to milliseconds.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
JSON = FileFormat("json", TIMESTAMP_OPTIONS, {})

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **TIMESTAMP_OPTIONS,
}
# Null is written as an empty field and the empty string as "". The reader distinguishes them only if
# nullValue is some other string, so use a sentinel made of Unicode noncharacters.
CSV = FileFormat(
    "csv",
    _CSV_OPTIONS,
    {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\ufdd0\ufdef\ufdd0"},
)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame, built in the JVM to avoid starting a Python worker."""
    return spark.range(0).select(
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in _parse_schema(schema)
        )
    )


def read_folder(
    spark: SparkSession,
    base_path: str,
    schema: StructType | str,
    file_format: FileFormat = PARQUET,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read the table at ``base_path``, or just the partition folders in ``only``. Missing folders yield no rows."""
    folders = [
        folder
        for folder in ([base_path] if only is None else only)
        if storage.exists(spark, folder)
    ]
    if not folders:
        return create_empty_df(spark, schema)
    reader = spark.read.format(file_format.name).options(
        **file_format.read_options, basePath=base_path
    )
    return (
        reader.schema(schema).load(folders).select(*_parse_schema(schema).fieldNames())
    )


def read_partitions(
    spark: SparkSession,
    base_path: str,
    schema: StructType | str,
    partition_col: str,
    values: Iterable[str | None],
) -> DataFrame:
    """Read the partitions matching the given date or numeric values of the top-level partition column."""
    folders = [
        f"{base_path}/{partition_col}={NULL_PARTITION if value is None else value}"
        for value in values
    ]
    return read_folder(spark, base_path, schema, only=folders)


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
