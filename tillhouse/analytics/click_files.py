"""Audits of raw click files. Input is one row per line, from a lines table or ``raw_files.read_numbered_lines``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import CLICKS
from tillhouse.functions.json_fields import (
    entries_by_key,
    strip_string_values,
    parse_tagged_document,
    top_level_types,
)
from tillhouse.functions.times import utc_midnight
from tillhouse.operators.columns import with_column_evaluated_once
from tillhouse.operators.parsing import parse_json_lines
from tillhouse.operators.validation import invalid_rows, is_valid, parse_time_column


def rejects_with_source(lines: DataFrame) -> DataFrame:
    """Return each distinct rejected record with its count, first source location and, if malformed, raw text."""
    invalid = invalid_rows(parse_json_lines(lines, CLICKS), CLICKS)
    grouped = invalid.groupBy(
        *CLICKS.columns,
        F.when(F.col("damaged"), F.col("line_text")).alias("corrupt_line"),
    )
    rejects = grouped.agg(
        F.count("*").alias("copies"),
        F.min(F.struct("file_path", "line_no")).alias("first"),
    )
    return rejects.select("first.*", *CLICKS.columns, "corrupt_line", "copies")


def summarize_hour_folders(lines: DataFrame, day: date) -> DataFrame:
    """Count files, rows, valid clicks and valid clicks from earlier days in each hourly partition of ``day``.

    Paths are relative to the raw zone. The day filter is pushed down to the scan, so other lines are not parsed.
    """
    path = F.col("file_path")
    day_prefix = f"{day:%Y/%m/%d}/"
    day_lines = lines.filter(
        path.startswith(day_prefix) & path.rlike(rf"\A{day_prefix}[^/]+/[^/]+\z")
    )
    valid = is_valid(CLICKS)
    return (
        parse_json_lines(day_lines, CLICKS)
        .groupBy(F.split_part(path, F.lit("/"), F.lit(4)).alias("hour_folder"))
        .agg(
            F.count_distinct("file_path").alias("file_count"),
            F.count("*").alias("row_count"),
            F.count_if(valid).alias("valid_count"),
            F.count_if(
                valid & (parse_time_column(CLICKS) < F.lit(utc_midnight(day)))
            ).alias("earlier_count"),
        )
    )


def key_drift(lines: DataFrame) -> DataFrame:
    """Report schema drift: each top-level JSON key and value type, when it was seen and whether the key is declared.

    Most lines differ only in their string values, so they are grouped by structure and each structure is parsed once.
    """
    structures = lines.groupBy(
        strip_string_values(F.col("line_text")).alias("outline")
    ).agg(
        F.count("*").alias("line_count"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )
    documents = with_column_evaluated_once(
        structures, "document", parse_tagged_document(F.col("outline"))
    )
    entries = with_column_evaluated_once(
        documents, "entries", entries_by_key(F.col("document"))
    )
    keys = entries.select(
        "line_count",
        "first_seen",
        "last_seen",
        F.inline(top_level_types(F.col("entries"))),
    )
    return keys.groupBy("key_name", "value_kind").agg(
        F.sum("line_count").alias("line_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.col("key_name").isin(CLICKS.columns).alias("declared"),
    )
