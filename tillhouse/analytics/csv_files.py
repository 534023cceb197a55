"""Audit of raw CSV files. Input is one row per line, from a lines table or ``raw_files.read_numbered_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.functions.csv_fields import TAB_EXPORT, field_count
from tillhouse.functions.values import has_content
from tillhouse.operators.columns import with_column_evaluated_once

_LINE_CATEGORIES = (
    "complete_lines",
    "short_lines",
    "overlong_lines",
    "blank_lines",
    "repeated_headers",
)


def count_lines_by_category(lines: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the lines after each file's header by category, and flag tab-separated exports.

    The CSV reader silently pads short lines and truncates overlong ones, and a truncated line may pass validation.
    """
    text = F.col("line_text")
    is_header = F.col("line_no") == 1
    extra_fields = F.col("fields") - len(dataset.columns)
    category = (
        F.when(is_header, None)
        .when(text == ",".join(dataset.columns), "repeated_headers")
        .when(extra_fields == 0, "complete_lines")
        .when(extra_fields > 0, "overlong_lines")
        .when(has_content(text), "short_lines")
        .otherwise("blank_lines")
    )
    categorized = with_column_evaluated_once(
        lines, "fields", field_count(text)
    ).withColumn("shape", category)
    return categorized.groupBy(F.lit(dataset.name).alias("dataset"), "file_path").agg(
        *(F.count_if(F.col("shape") == name).alias(name) for name in _LINE_CATEGORIES),
        F.max(is_header & text.startswith(TAB_EXPORT.separator)).alias("is_tab_export"),
    )
