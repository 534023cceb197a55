"""Validation that splits raw rows into valid rows and rejects, and converts valid rows to their declared types."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillhouse.datasets import Dataset
from tillhouse.functions.times import parse_date, parse_instant
from tillhouse.functions.values import null_as_false, is_finite
from tillhouse.operators.columns import with_column_evaluated_once


def _combine_rules(dataset: Dataset) -> Column:
    return reduce(and_, map(F.expr, dataset.rules.values()))


def is_valid(dataset: Dataset) -> Column:
    """Return whether a row passes every rule. Never null: a rule that evaluates to null counts as failed."""
    return null_as_false(_combine_rules(dataset))


def first_failed_rule(dataset: Dataset) -> Column:
    """Return the name of the first rule a row fails, or null for a valid row."""
    return F.coalesce(
        *(
            F.when(~null_as_false(F.expr(rule)), name)
            for name, rule in dataset.rules.items()
        )
    )


def parse_time_column(dataset: Dataset) -> Column:
    """Parse the dataset's time column as its declared date or timestamp type. Unparseable values become null."""
    parse = parse_date if dataset.time_type == DateType() else parse_instant
    return parse(F.col(dataset.time_column))


def filter_valid_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the valid rows unchanged, including duplicates."""
    return raw_df.filter(_combine_rules(dataset))


def invalid_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the invalid rows unchanged, including duplicates."""
    return raw_df.filter(~is_valid(dataset))


def build_rejects(raw_df: DataFrame, dataset: Dataset, *group_cols: str) -> DataFrame:
    """Deduplicate invalid rows within each ``group_cols`` group, counting occurrences in ``copies``."""
    return (
        invalid_rows(raw_df, dataset)
        .groupBy(*dataset.columns, *group_cols)
        .agg(F.count("*").alias("copies"))
    )


def to_processed_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the valid rows typed for the processed zone. Unparseable times become null and their rows are kept."""
    return filter_valid_rows(raw_df, dataset).withColumn(
        dataset.time_column, parse_time_column(dataset)
    )


def to_timestamped_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the processed rows that have a parseable date or timestamp."""
    typed_df = with_column_evaluated_once(
        filter_valid_rows(raw_df, dataset),
        dataset.time_column,
        parse_time_column(dataset),
    )
    return typed_df.filter(F.col(dataset.time_column).isNotNull())


def filter_sales(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a finite total. NaN and infinite totals pass validation but would corrupt sums."""
    return transactions.filter(is_finite(F.col("total")))
