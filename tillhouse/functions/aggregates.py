"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column under its original name, for rolling up partial aggregates."""
    return [F.sum(name).alias(name) for name in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 for a group with no matches."""
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
