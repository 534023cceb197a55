"""Column, union and join helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column whose expression, such as a parser, must be evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter on it, but stops at a generator.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left (outer, semi, anti) joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
