"""Helper expressions for string and numeric columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_content(text: Column) -> Column:
    """Check whether ``text`` contains a non-whitespace character."""
    return text.rlike(r"\S")


def page_path(page: Column | str) -> Column:
    """Strip the query string from ``page``."""
    return F.substring_index(page, "?", 1)


def digit_shape(text: Column | str) -> Column:
    """Replace every ASCII digit in ``text`` with 9, so that values can be grouped by format."""
    return F.translate(text, "012345678", "999999999")


def is_finite(number: Column) -> Column:
    """Check that ``number`` is neither infinite nor NaN, which Spark orders above positive infinity."""
    return (number > -math.inf) & (number < math.inf)


def null_as_false(predicate: Column) -> Column:
    """Coalesce a null ``predicate`` to false, so that the result and its negation cover every row."""
    return F.coalesce(predicate, F.lit(False))
