"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    customers,
    ingest,
    items,
    quality,
    revenue,
    streams,
    tables,
    traffic,
)

Plan = Callable[Concatenate[SparkSession, str, ...], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan packages, keyed by name."""
    return {
        name: member
        for package in (
            ingest,
            tables,
            quality,
            revenue,
            customers,
            items,
            traffic,
            streams,
        )
        for name, member in vars(package).items()
        if inspect.isfunction(member)
        and member.__module__ == package.__name__
        and not name.startswith("_")
    }


def get_plan_settings(plan: Plan) -> dict[str, object]:
    """Return a plan's parameters after ``spark`` and ``data_dir``, mapped to their default values."""
    _spark, _data_dir, *params = inspect.signature(plan).parameters.values()
    return {param.name: param.default for param in params}
