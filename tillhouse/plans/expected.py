"""Expected results for each plan, defined as DuckDB SQL queries over the landing tables.

A plan's reference query is the ``.sql`` file of the same name next to its code. It favors readability over speed and
may use the views in :mod:`tillhouse.plans.shared_views`. For approximations and models, other files in the same
directory define the exact values used to evaluate them.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from tillhouse.plans.shared_views import SHARED_VIEWS


def get_sql_path(plan: Callable[..., object]) -> Path:
    """Return the path of a plan's reference query. The file does not exist for approximations and trained models."""
    return Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")


def load_expected_sql(plan: Callable[..., object], name: str | None = None) -> str:
    """Load a plan's reference query, or the query ``name`` from the same directory, as runnable SQL."""
    path = get_sql_path(plan).with_stem(name or plan.__name__)
    return _with_shared_views(path.read_text(encoding="utf-8"))


def _with_shared_views(query: str) -> str:
    """Return ``query`` with the shared views it depends on prepended as CTEs."""
    ctes: list[str] = []
    for name, view_sql in reversed(SHARED_VIEWS.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in [query, *ctes]):
            ctes.insert(0, f"{name} AS ({view_sql})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
