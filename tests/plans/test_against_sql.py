"""Tests that each plan matches its reference SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import Future
from typing import NamedTuple

import pyarrow as pa
import pytest

from tests.support import (
    STRESS_CONF,
    assert_matches_sql,
    get_test_data_dir,
    physical_plan,
    get_selected_params,
    create_session_with_conf,
    run_concurrently,
)
from tillhouse.plans.expected import load_expected_sql, get_sql_path
from tillhouse.plans.index import discover_plans

PLANS = discover_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_sql_path(plan).exists()]


class PlanResult(NamedTuple):
    rows: pa.Table
    physical_plan: str
    folder: str


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def outcomes(request, spark, odd_folder, empty_folder) -> dict[str, Future[PlanResult]]:
    folder, conf = {
        "sample": (get_test_data_dir("sf0.001"), {}),
        "odd": (str(odd_folder), STRESS_CONF),
        "empty": (str(empty_folder), {}),
    }[request.param]

    def run_plan(name: str) -> PlanResult:
        result = PLANS[name](create_session_with_conf(spark, conf), folder)
        return PlanResult(result.toArrow(), physical_plan(result), folder)

    return run_concurrently(spark, run_plan, get_selected_params(request, "name"))


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_reference_sql(outcomes, name):
    plan_result = outcomes[name].result()
    assert_matches_sql(
        plan_result.rows, load_expected_sql(PLANS[name]), plan_result.folder
    )


@pytest.mark.parametrize("name", PLANS)
def test_runs_without_python_workers_or_nested_loop_joins(outcomes, name):
    plan = outcomes[name].result().physical_plan
    assert not [
        node
        for node in ("EvalPython", "InPandas", "CartesianProduct", "NestedLoopJoin")
        if node in plan
    ]
