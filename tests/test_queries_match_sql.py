"""Check that every query with a reference SQL definition returns the same result as that SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    configured,
    physical_plan,
    written_plans,
)
from touchline.queries.catalog import all_queries
from touchline.queries.sql import list_definition_names, build_statement

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in list_definition_names() if name in QUERIES]
CONF_BY_DATASET = {"sample_dir": {}, "awkward_dir": LARGE_SCALE_CONF, "empty_dir": {}}
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def comparisons(request, spark) -> dict[str, Future]:
    """Futures for the selected comparisons on one dataset. They run concurrently because each mostly waits."""
    data_dir = request.getfixturevalue(request.param)

    def check_query(name: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        plan = physical_plan(result_df)
        assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
        assert_matches_sql(result_df, build_statement(name), data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with configured(
        spark, CONF_BY_DATASET[request.param]
    ), written_plans() as plans, ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check_query, name) for name in query_names}
    assert not [
        plan
        for plan in plans
        if any(operator in plan for operator in FORBIDDEN_OPERATORS)
    ]
    return futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
