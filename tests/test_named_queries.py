"""Tests for the named queries on realistic, edge-case and empty tables."""

import pytest

from cohortcast.catalog import named_queries, load_reference_sql
from tests.query_runs import DATA_DIR_FIXTURES, run_selected_queries
from tests.sql_check import assert_matches_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_reference_sql(query)
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def runs(request):
    yield from run_selected_queries(request, QUERIES)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(runs, name, folder):
    run = runs[name, folder].result()
    assert_matches_sql(run.rows, load_reference_sql(QUERIES[name]), run.data_dir)
    assert run.rows.num_rows or folder != "sample_dir"


@pytest.mark.parametrize("folder", ["sample_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_plan_has_only_equi_joins_and_no_python_udfs(runs, name, folder):
    plan = runs[name, folder].result().plan
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"):
        assert operator not in plan
