"""Helpers for running named queries concurrently, since a small query mostly uses one core."""

import threading
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cohortcast.catalog import Query

THREADS = 6
DATA_DIR_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")


class QueryRun(NamedTuple):
    rows: pa.Table
    plan: str
    data_dir: str


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def sum_operator_metric(df: DataFrame, operator: str, metric: str) -> int:
    """Execute `df` and sum `metric` over the plan nodes whose name starts with `operator`."""

    def sum_subtree(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if name.startswith(operator) else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def run_selected_queries(
    request: pytest.FixtureRequest, queries: Mapping[str, Query]
) -> Iterator[dict[tuple[str, str], Future[QueryRun]]]:
    """Submit a query for each (`name`, `folder`) parameter pair in the module's selected tests.

    For `sample_dir`, a run's `plan` also includes the plans of the query's checkpoints and writes.
    """
    spark = request.getfixturevalue("spark")
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    dataframe_cls = type(spark.range(0))
    thread_state = threading.local()

    def with_plan_capture(method):
        def wrapper(df, *args):
            if getattr(thread_state, "plans", None) is not None:
                thread_state.plans.append(get_physical_plan(df))
            return method(df, *args)

        return wrapper

    def run_query(name: str, fixture_name: str, data_dir: str) -> QueryRun:
        thread_state.plans = [] if fixture_name == "sample_dir" else None
        result_df = queries[name](spark, data_dir)
        table = result_df.toArrow()
        return QueryRun(
            table,
            "".join([*(thread_state.plans or []), get_physical_plan(result_df)]),
            data_dir,
        )

    pool = ThreadPoolExecutor(THREADS)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
        )
        patch.setattr(
            dataframe_cls,
            "write",
            property(with_plan_capture(dataframe_cls.write.fget)),
        )
        yield {
            (name, fixture_name): pool.submit(
                run_query, name, fixture_name, request.getfixturevalue(fixture_name)
            )
            for name, fixture_name in dict.fromkeys(
                (case["name"], case["folder"]) for case in cases
            )
        }
        pool.shutdown(cancel_futures=True)
