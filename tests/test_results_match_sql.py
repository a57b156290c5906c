"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark import inheritable_thread_target

from hostpulse.operators.slicing import SLICE_ROWS_SETTING
from hostpulse.plans.catalog import JOBS
from tests.support import assert_same_rows, get_physical_plan, run_sql, settings


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, small_data):
    """Map each selected job to a future of its plan and rows. Jobs mostly idle on small tables, so run them concurrently."""

    def run_job(name):
        result = JOBS[name](spark, small_data)
        return get_physical_plan(result), result.toArrow()

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with settings(spark, {SLICE_ROWS_SETTING: 1000}), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(inheritable_thread_target(spark)(run_job), name)
            for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(outcomes, small_data, name):
    plan, result = outcomes[name].result()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    expected = run_sql(get_reference_sql(name), small_data)
    assert result.column_names == expected.column_names
    assert result.num_rows > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "other", [[], [{"a": 1.001}], [{"a": None}], [{"b": 1.0}], [{"a": 1.0}, {"a": 1.0}]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"a": 1.0}], other)
