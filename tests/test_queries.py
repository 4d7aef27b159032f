"""Tests for the named queries: execution plans, empty inputs and persisted output."""

import re
from functools import cache

import pytest

from caseloom.cli import get_named_queries
from tests.support import ExecutionTracker

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def run(spark):
    """Provide a cached query runner that returns the result and all of its physical plans."""

    @cache
    def run_query(name, data_dir):
        tracker = ExecutionTracker(spark)
        result_df = QUERIES[name](spark, data_dir)
        return result_df, [
            *tracker.plans(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        ]

    return run_query


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cross_joins_and_row_at_a_time_python_udfs(
    run, awkward_dir, name
):
    for plan in run(name, awkward_dir)[1]:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )


def test_captures_upstream_plans_of_persisted_result(run, awkward_dir):
    *upstream_plans, final_plan = run("gender_ratio", awkward_dir)[1]
    assert "Aggregate" not in final_plan and any(
        "Aggregate" in plan for plan in upstream_plans
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(run, empty_dir, name):
    result_df, _ = run(name, empty_dir)
    # The forecast returns rows for every disease in the lookup table, even those with no cases.
    if name == "case_forecast":
        result_df = result_df.filter("actual_cases + baseline + forecast != 0")
    # Reconciliation returns a row for the trend table even when it is empty.
    if name == "reconcile_stored_tables":
        assert result_df.collect() == [(None, "trend", 0, 0, 0, 0)]
    else:
        assert result_df.count() == 0


def test_explicit_output_path_persists_table(spark, awkward_dir, tmp_path):
    result_df = QUERIES["gender_ratio"](spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "disease_gender_ratio_data"))
    assert stored_df.count() == result_df.count() > 0
