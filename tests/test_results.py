"""Compare each job's result with its SQL spec, or with a brute-force reference if it has no spec."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from tests.brute_force import assert_matches_reference
from tillhouse.registry import get_all_jobs

JOBS = get_all_jobs()

# These jobs publish under the same catalog names, so they must not run concurrently.
PUBLISHERS = {
    "publish_staging_views",
    "load_raw_tables",
    "append_landed_files",
    "sales_files_to_staging",
    "landing_to_tested_staging",
    "sales_margin_mart",
    "weather_sales_mart",
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


def find_unscalable_operators(df):
    """Return the plan's cross joins, Python UDFs and RDD inputs not checkpointed to shared storage."""
    execution = df._jdf.queryExecution()
    plan = execution.executedPlan().toString()
    leaves = execution.optimizedPlan().collectLeaves()
    inputs = (leaves.apply(index) for index in range(leaves.size()))
    rdds = (leaf.rdd() for leaf in inputs if leaf.nodeName() == "LogicalRDD")
    uncheckpointed_rdds = [
        str(rdd) for rdd in rdds if rdd.getCheckpointFile().isEmpty()
    ]
    return uncheckpointed_rdds + [
        operator for operator in UNSCALABLE_OPERATORS if operator in plan
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs):
    """Yield a future per selected test case. Small jobs mostly wait, so several run concurrently."""
    catalog_lock = Lock()

    def run_job(name, dataset):
        with catalog_lock if name in PUBLISHERS else nullcontext():
            result_df = JOBS[name](spark, data_dirs[dataset])
            return result_df.toArrow(), find_unscalable_operators(result_df)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_with_scalable_plan(outcomes, data_dirs, name, data):
    actual, unscalable_operators = outcomes.pop((name, data)).result()
    assert_matches_reference(name, actual, data_dirs[data])
    assert not unscalable_operators


def test_plan_check_detects_cross_joins_and_uncheckpointed_rdds(spark):
    assert find_unscalable_operators(spark.range(2).join(spark.range(3)))
    assert find_unscalable_operators(spark.createDataFrame([(1,)], "id int"))
