"""Test that every job with a reference SQL query matches it on both sample and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from loanreach.jobs import JOBS
from loanreach.operators.skew import MAX_GROUP_ROWS_KEY
from loanreach.plans import (
    database_sql,
    engagement_sql,
    lending_sql,
    loading_sql,
    measurement_sql,
    membership_sql,
    quality_sql,
    targeting_sql,
)
from loanreach.streaming import results_sql
from tests.support import (
    assert_matches_sql,
    executed_plan,
    collect_sorted_rows,
    settings,
)

SQL_MODULES = (
    loading_sql,
    database_sql,
    quality_sql,
    membership_sql,
    targeting_sql,
    engagement_sql,
    measurement_sql,
    lending_sql,
    results_sql,
)
SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}

FILE_BASED_JOBS = {"load_files", "scan_export_files"}

SKEW_HANDLING_JOBS = [
    "attribution_window_sweep",
    "channel_paths",
    "contact_fatigue",
    "frequency_cap",
    "multi_touch_attribution",
    "placement_attribute",
    "placement_first",
]


@pytest.fixture(scope="class")
def results(request, spark):
    """Run the test class's selected jobs and yield a function that returns a job's result by name.

    Jobs run concurrently because a single job on small tables leaves most cores idle.
    """
    input_dir = request.getfixturevalue(request.cls.tables)
    jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if item.cls is request.cls
    )

    def run_job(job: str) -> DataFrame:
        result = JOBS[job](spark, input_dir)
        result.toArrow()
        return result

    with settings(spark, getattr(request.cls, "settings", {})), ThreadPoolExecutor(
        4
    ) as pool:
        futures = {
            job: pool.submit(inheritable_thread_target(spark)(run_job), job)
            for job in jobs
        }
        yield lambda job: futures[job].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_STATEMENTS)
class TestSampleTables:
    tables = "sample_dir"

    def test_result(self, results, sample_dir, job):
        assert_matches_sql(results(job), sample_dir, SQL_STATEMENTS[job])

    def test_plan_has_no_cross_join_or_row_wise_python_udf(self, results, job):
        plan = executed_plan(results(job))
        assert not any(
            operator in plan
            for operator in (
                "CartesianProduct",
                "BroadcastNestedLoopJoin",
                "BatchEvalPython",
            )
        )


class TestAwkwardTables:
    tables = "awkward_dir"

    @pytest.mark.parametrize("job", SQL_STATEMENTS)
    def test_result(self, results, awkward_dir, job):
        assert collect_sorted_rows(
            results(job)
        ), "two empty results would prove nothing"
        assert_matches_sql(results(job), awkward_dir, SQL_STATEMENTS[job])


class TestSplittingHotGroups:
    tables = "awkward_dir"
    settings = {MAX_GROUP_ROWS_KEY: 12}

    @pytest.mark.parametrize("job", SKEW_HANDLING_JOBS)
    def test_result(self, results, awkward_dir, job):
        assert_matches_sql(results(job), awkward_dir, SQL_STATEMENTS[job])


class TestEmptyTables:
    tables = "empty_dir"

    @pytest.mark.parametrize("job", SQL_STATEMENTS)
    def test_result(self, results, empty_dir, job):
        assert_matches_sql(results(job), empty_dir, SQL_STATEMENTS[job])

    @pytest.mark.parametrize(
        "job",
        sorted(
            JOBS.keys() - SQL_STATEMENTS.keys() - FILE_BASED_JOBS - {"monthly_close"}
        ),
    )
    def test_jobs_without_reference_sql_return_no_rows_or_zero_totals(
        self, results, job
    ):
        grand_totals = {"approx_reach": [(None, None, 0, 0)]}
        assert collect_sorted_rows(results(job)) == grand_totals.get(job, [])
