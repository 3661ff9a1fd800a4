"""Compare each job with its reference SQL on sample data, dirty data and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapwright.definitions import statements
from lapwright.jobs import discover_jobs
from tests.compare import assert_same_table, run_reference_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in statements()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in statements()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected (job, folder) pair to a future of its result. The jobs are small, so they run concurrently."""

    def run_job(name, folder):
        return JOBS[name](spark, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "unruly_dir", "empty_dir"])
def test_job_matches_reference_sql(request, results, name, folder):
    assert_same_table(
        results[name, folder].result(),
        run_reference_sql(name, request.getfixturevalue(folder)),
    )


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_job_without_reference_sql_handles_empty_tables(results, name, folder):
    assert results[name, folder].result().num_rows == (
        2 if name == "podium_model_backtest" else 0
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_reference_sql_returns_rows_on_dirty_data(name, unruly_dir):
    assert run_reference_sql(name, unruly_dir).num_rows > 0
