"""Check that each job with an exact expected result matches its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillhouse.jobs.catalogue import get_all_jobs
from tillhouse.jobs.plain_sql import load_reference_sql

JOBS = get_all_jobs()
REFERENCE_QUERIES = load_reference_sql()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected test cases concurrently, since each is too small to use all cores on its own."""

    def assert_job_matches_sql(name: str, data_dir: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, REFERENCE_QUERIES[name]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(
            assert_job_matches_sql, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in REFERENCE_QUERIES])
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
