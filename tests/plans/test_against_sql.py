"""Check that every job with a reference SQL query returns exactly the same result as that query.

Each job runs on realistic, empty and edge-case tables. Edge-case runs split hot keys, and streams
read one file per micro-batch. Small jobs leave most cores idle, so several run concurrently.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderflow.catalog import discover_all_jobs
from orderflow.crosscheck import load_reference_sql, sql_path
from orderflow.streaming.runner import StreamOptions
from tests.support.checks import assert_matches_sql
from tests.support.tables import STRESS_SETTINGS, settings

JOBS = {
    name: job for name, job in discover_all_jobs().items() if sql_path(job).exists()
}


def compare(job, spark, folder):
    is_stream = "intake" in inspect.signature(job).parameters
    options = {"intake": StreamOptions(files_per_batch=1)} if is_stream else {}
    assert_matches_sql(job(spark, folder, **options), load_reference_sql(job), folder)


@pytest.fixture(scope="module")
def comparisons(request, spark, small, awkward, empty):
    """Submit the selected tests' comparisons to a thread pool and yield their futures by case."""
    stress_spark = spark.newSession()
    inputs = {
        "realistic": (spark, small),
        "awkward": (stress_spark, awkward),
        "empty": (spark, empty),
    }
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    with settings(stress_spark, STRESS_SETTINGS), ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(compare, JOBS[case[0]], *inputs[case[1]])
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
