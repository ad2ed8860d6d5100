"""Tests for every job with an exact expected result, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.expected import EXACT_JOBS, assert_exact
from tests.support import LARGE_INPUT_CONF


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark stages."""
    large_input_session = spark.newSession()
    for name, value in LARGE_INPUT_CONF.items():
        large_input_session.conf.set(name, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (large_input_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    test_cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, name): pool.submit(assert_exact, job, *inputs[name])
        for job, name in test_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXACT_JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_sql_or_brute_force_reference(comparisons, tables, job):
    comparisons[job, tables].result()
