"""Every job with a SQL specification must return exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hushgate.catalog import JOBS
from hushgate.specification import load_job_sql, get_sql_path
from tests.support.comparing import assert_tables_equal, run_sql
from tests.support.sessions import LARGE_SCALE_SETTINGS, create_session_with_settings
from tests.support.tables import write_tables

JOBS_WITH_SQL_SPEC = [name for name, job in JOBS.items() if get_sql_path(job).exists()]
SCENARIOS = ["sample", "awkward", "empty"]
MAX_CONCURRENT_JOBS = 6


@pytest.fixture(scope="module")
def scenarios(sample_data, awkward_data, tmp_path_factory):
    """Return the data directory and Spark session settings for each scenario."""
    return {
        "sample": (sample_data("sf0.001"), {}),
        "awkward": (awkward_data, LARGE_SCALE_SETTINGS),
        "empty": (write_tables(tmp_path_factory.mktemp("empty")), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, scenarios):
    """Yield a future for each selected test's result. Jobs this small are mostly idle, so they run concurrently."""

    def run_job(job: str, scenario: str):
        data_dir, settings = scenarios[scenario]
        return JOBS[job](
            create_session_with_settings(spark, settings), data_dir
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (case["job"], case["scenario"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL_SPEC)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_job_matches_sql_spec(results, scenarios, job, scenario):
    expected = run_sql(load_job_sql(JOBS[job]), scenarios[scenario][0])
    assert (
        expected.num_rows or scenario != "awkward"
    ), "the awkward data should give every job something to find"
    assert_tables_equal(results[job, scenario].result(), expected)
