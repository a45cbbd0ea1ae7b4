"""Test that every job expressible in plain SQL matches its DuckDB reference query on typical, dirty and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from langcensus.cli import find_jobs
from tests.support import LARGE_SCALE_CONF, TABLE_SETS, assert_matches_sql, settings


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


JOBS = [job for job in find_jobs().values() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently in separate sessions because each uses few cores."""

    def compare(job, data_dir, is_large_scale):
        session = spark.newSession()
        with settings(session, LARGE_SCALE_CONF if is_large_scale else {}):
            assert_matches_sql(job(session, data_dir), data_dir, get_reference_sql(job))

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for item in request.session.items:
        if item.originalname == test_job_agrees_with_sql.__name__:
            job, tables = item.callspec.params["job"], item.callspec.params["tables"]
            fixture_name, is_large_scale = TABLE_SETS[tables]
            futures[job, tables] = pool.submit(
                compare, job, request.getfixturevalue(fixture_name), is_large_scale
            )
    yield futures
    pool.shutdown(cancel_futures=True)


def test_most_jobs_have_reference_sql():
    assert len(JOBS) >= 59


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("tables", TABLE_SETS)
def test_job_agrees_with_sql(comparisons, tables, job):
    comparisons[job, tables].result()
