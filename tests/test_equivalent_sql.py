"""Test that each job with an equivalent SQL query exactly matches that query's DuckDB result."""

import pytest

from lendframe.jobs import load_equivalent_sql, find_jobs
from tests.support.background import precompute_in_background
from tests.support.tables import multiset, sql_rows

JOBS = {name: job for name, job in find_jobs().items() if load_equivalent_sql(job)}


@pytest.fixture(scope="module")
def folders(sample_dir, unruly_dir):
    return {"sample": sample_dir, "unruly": unruly_dir}


@pytest.fixture(scope="module")
def job_rows(request, spark, strained, folders):
    sessions = {"sample": spark, "unruly": strained}
    yield from precompute_in_background(
        request, lambda name, data: multiset(JOBS[name](sessions[data], folders[data]))
    )


@pytest.mark.parametrize("data", ["sample", "unruly"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_equivalent_sql(job_rows, folders, name, data):
    expected = multiset(sql_rows(folders[data], load_equivalent_sql(JOBS[name])))
    assert expected, "the input gives this job nothing to find"
    assert job_rows(name=name, data=data) == expected
