"""Test that every job handles empty input tables."""

import pytest

from lendframe.jobs import find_jobs
from tests.support.background import precompute_in_background

JOBS = find_jobs()
# These jobs emit a row per table, rule or column even when the input is empty.
FIXED_ROW_COUNTS = {
    "validated_load": 23,
    "seed_load": 24,
    "rebuild_and_report": 11,
    "column_profile": 35,
    "dump_and_restore": 35,
    "nightly_update": 7,
    "bucket_records": 7,
}


@pytest.fixture(scope="module")
def job_rows(request, spark, empty_dir):
    yield from precompute_in_background(
        request, lambda name: JOBS[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(job_rows, name):
    assert len(job_rows(name=name)) == FIXED_ROW_COUNTS.get(name, 0)
