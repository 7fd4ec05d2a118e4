"""Tests that each job with a SQL equivalent matches it on realistic, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from deckmill.cli import JOBS
from deckmill.sql_twins import has_sql_equivalent
from tests.support import assert_rows_equal, run_reference_sql


@pytest.fixture(scope="module")
def results(request, spark, any_dir):
    """Run the selected jobs concurrently, since one job on small tables leaves most cores idle."""

    def run_job(name):
        df = JOBS[name](spark, any_dir)
        df.collect()
        return df

    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(selected_jobs)}


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_equivalent(name)])
def test_job_matches_reference_sql(results, any_dir, name):
    assert_rows_equal(results[name].result(), run_reference_sql(name, any_dir))
