"""Tests that every job with an exact expected result matches its DuckDB reference SQL."""

from contextlib import nullcontext

import pytest

from reelgrade.jobs import JOBS
from tests.support import (
    assert_matches_sql,
    planned_as_if_large,
    run_concurrently,
    get_reference_sql,
)


@pytest.fixture(
    scope="module", params=["sample_tables", "dirty_tables", "empty_tables"]
)
def comparisons(request, spark):
    """Compare the selected jobs with their SQL on one dataset, forcing large-input plans for dirty data."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    selected_jobs = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(
            JOBS[name](spark, data_dir), get_reference_sql(JOBS[name]), data_dir
        )

    with (
        planned_as_if_large(spark) if request.param == "dirty_tables" else nullcontext()
    ):
        return run_concurrently(compare, selected_jobs)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
