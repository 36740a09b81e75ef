"""Tests that each job with a SQL definition returns the same result as that query."""

import pytest

from starcast.catalog import PACKAGE_DIR, discover_jobs
from tests.helpers import assert_same_table, run_sql_definition, run_jobs

SQL_DEFINED_JOBS = sorted(
    {path.stem for path in PACKAGE_DIR.glob("*/sql/*.sql")} & discover_jobs().keys()
)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run only the jobs whose tests were selected and return their results."""
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    }
    return run_jobs(spark, data_dir, sorted(selected_jobs))


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(results, data_dir, name):
    expected = run_sql_definition(data_dir, name)
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
