"""Check jobs that cannot be expressed in SQL against a row-by-row reference implementation."""

import pytest

from shelfspark.cli import discover_jobs
from tests.brute_force import ExpectedResults
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name",
    [name for name in discover_jobs() if hasattr(ExpectedResults.__wrapped__, name)],
)
def test_job_matches_brute_force(job_results, data_dir, name):
    assert_same_rows(
        job_results[name, data_dir].result(), getattr(ExpectedResults(data_dir), name)()
    )
