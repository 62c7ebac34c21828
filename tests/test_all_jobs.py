"""Every job runs on the smallest table set and returns its columns."""

from __future__ import annotations

import pytest

from plantmetrics.__main__ import available_jobs

JOBS = available_jobs()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_smallest_tables(spark, sf0001, name):
    df = JOBS[name](spark, sf0001)
    assert df.columns
    assert df.count() >= 0
