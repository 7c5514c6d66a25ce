"""Feed jobs against the SQL that states their results, on a clean and an odd sample."""

from __future__ import annotations

import pytest

from seismark.plans import feed_jobs
from tests.helpers import assert_same_rows, duckdb_views, spark_rows

JOBS = sorted(feed_jobs.SQL_BY_JOB)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_feed_job_matches_sql(spark, request, sample, name):
    data_dir = request.getfixturevalue(sample)
    job = getattr(feed_jobs, name)
    actual = spark_rows(job(spark, data_dir))
    expected = duckdb_views(data_dir).execute(feed_jobs.SQL_BY_JOB[name]).fetchall()
    assert_same_rows(actual, expected)
