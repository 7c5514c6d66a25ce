"""Catalog jobs against the SQL that states their results, on a clean and an odd sample."""

from __future__ import annotations

import pytest

from seismark.plans import catalog_jobs
from tests.helpers import assert_same_rows, duckdb_views, spark_rows

JOBS = sorted(catalog_jobs.SQL_BY_JOB)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_catalog_job_matches_sql(spark, request, sample, name):
    data_dir = request.getfixturevalue(sample)
    job = getattr(catalog_jobs, name)
    actual = spark_rows(job(spark, data_dir))
    expected = duckdb_views(data_dir).execute(catalog_jobs.SQL_BY_JOB[name]).fetchall()
    assert_same_rows(actual, expected)
