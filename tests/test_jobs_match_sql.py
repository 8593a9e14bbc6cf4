"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from refundery.catalog import JOBS
from refundery.sql import get_job_sql
from tests.compare import assert_matches_sql

SQL = {name: sql for name, job in JOBS.items() if (sql := get_job_sql(job))}


@pytest.mark.parametrize("job", SQL)
def test_job_matches_sql_on_sample_edge_case_and_empty_tables(
    spark, sample_dir, odd_dir, empty_dir, job
):
    def assert_job_matches_sql(data_dir: str) -> None:
        assert_matches_sql(JOBS[job](spark.newSession(), data_dir), data_dir, SQL[job])

    # Query planning dominates small jobs, so run the three datasets concurrently in separate sessions.
    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_job_matches_sql, [sample_dir, odd_dir, empty_dir]))
