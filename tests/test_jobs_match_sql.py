"""Tests that every job with a reference SQL query matches DuckDB's result on edge-case data."""

import pytest

from tabloop.catalog import get_all_jobs, get_duckdb_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_all_jobs().items() if get_duckdb_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, odd_dir, odd_duck, name):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, odd_dir),
        odd_duck,
        get_duckdb_sql(JOBS_WITH_SQL[name]),
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name", ["drop_conflicts", "apply_category_index", "prediction_lookup", "roc_auc"]
)
def test_salted_joins_match_reference_sql(spark, data_dir, duck, name):
    assert_matches_sql(
        JOBS_WITH_SQL[name](spark, data_dir), duck, get_duckdb_sql(JOBS_WITH_SQL[name])
    )
