"""Tests that every job with an exact result matches its reference SQL definition."""

import pytest

from arrears.definitions import defined_jobs, sql_definition
from arrears.jobs import get_job_registry
from tests.comparison import assert_same_rows, query


@pytest.mark.parametrize("name", defined_jobs())
def test_job_matches_sql_definition(spark, data_dir, name):
    assert_same_rows(
        get_job_registry()[name](spark, data_dir), query(data_dir, sql_definition(name))
    )
