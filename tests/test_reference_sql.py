"""Each job against its reference SQL statement run in DuckDB, on two data folders."""

import os

import pytest

from alertwise.plans import jobs
from alertwise.plans.sql import REFERENCE_SQL
from tests.compare import diff, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, REFERENCE_SQL[name])
    problem = diff(df.collect(), df.columns, rows, cols)
    assert not problem, problem
